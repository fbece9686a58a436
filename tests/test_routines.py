"""Tests for the SQL checksum functions. All account numbers and IDs are synthetic."""

import pytest

from sitebook import Database
from sitebook.functions.routines import create_functions
from sitebook.plans.quality.identifiers import audit_bank_accounts, audit_company_ids
from sitebook.session import temporary_settings
from tests.comparison import collect_sorted
from tests.plans import CODEGEN_ONLY_CONF, assert_scalable_plan, get_physical_plan

AUDIT_QUERIES = {
    audit_bank_accounts: """
        SELECT employee_id, bank_account_prefix(bank_account), bank_account_number(bank_account),
               bank_account_valid(bank_account), bank_account_reason(bank_account)
        FROM employee""",
    audit_company_ids: """
        SELECT employee_id, company_id, company_id_digit(company_id), company_id_valid(company_id),
               company_id_reason(company_id), nullif(vat_id, '') = company_vat_id(company_id)
        FROM contractor""",
}


@pytest.mark.parametrize("extract", ["sample_dir", "hostile_dir"])
@pytest.mark.parametrize("job", AUDIT_QUERIES)
def test_sql_audit_matches_job_output(spark, request, job, extract):
    data_dir = request.getfixturevalue(extract)
    Database(spark, data_dir).create_views()
    with temporary_settings(spark, CODEGEN_ONLY_CONF):
        sql_df = spark.sql(AUDIT_QUERIES[job])
        assert collect_sorted(sql_df) == collect_sorted(job(spark, data_dir))
        assert get_physical_plan(sql_df).startswith("*(1) Project")
    assert_scalable_plan(sql_df)


@pytest.mark.parametrize(
    ("text", "account", "company"),
    [
        ("'19/9900'", 1, 0),
        ("concat('19-', lpad(19, 10, '0'), '/9900')", 1, 0),
        ("' 19/9900'", 0, 0),
        ("'19/9900\\n'", 0, 0),
        ("'١٩/9900'", 0, 0),
        ("'00000019/9900'", 1, 1),
        ("'00000018'", 0, 0),
        ("repeat('9', 100000)", 0, 0),
        ("''", 0, 0),
        ("NULL", 0, 0),
    ],
)
def test_validators_return_one_or_zero_for_any_input(spark, text, account, company):
    create_functions(spark)
    results_df = spark.sql(
        f"SELECT bank_account_valid({text}), company_id_valid({text})"
    )
    assert collect_sorted(results_df) == [(account, company)]


def test_schema_functions_are_available_in_other_sessions(spark):
    spark.sql("CREATE SCHEMA audits")
    create_functions(spark, "audits")
    valid_count_query = "SELECT count(*) FROM range(1000) WHERE audits.company_id_valid(lpad(id, 8, '0')) = 1"
    assert spark.newSession().sql(valid_count_query).first() == (100,)
