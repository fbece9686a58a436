"""Audits of employees' bank and government identifiers."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.checksums import vat_id_of
from sitebook.functions.routines import create_functions
from sitebook.functions.sql import exprs
from sitebook.functions.text import empty_to_null
from sitebook.operators.audits import audit_accounts, audit_company_id
from sitebook.operators.edits import add_supplied_fields, supplied_text
from sitebook.operators.joins import union_all
from sitebook.sources.database import Database

# Columns expected to be unique per employee, although no constraint enforces it.
PERSONAL_IDENTIFIERS = {
    "employee": ("bank_account", "payment_symbol"),
    "staff": ("health_card", "id_card"),
    "contractor": ("company_id",),
}

IDENTIFIER_CHECK_SQL = f"""
    WITH tested (table_name, row_id, column_name, given) AS (
        SELECT 'employee', employee_id, 'bank_account', bank_account FROM {{employee}}
        UNION ALL
        SELECT 'contractor', employee_id, 'company_id', company_id FROM {{contractor}}
        UNION ALL
        SELECT DISTINCT 'record_change', change_id, name, {supplied_text("name")}
        FROM {{edits}} LATERAL VIEW explode(array('bank_account', 'company_id')) AS name
        WHERE array_contains(named, name)
          AND (change_kind = 'insert' OR change_kind = 'update' AND name = 'bank_account')
    )
    SELECT table_name, row_id, column_name, nullif(given, '') AS checked_value,
           IF(column_name = 'company_id', company_id_valid(given), bank_account_valid(given)) valid
    FROM tested
"""


def audit_bank_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format and both checksums of each employee's bank account."""
    return audit_accounts(
        Database(spark, data_dir)["employee"], "bank_account"
    ).selectExpr("employee_id", "account_prefix", "account_number", "valid", "reason")


def audit_company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each contractor row's company id check digit, and that its VAT id matches the id."""
    return audit_company_id(
        Database(spark, data_dir)["contractor"], "company_id"
    ).selectExpr(
        "employee_id",
        "company_id",
        "expected_digit",
        "valid",
        "reason",
        f"{empty_to_null('vat_id')} = {vat_id_of('company_id')} AS vat_matches",
    )


def checksums_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all stored and proposed bank accounts and company ids using the SQL functions.

    Proposed values are the bank accounts in employee inserts and updates, and the company ids in
    employee inserts, whether or not the edit would be accepted.
    """
    db = Database(spark, data_dir)
    create_functions(spark)
    edits = add_supplied_fields(db["record_change"].where("target_table = 'employee'"))
    return spark.sql(
        IDENTIFIER_CHECK_SQL,
        employee=db["employee"],
        contractor=db["contractor"],
        edits=edits,
    )


def shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, payment symbols, card numbers and company ids shared by multiple employees."""
    db = Database(spark, data_dir)

    def unpivot_identifiers(table: str, columns: tuple[str, ...]) -> DataFrame:
        stack_args = ", ".join(
            f"'{column}', CAST({column} AS STRING)" for column in columns
        )
        return db[table].selectExpr(
            "employee_id",
            f"stack({len(columns)}, {stack_args}) AS (column_name, shared_value)",
        )

    return (
        union_all(
            unpivot_identifiers(table, columns)
            for table, columns in PERSONAL_IDENTIFIERS.items()
        )
        .where("employee_id IS NOT NULL AND shared_value != ''")
        .distinct()
        .groupBy("column_name", "shared_value")
        .agg(
            *exprs(
                "count(*) AS employee_count", "min(employee_id) AS first_employee_id"
            )
        )
        .where("employee_count > 1")
    )
