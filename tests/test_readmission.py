"""Test that corrected rows are reloaded from quarantine along with their dependent rows."""

from datetime import date

from sitebook import Database
from sitebook.catalog import expected_sql
from sitebook.model import EDITABLE_TABLES, TABLES, get_table
from sitebook.plans.loading.readmission import readmit_quarantine
from sitebook.plans.loading.tables import load_database
from sitebook.plans.quality.checks import validation_report
from tests import one_at_a_time
from tests.comparison import connect, sort_rows, collect_sorted
from tests.hostile import generate_adversarial_tables
from tests.tables import ids, write_tables


def get_acceptance_by_key(data_dir: str) -> dict[tuple[str, str], bool]:
    """Map each fully populated key to whether the load's reference SQL accepts any of its rows."""
    validation_ctes = expected_sql(load_database).rpartition(
        "SELECT table_name, count(violations)"
    )[0]
    result = connect(data_dir).sql(f"""{validation_ctes}
        SELECT table_name, row_key, bool_or(violations = '')
        FROM load_verdicts JOIN raw_rows USING (table_name, row_no) GROUP BY ALL""")
    return {
        (name, key): accepted
        for name, key, accepted in result.fetchall()
        if all(key.split("/"))
    }


def test_readmission_matches_fresh_load_of_corrected_extract(spark, tmp_path, out):
    tables = generate_adversarial_tables(seed=8)
    raw_dir = write_tables(tmp_path / "raw", **tables)
    rejected_keys = {
        key for key, accepted in get_acceptance_by_key(raw_dir).items() if not accepted
    }

    def get_key(name: str, row: dict) -> tuple[str, str]:
        return name, "/".join(str(row[column]) for column in get_table(name).key)

    rejected_rows = {
        t.name: [r for r in tables[t.name] if get_key(t.name, r) in rejected_keys]
        for t in EDITABLE_TABLES
    }
    updated_keys = [
        get_key(*update)
        for update in one_at_a_time.update(rejected_rows, tables["record_change"])
    ]
    accepted_after_fix = get_acceptance_by_key(
        write_tables(tmp_path / "corrected", **tables)
    )
    expected = sort_rows(
        (*key, updated_keys.count(key), accepted_after_fix[key])
        for key in rejected_keys
    )
    assert collect_sorted(readmit_quarantine(spark, raw_dir, out)) == expected
    assert 0 < sum(row[-1] for row in expected) < len(expected)
    db = Database(spark, out)
    for name in (table.name for table in TABLES):
        assert db[name].count() + db.dataset(f"quarantine/{name}").count() == len(
            tables[name]
        )
    assert validation_report(spark, out).where("violation_count > 0").isEmpty()
