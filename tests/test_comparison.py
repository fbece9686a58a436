"""Test extract comparison against a dictionary-based reference implementation."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sitebook import Database
from sitebook.model import FIRM_CLIENT, TABLES
from sitebook.plans.changes import comparison
from sitebook.plans.changes.comparison import compare_extracts
from sitebook.schema import Table
from sitebook.sources.database import SchemaMismatch
from tests import one_at_a_time
from tests.comparison import sort_rows, collect_sorted
from tests.hostile import generate_adversarial_tables
from tests.plans import count_shuffled_rows
from tests.tables import ids, write_tables


def min_row_per_key(table: Table, rows: list[dict]) -> dict[str, dict]:
    sorted_rows = sort_rows(
        [None if row[c] == "" else row[c] for c in table.columns] for row in rows
    )
    records = (dict(zip(table.columns, row)) for row in reversed(sorted_rows))
    rows_by_key = {tuple(map(row.get, table.key)): row for row in records}
    return {
        "/".join(map(str, key)): row
        for key, row in rows_by_key.items()
        if None not in key
    }


def expected_differences(
    before: dict[str, list[dict]], after: dict[str, list[dict]]
) -> list[tuple]:
    diffs = []
    for table in TABLES:
        old, new = (
            min_row_per_key(table, extract[table.name]) for extract in (before, after)
        )
        diffs += [(table.name, key, "added", "") for key in new.keys() - old]
        diffs += [(table.name, key, "removed", "") for key in old.keys() - new]
        for key in old.keys() & new:
            if changed_columns := sorted(
                c for c in table.columns if old[key][c] != new[key][c]
            ):
                diffs.append((table.name, key, "changed", ",".join(changed_columns)))
    return sort_rows(diffs)


def test_diff_of_edited_extract_matches_reference(spark, as_if_large, tmp_path):
    before = generate_adversarial_tables(seed=9)
    after = {
        name: rows[::-1] + rows[:3]
        for name, rows in one_at_a_time.replay(before)[1].items()
    }
    old_dir = write_tables(tmp_path / "old", **before)
    new_dir = write_tables(tmp_path / "new", **after)
    expected = expected_differences(before, after)
    assert (
        collect_sorted(compare_extracts(spark, old_dir, later_dir=new_dir)) == expected
    )
    assert {row[2] for row in expected} == {"added", "removed", "changed"}


def test_diff_output_includes_old_and_new_rows(spark, tmp_path, out):
    def make_staff(*rates: int) -> list[dict]:
        return [{"employee_id": 1, "hourly_rate": rate} for rate in rates]

    clients = [
        {"client_id": 1, "title": ""},
        {"client_id": 2, "title": "Ota", "first_name": None},
    ]
    old_dir = write_tables(
        tmp_path / "old", firm_client=clients, staff=make_staff(5, 7), buyer=[{}]
    )
    new_dir = write_tables(
        tmp_path / "new", firm_client=ids("client_id", 1, 2, 3), staff=make_staff(9, 5)
    )
    assert collect_sorted(compare_extracts(spark, old_dir, out, later_dir=new_dir)) == [
        ("firm_client", "2", "changed", "first_name,title"),
        ("firm_client", "3", "added", ""),
    ]
    diff_df = Database(spark, out).dataset("differences/firm_client")
    actual_df = diff_df.selectExpr(
        "client_id", "old IS NULL", "old.title", "new.first_name"
    )
    assert collect_sorted(actual_df) == [
        (2, False, "Ota", "Ota"),
        (3, True, None, "Ota"),
    ]


def test_wrong_column_type_in_later_extract_raises_schema_mismatch(spark, tmp_path):
    old_dir, new_dir = (write_tables(tmp_path / name) for name in ("old", "new"))
    for file in (tmp_path / "new" / "buyer.parquet").iterdir():
        pq.write_table(pa.table({"employee_id": ["1"]}), file)
    with pytest.raises(SchemaMismatch, match="employee_id is string"):
        compare_extracts(spark, old_dir, later_dir=new_dir)


def test_unchanged_rows_are_not_shuffled_in_full(spark, as_if_large, tmp_path):
    before = ids("client_id", *range(500))
    after = [{"client_id": 0, "title": "Bc."}, *before[2:]]
    old_db = Database(spark, write_tables(tmp_path / "old", firm_client=before))
    new_db = Database(spark, write_tables(tmp_path / "new", firm_client=after))
    diff_df = comparison.diff_records(old_db, new_db, FIRM_CLIENT)
    assert collect_sorted(diff_df.select("client_id", "difference")) == [
        (0, "changed"),
        (1, "removed"),
    ]
    # A full row is shuffled either as individual columns or as its key's partial min aggregate.
    assert 0 < count_shuffled_rows(diff_df, "email", "min") <= 10
