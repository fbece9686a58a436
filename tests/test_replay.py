"""Tests that batch replay matches applying the changes sequentially."""

import pytest
from pyspark.sql import DataFrameWriter

from sitebook import Database
from sitebook.model import TABLES
from sitebook.plans.changes.deletions import settle_deletions
from sitebook.plans.changes.replay import replay_changes
from sitebook.session import temporary_settings
from tests import one_at_a_time
from tests.comparison import sort_rows, collect_sorted
from tests.hostile import generate_adversarial_tables
from tests.plans import count_shuffled_rows
from tests.tables import edit, ids, purchases, write_tables


def assert_state(db: Database, expected: dict[str, list[dict]]) -> None:
    for table in TABLES:
        rows = sort_rows(
            [row[column] for column in table.columns] for row in expected[table.name]
        )
        assert collect_sorted(db[table.name]) == rows, table.name


@pytest.mark.parametrize("seed", [2, 3])
def test_replay_matches_sequential_reference(spark, as_if_large, tmp_path, out, seed):
    tables = generate_adversarial_tables(seed)
    accepted, expected_state = one_at_a_time.replay(tables)
    results = replay_changes(
        spark, write_tables(tmp_path / "raw", **tables), out
    ).collect()
    assert {row.change_id: row.row_id for row in results if row.accepted} == accepted
    assert len({row.change_id for row in results}) == len(results)
    assert_state(Database(spark, out), expected_state)


def test_settle_deletions_matches_sequential_reference(spark, tmp_path, out):
    tables = generate_adversarial_tables(seed=4)
    settle_deletions(spark, write_tables(tmp_path / "raw", **tables), out)
    tables["record_change"] = [
        row
        for row in tables["record_change"]
        if row["change_kind"] == "delete" and row["target_table"] != "payslip"
    ]
    assert_state(Database(spark, out), one_at_a_time.replay(tables)[1])


def test_rejected_change_affects_later_ids_and_constraint_checks(spark, tmp_path, out):
    payslip_values = {"pay_month": "2025-01"}
    cases = [
        (edit(1, "delete", "firm_client", client_id=1), 1, ""),
        (edit(2, "insert", "job_order", client_id=1), None, "parent:client_id"),
        (edit(3, "insert", "job_order", client_id=2), 1, ""),
        (edit(4, "delete", "firm_client", client_id=2), 2, "blocked"),
        (edit(5, "delete", "job_order", order_id=1), 1, ""),
        (edit(6, "delete", "firm_client", client_id=2), 2, ""),
        (edit(7, "insert", "job_order", client_id=2), None, "parent:client_id"),
        (
            edit(8, "update", "firm_client", {"title": "Bc."}, client_id=3),
            3,
            "unknown:client_id",
        ),
        (edit(9, "insert", "firm_client"), 3, ""),
        (edit(10, "insert", "job_order", client_id=3), 2, ""),
        (edit(11, "insert", "employee"), 1, ""),
        (
            edit(12, "insert", "payslip", payslip_values | {"hours": 1}, employee_id=1),
            1,
            "",
        ),
        (edit(13, "insert", "payslip", payslip_values, employee_id=1), 1, "duplicate"),
        (edit(14, "delete", "payslip", payslip_values, employee_id=1), 1, ""),
        (
            edit(15, "insert", "payslip", payslip_values | {"bonus": 2}, employee_id=1),
            1,
            "",
        ),
    ]
    raw_dir = write_tables(
        tmp_path / "raw",
        firm_client=ids("client_id", 1, 2),
        record_change=[case[0] for case in cases],
    )
    results_df = replay_changes(spark, raw_dir, out).select(
        "change_id", "row_id", "violations"
    )
    assert collect_sorted(results_df) == [
        (change["change_id"], *expected) for change, *expected in cases
    ]
    db = Database(spark, out)
    assert collect_sorted(db["payslip"].select("hours", "bonus")) == [(None, 2)]
    assert db.marks["issued:job_order.order_id"] == 2
    assert db.marks["issued:employee.payment_symbol"] == 10_000_000


def test_joins_avoid_shuffling_unchanged_rows_and_change_payloads(
    spark, as_if_large, tmp_path, out, monkeypatch
):
    shuffle_counts = {"edits": [], "purchases": []}
    original_write = DataFrameWriter.parquet

    def count_shuffles_and_write(writer, *args, **kwargs):
        if "supplied" in writer._df.columns:
            shuffle_counts["edits"].append(count_shuffled_rows(writer._df, "supplied"))
        elif "vendor" in writer._df.columns:
            shuffle_counts["purchases"].append(
                count_shuffled_rows(writer._df, "vendor")
            )
        original_write(writer, *args, **kwargs)

    changes = [
        edit(n, "update", "material", {"vendor": "new"}, material_id=n)
        for n in range(1, 21)
    ]
    changes += [changes[0], edit(21, "delete", "job_order", order_id=2)]
    material = purchases("order_id employee_id", *[(1, 1)] * 499, (2, 1))
    orders = ids("order_id", 1, 2)
    raw_dir = write_tables(
        tmp_path / "raw", job_order=orders, material=material, record_change=changes
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", count_shuffles_and_write)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert replay_changes(spark, raw_dir, out).where("accepted").count() == 21
    material_df = Database(spark, out)["material"]
    assert (material_df.count(), material_df.where("vendor = 'new'").count()) == (
        500,
        21,
    )
    assert 0 < sum(shuffle_counts["purchases"]) < len(material) / 4
    assert 0 < sum(shuffle_counts["edits"]) < 3 * len(changes)
