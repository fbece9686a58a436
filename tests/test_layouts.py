"""Test the file layout of loaded tables and how it limits data scanned and rewritten."""

from collections.abc import Iterator
from datetime import date
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from sitebook import Database
from sitebook.catalog import expected_sql
from sitebook.model import EQUIPMENT, MATERIAL, TABLES
from sitebook.plans.changes.deletions import apply_deletes
from sitebook.plans.changes.merges import merge_payslips
from sitebook.plans.loading.tables import load_database
from sitebook.plans.payroll.cycle import close_payslips, record_hours
from sitebook.plans.payroll.reports import payslip_report, payslips_awaiting_hours
from sitebook.plans.reports.directory import search
from sitebook.plans.reports.standard import order_materials
from sitebook.plans.storage.arranging import arrange_tables
from sitebook.session import temporary_settings
from sitebook.sources.rewrites import matching, make_key_filter
from sitebook.sources.run import Run
from tests.comparison import assert_matches_sql, collect_sorted
from tests.plans import LARGE_DATA_CONF, get_physical_plan, collect_scan_metrics
from tests.tables import deliver, edit, ids, write_tables

WORKERS = 30
ORDERS = 200
CLIENTS = 9000
PURCHASES = 12_000
MONTHS = [date(2024, month, 1) for month in range(1, 13)]


def email(client_id: int) -> str:
    return f"{client_id * 7919 % CLIENTS:04}@firm.test"


@pytest.fixture(scope="module", autouse=True)
def in_small_pieces(spark) -> Iterator[None]:
    """Write each table as three files with many row groups."""
    with pytest.MonkeyPatch.context() as patch, temporary_settings(
        spark, LARGE_DATA_CONF
    ):
        patch.setattr("sitebook.sources.run.ONE_FILE_BYTES", 0)
        patch.setattr("sitebook.sources.layouts.ROW_GROUP_BYTES", 20_000)
        yield


@pytest.fixture(scope="module")
def raw(tmp_path_factory) -> str:
    """Write raw tables with purchases not sorted by order ID, half of them skewed to order 0."""
    workers = ids("employee_id", *range(WORKERS))
    return write_tables(
        tmp_path_factory.mktemp("raw"),
        firm_client=[{"client_id": n, "email": email(n)} for n in range(CLIENTS)],
        job_order=[{"order_id": n, "client_id": n} for n in range(ORDERS)],
        employee=workers,
        staff=[worker | {"supervisor_id": 0} for worker in workers],
        buyer=workers,
        work_assignment=[
            {"order_id": n, "employee_id": n % WORKERS} for n in range(ORDERS)
        ],
        material=[
            {
                "material_id": n,
                "order_id": n % 2 * (n // 2 % ORDERS),
                "employee_id": n % WORKERS,
            }
            for n in range(PURCHASES)
        ],
        payslip=[
            w | {"pay_month": month, "wage": Decimal(9)}
            for w in workers
            for month in MONTHS
        ],
        hour_entry=[
            {
                "entry_id": n,
                "employee_id": n,
                "entered_by": 0,
                "work_date": date(2024, month, 9),
            }
            for n, month in enumerate([3, 3, 11])
        ],
        record_change=[
            edit(
                1,
                "update",
                "payslip",
                {"pay_month": "2024-3", "wage": None},
                employee_id=1,
            )
        ],
    )


@pytest.fixture(scope="module")
def loaded(spark, raw, tmp_path_factory) -> Database:
    output_dir = str(tmp_path_factory.mktemp("loaded"))
    load_database(spark, raw, output_dir)
    return Database(spark, output_dir)


def get_row_group_ranges(table: DataFrame, column: str) -> list[tuple]:
    """Return the min/max statistics of a column for each row group."""
    footers = (
        pq.read_metadata(file.removeprefix("file:")) for file in table.inputFiles()
    )
    row_groups = (
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    )
    column_stats = (
        group.column(table.columns.index(column)).statistics for group in row_groups
    )
    return [(stats.min, stats.max) for stats in column_stats]


def get_replaced_files(before: Database, after: Database) -> dict[str, list[str]]:
    """Return the files in `before` but not in `after`, by table, omitting tables with none."""
    old, new = (db.files(*(table.name for table in TABLES)) for db in (before, after))
    return {
        name: sorted(removed)
        for name in old
        if (removed := old[name].keys() - new[name])
    }


def get_month_partitions(files: list[str]) -> set[str]:
    return {Path(file).parent.name for file in files}


def test_files_are_range_partitioned_and_hot_order_is_split(loaded):
    parts = [
        pq.read_table(file.removeprefix("file:"))
        for file in loaded["material"].inputFiles()
    ]
    keys_per_file = [
        list(zip(*(p[c].to_pylist() for c in ("order_id", "material_id"))))
        for p in parts
    ]
    assert all(
        keys == sorted(keys) and len(keys) < 0.45 * PURCHASES for keys in keys_per_file
    )
    assert all(
        first[-1] < second[0] for first, second in pairwise(sorted(keys_per_file))
    )


def test_order_lookup_scans_few_row_groups(spark, raw, loaded):
    ranges = get_row_group_ranges(loaded["material"], "order_id")
    assert len(ranges) > 20 and sum(low <= 77 <= high for low, high in ranges) <= 2
    before, after = (
        order_materials(spark, path, 77) for path in (raw, loaded.folder.path)
    )
    assert collect_scan_metrics(before, "material")["rows"] >= PURCHASES / 2
    assert collect_scan_metrics(after, "material")["rows"] < PURCHASES / 10
    assert collect_sorted(before) == collect_sorted(after) != []
    assert "hashpartitioning" not in get_physical_plan(after)


def test_email_search_skips_row_groups_that_min_max_stats_cannot(spark, raw, loaded):
    filters = {"email": email(4500)}
    ranges = get_row_group_ranges(loaded["firm_client"], "email")
    assert (
        sum(low < filters["email"] < high for low, high in ranges)
        > 0.8 * len(ranges)
        > 16
    )
    assert (
        collect_scan_metrics(search(loaded, "firm_client", filters), "firm_client")[
            "rows"
        ]
        < CLIENTS / 10
    )
    matches = collect_sorted(search(loaded, "firm_client", filters))
    assert (
        matches
        == collect_sorted(search(Database(spark, raw), "firm_client", filters))
        != []
    )


def test_delete_preserves_partition_column_values(spark, tmp_path, out):
    equipment = [{"equipment_id": n, "kind": "ab"[n % 2]} for n in range(4)]
    unpartitioned_df = Database(
        spark, write_tables(tmp_path / "flat", equipment=equipment)
    )["equipment"]
    unpartitioned_df.write.parquet(
        str(tmp_path / "equipment.parquet"), partitionBy="kind"
    )
    with Run(spark, str(tmp_path), out, "by_hand", reads=[EQUIPMENT]) as run:
        apply_deletes(run, {"equipment": spark.sql("SELECT 2L AS equipment_id")})
    remaining_df = Database(spark, out)["equipment"].select("equipment_id", "kind")
    assert collect_sorted(remaining_df) == [(0, "a"), (1, "b"), (3, "b")]


def test_selective_key_filters_skip_row_groups(spark, loaded):
    key_filter = make_key_filter(MATERIAL, spark.sql("SELECT 7777L AS material_id"))
    order_filter = matching(
        spark.sql("SELECT id FROM range(150, 153)"), {"order_id": "id"}
    )
    for df, expected_count in (
        (key_filter(loaded["material"]), 1),
        (order_filter(loaded["material"]), 90),
    ):
        assert (
            df.count() == expected_count
            and collect_scan_metrics(df, "material")["rows"] < PURCHASES / 10
        )


def test_only_small_files_are_compacted(spark, tmp_path, out):
    raw_dir = write_tables(tmp_path / "raw", material=ids("material_id", *range(4000)))
    for i in range(5):
        deliver(raw_dir, "material", ids("material_id", 4000 + i))
    assert (
        collect_sorted(arrange_tables(spark, raw_dir, out, smaller_than=8000))[0][2]
        == 4005
    )
    before = Database(spark, raw_dir)
    after = Database(spark, out)
    assert len(get_replaced_files(before, after)["material"]) == 5
    assert len(after["material"].inputFiles()) == 2 + 3


def test_payroll_jobs_rewrite_only_affected_month_partitions(spark, raw, loaded, out):
    result = record_hours(spark, loaded.folder.path, f"{out}/1")
    assert_matches_sql(result, expected_sql(record_hours), raw)
    merge_payslips(spark, f"{out}/1", f"{out}/2")
    assert collect_sorted(close_payslips(spark, f"{out}/2", f"{out}/3")) == [
        (1, MONTHS[2], 8, 200, 1600)
    ]
    snapshots = [
        loaded,
        *(Database(spark, f"{out}/{version}") for version in (1, 2, 3)),
    ]
    assert [
        get_month_partitions(get_replaced_files(*pair)["payslip"])
        for pair in pairwise(snapshots)
    ] == [
        {"month=2024-03-01", "month=2024-11-01"},
        {"month=2024-03-01"},
        {"month=2024-03-01"},
    ]
    totals = snapshots[-1]["payslip"].selectExpr("count(*)", "sum(hours)", "sum(wage)")
    assert collect_sorted(totals) == [(12 * WORKERS, 24, 9 * (12 * WORKERS - 1) + 1600)]


def test_payslip_report_prunes_month_partitions(spark, raw, loaded):
    period = {"first_month": date(2024, 5, 31), "last_month": date(2024, 6, 1)}
    before, after = (
        payslip_report(spark, path, **period) for path in (raw, loaded.folder.path)
    )
    assert collect_scan_metrics(after, "payslip")["partitions"] == 2
    assert (
        collect_sorted(before) == collect_sorted(after) and after.count() == 2 * WORKERS
    )


def test_arrange_tables_preserves_all_rows_including_invalid(spark, hostile_dir, out):
    arrange_tables(spark, hostile_dir, out)
    before = Database(spark, hostile_dir)
    after = Database(spark, out)
    assert all(
        collect_sorted(before[table.name]) == collect_sorted(after[table.name])
        for table in TABLES
    )
    assert_matches_sql(
        payslip_report(spark, out), expected_sql(payslip_report), hostile_dir
    )
