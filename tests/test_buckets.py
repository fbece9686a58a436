"""Check that joins on bucketed tables return the same rows without a shuffle."""

from collections.abc import Iterator
from datetime import date

import pytest

from sitebook import Database
from sitebook.catalog import expected_sql
from sitebook.model import TABLES
from sitebook.plans.changes.inserts import append_material
from sitebook.plans.clients.statement import client_statement
from sitebook.plans.purchasing.spending import material_spend_rollup
from sitebook.plans.reports.directory import (
    buyer_contacts,
    employee_directory,
    join_records,
)
from sitebook.plans.reports.standard import (
    costly_equipment_buyers,
    material_cost_per_order,
    workers_in_city,
)
from sitebook.plans.storage.arranging import bucket_tables
from sitebook.session import temporary_settings
from sitebook.sources.buckets import run_co_partitioned
from tests.comparison import assert_matches_sql, connect, collect_sorted
from tests.faults import stopped_at
from tests.hostile import generate_adversarial_tables
from tests.plans import (
    LARGE_DATA_CONF,
    get_physical_plan,
    get_shuffled_columns,
    count_shuffled_rows,
)
from tests.tables import ids, purchases, rows, write_tables

REPORTS = [
    material_cost_per_order,
    costly_equipment_buyers,
    buyer_contacts,
    employee_directory,
]


@pytest.fixture(scope="module", autouse=True)
def without_broadcasts(spark) -> Iterator[None]:
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="module")
def even(spark, tmp_path_factory) -> tuple[str, str]:
    """Return raw and bucketed directories with invalid and duplicate rows but no hot or null keys."""
    base_dir = tmp_path_factory.mktemp("even")
    tables = generate_adversarial_tables(seed=6)
    for table in TABLES:
        join_keys = [
            column for column in ("order_id", "employee_id") if column in table.columns
        ]
        tables[table.name] = [
            row for row in tables[table.name] if None not in map(row.get, join_keys)
        ]
    raw_dir = write_tables(base_dir / "raw", **tables)
    bucketed_dir = str(base_dir / "in buckets")
    with stopped_at("buckets/material"):
        bucket_tables(spark, raw_dir, bucketed_dir, buckets=4)
    bucket_tables(spark, raw_dir, bucketed_dir, buckets=4)
    return raw_dir, bucketed_dir


@pytest.mark.parametrize("report", [workers_in_city, material_spend_rollup])
def test_reports_on_non_bucket_keys_shuffle_only_after_join(spark, even, report):
    raw_dir, bucketed_dir = even
    result_df = report(spark, bucketed_dir)
    assert "order_id" not in get_shuffled_columns(
        result_df
    ) and "partitioning(_key" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, expected_sql(report), raw_dir)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_natural_joins_need_no_exchange(spark, even, how):
    table_names = "job_order", "work_assignment"
    raw_df, bucketed_df = (
        join_records(Database(spark, data_dir), *table_names, how=how)
        for data_dir in even
    )
    assert (bucketed_df.columns, collect_sorted(bucketed_df)) == (
        raw_df.columns,
        collect_sorted(raw_df),
    )
    assert "Exchange" not in get_physical_plan(bucketed_df)


def assert_costs_use_bucketed_scans(spark, data_dir: str) -> None:
    costs_df = material_cost_per_order(spark, data_dir)
    expected = [
        (order_id, 1000 if order_id == 5 else 100)
        for order_id in range(1, 13)
        if order_id != 3
    ]
    assert collect_sorted(costs_df.select("order_id", "material_cost")) == expected
    # The union's second branch handles null-key rows, which are stored outside the buckets.
    bucketed_branch, _ = get_physical_plan(costs_df).split("\n   +- ")
    assert (
        bucketed_branch.count("Bucketed: true") == 2
        and "Exchange" not in bucketed_branch
    )


@pytest.fixture
def skewed(tmp_path, monkeypatch) -> str:
    """Write 400 orders with one purchase each, plus 200 purchases for order 0 and 100 with a null key."""
    monkeypatch.setattr("sitebook.sources.buckets.ROWS_PER_TASK", 20)
    monkeypatch.setattr("sitebook.sources.buckets.HOT_ROWS", 5)
    material_rows = purchases(
        "order_id", *((order_id,) for order_id in [*range(400), *[0, 0, None] * 100])
    )
    return write_tables(
        tmp_path, job_order=ids("order_id", *range(400)), material=material_rows
    )


def test_unbucketed_rollup_shuffles_each_purchase_once(spark, skewed):
    result_df = material_spend_rollup(spark, skewed)
    assert count_shuffled_rows(result_df, "price") <= 601
    assert_matches_sql(result_df, expected_sql(material_spend_rollup), skewed)


def test_repartitioning_preserves_rows_and_avoids_hot_key_skew(spark, skewed):
    def select_partition_ids(db: Database):
        return db["material"].selectExpr(
            f"{db.co_located} dealt", "spark_partition_id() task"
        )

    result_df = run_co_partitioned(
        Database(spark, skewed),
        "order_id",
        ["material"],
        select_partition_ids,
        deal_out=True,
    )
    partition_sizes = collect_sorted(result_df.groupBy("dealt", "task").count())
    assert sum(size for _, _, size in partition_sizes) == 701
    assert (
        max(size for is_co_partitioned, _, size in partition_sizes if is_co_partitioned)
        <= 40
    )


def test_broadcast_join_skips_repartitioning(spark, skewed):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert (
            get_physical_plan(material_spend_rollup(spark, skewed)).count("FileScan")
            == 2
        )


@pytest.mark.parametrize("hot_rows", [0, 3, 100])
def test_rollup_with_null_and_duplicate_ids_is_independent_of_hot_key_threshold(
    result, monkeypatch, hot_rows
):
    monkeypatch.setattr("sitebook.sources.buckets.HOT_ROWS", hot_rows)
    # Rows that share an id but differ in order or date are not duplicates. A duplicated order counts twice.
    material_rows = [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 1, date(2024, 5, 6)),
        (None, 1),
        (2, 2, None),
        (3, 9),
    ]
    assert result(
        "material_spend_rollup",
        *("detail", "spend_year", "city", "purchase_count"),
        job_order=rows(
            "order_id city", (1, "Aš"), (1, "Aš"), (2, None), (None, "Brno")
        ),
        material=rows(
            "material_id order_id ordered_on", *material_rows, *[(4, None)] * 4
        ),
    ) == [
        (0, None, None, 6),
        (1, 2024, None, 5),
        (1, None, None, 1),
        (2, 2024, "Aš", 4),
        (2, 2024, None, 1),
        (2, None, None, 1),
        (3, 2024, "Aš", 4),
        (3, 2024, None, 1),
        (3, None, None, 1),
    ]


def test_repartitioning_handles_empty_tables(result):
    assert result("material_spend_rollup") == []
