"""Test that incremental validation matches a full recompute and reads only added or removed files."""

from collections.abc import Iterator
from pathlib import Path

import pytest

from sitebook import Database
from sitebook.catalog import expected_sql
from sitebook.plans.quality import incremental, tallies
from sitebook.plans.quality.checks import validation_report
from sitebook.plans.quality.incremental import refresh_validation, violations_by_file
from sitebook.session import temporary_settings
from tests.comparison import collect_sorted
from tests.tables import deliver, ids, write_tables

VALIDATION_REPORT_SQL = expected_sql(validation_report)


@pytest.fixture
def files_read(monkeypatch) -> list[str]:
    """Record the table and file name of each file scanned to compute validation counts."""
    scanned_files = []
    original_mentions = tallies.mentions

    def spy_mentions(df, table, *args):
        scanned_files.extend(
            f"{table.name}/{Path(file).name}" for file in df.inputFiles()
        )
        return original_mentions(df, table, *args)

    monkeypatch.setattr(tallies, "mentions", spy_mentions)
    return scanned_files


@pytest.fixture
def small_tasks(spark, monkeypatch) -> Iterator[None]:
    """Size tasks by bytes alone, as for large tables, with a target of a few kilobytes each."""
    monkeypatch.setattr(tallies, "TASK_BYTES", 16 << 10)
    coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with temporary_settings(spark, coalesce_conf):
        yield


def max_rows_per_task(db: Database, layer: int) -> int:
    """Return the layer's largest per-file row count; each aggregate-and-sort task writes one file."""
    files_df = db.dataset(f"{incremental.LAYER}{layer}").selectExpr(
        "input_file_name() AS written"
    )
    return max(
        row_count for _, row_count in files_df.groupBy("written").count().collect()
    )


def test_violations_are_traced_to_source_file_across_tasks(
    spark, small_tasks, tmp_path, out
):
    raw_dir = write_tables(
        tmp_path / "raw", buyer=ids("employee_id", None, *range(19_999))
    )
    ((table, file, *counts),) = collect_sorted(violations_by_file(spark, raw_dir, out))
    assert (table, Path(file).name) == ("buyer", "part-0.parquet")
    assert counts == [10_000, "required:employee_id", 1]
    assert max_rows_per_task(Database(spark, out), layer=1) < 10_000


@pytest.fixture
def keys_by_task(small_tasks, monkeypatch) -> list[int]:
    """Record how many keys each task aggregates before the shuffle, at 2,000 rows per task."""
    monkeypatch.setattr(tallies, "TASK_ROWS", 2_000)
    key_counts = []
    original_mentions = tallies.mentions

    def spy_mentions(*args):
        mentions_df = original_mentions(*args)
        keys_df = mentions_df.selectExpr(
            "spark_partition_id() AS task", "int(violations IS NULL) AS is_key"
        )
        key_counts.extend(
            count for _, count in keys_df.groupBy("task").sum("is_key").collect()
        )
        return mentions_df

    monkeypatch.setattr(tallies, "mentions", spy_mentions)
    return key_counts


def test_large_row_group_is_split_across_tasks(spark, keys_by_task, tmp_path, out):
    raw_dir = write_tables(tmp_path / "raw")
    deliver(raw_dir, "buyer", ids("employee_id", None, *range(20_000), *[7] * 10_000))
    ((table, file, *counts),) = collect_sorted(violations_by_file(spark, raw_dir, out))
    assert (table, Path(file).name) == ("buyer", "part-2.parquet")
    assert counts == [30_001, "required:employee_id", 1]
    # Each buyer row emits two keys: its primary key and the foreign key to its parent.
    assert sum(keys_by_task) == 60_000
    assert max(keys_by_task) < 6_000
