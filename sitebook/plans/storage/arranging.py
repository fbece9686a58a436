"""Optimize the storage layout of tables. Rows are never modified, validated or dropped."""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import exprs, month_start
from sitebook.model import TABLE_GROUPS_BY_KEY, TABLES
from sitebook.operators.joins import union_all
from sitebook.parallel import map_concurrently
from sitebook.schema import Table
from sitebook.sources.buckets import Family, listed_paths_within
from sitebook.sources.database import Database
from sitebook.sources.files import parent_of, root_of
from sitebook.sources.layouts import Bucketed
from sitebook.sources.rewrites import FILE_BYTES_COLUMN, rewrite_affected_files
from sitebook.sources.run import Run
from sitebook.sources.scratch import materialize_with_metrics

BUCKET_BYTES = 256 << 20
# The upper bound is Spark's own limit on the number of buckets.
FEWEST_BUCKETS, MOST_BUCKETS = 8, 100_000
# A key is hot if its row count exceeds both half the average bucket size and this minimum.
MIN_HOT_KEY_ROWS = 1000
# Maximum number of files per bucket. A table that would need another layer is fully rewritten.
MAX_LAYERS = 16


def arrange_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    smaller_than: int | None = None,
) -> DataFrame:
    """Rewrite all tables in the load layout: range-sorted, payslips by month, with Bloom filters.

    Use this on a raw extract. To compact the small files left by appends and streams, set
    `smaller_than` to a size in bytes; only files below it are rewritten. Returns the row count and
    the range of the leading sort column per table, and per `month` for payslips.
    """
    small_file_filter = (
        None
        if smaller_than is None
        else lambda df: df.where(f"{FILE_BYTES_COLUMN} < {smaller_than}")
    )
    with Run(
        spark, data_dir, output_dir, "arrange_tables", TABLES, below=smaller_than
    ) as run:
        map_concurrently(
            spark,
            lambda table: rewrite_affected_files(
                run, table, small_file_filter, lambda df: df
            ),
            TABLES,
        )
    output_db = Database(spark, run.folder.path)
    return union_all(_monthly_ranges(output_db, table) for table in TABLES)


def _monthly_ranges(db: Database, table: Table) -> DataFrame:
    month = month_start(table.month_column or "CAST(NULL AS DATE)")
    leading_column = table.stored_order[0]
    range_exprs = (
        f"min({leading_column}) AS lowest_id",
        f"max({leading_column}) AS highest_id",
    )
    return (
        db[table.name]
        .groupBy(*exprs(f"'{table.name}' AS table_name", f"{month} AS month"))
        .agg(*exprs("count(*) AS row_count", *range_exprs))
    )


def bucket_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the order tables by order id and the worker tables by worker id, for recurring joins.

    Reports that join within one of these table groups then shuffle only the rows of hot keys. By
    default, a group gets one bucket per 256 MB of data.

    Once a table changes, its joins shuffle again until this job is rerun, which buckets only the
    new files. A group is fully rewritten if a new key has become hot, if it has grown to twice the
    size it was bucketed for, or if a different number of `buckets` is requested.

    Returns, per table, the number of bucketed rows and the number of rows stored separately because
    their key is hot or null.
    """
    input_tables = [table for group in TABLE_GROUPS_BY_KEY.values() for table in group]
    with Run(
        spark, data_dir, output_dir, "bucket_tables", input_tables, buckets=buckets
    ) as run:
        summaries = map_concurrently(
            spark,
            lambda column: _bucket_table_group(run, column, buckets),
            TABLE_GROUPS_BY_KEY,
        )
    columns = "table_name, column_name, buckets, bucketed_rows, rows_apart"
    return spark.sql(
        f"VALUES {', '.join(sum(summaries.values(), []))} AS stored ({columns})"
    )


def _bucket_table_group(run: Run, column: str, buckets: int | None) -> list[str]:
    """Bring a table group's buckets up to date and return one SQL summary row per table."""
    tables = TABLE_GROUPS_BY_KEY[column]
    previous_family = Family.of(run.db, column)
    required_buckets = ceil(
        sum(run.size_of(table.name) for table in tables) / BUCKET_BYTES
    )
    num_buckets = buckets or min(max(required_buckets, FEWEST_BUCKETS), MOST_BUCKETS)
    if previous_family and not buckets and num_buckets < 2 * previous_family.count:
        num_buckets = previous_family.count
    hot_keys, keys_unchanged = _select_isolated_keys(
        run,
        column,
        num_buckets,
        bool(previous_family) and num_buckets == previous_family.count,
    )
    hot_keys_sql = ", ".join(f"{key}L" for key in hot_keys) or "NULL"
    is_isolated = f"({column} IS NULL OR {column} IN ({hot_keys_sql})) IS TRUE"
    family = Family(column, num_buckets, {}, {})
    write_buckets = partial(
        _bucket_table,
        run,
        family,
        previous_family if keys_unchanged else None,
        is_isolated,
    )
    summary = map_concurrently(run.spark, write_buckets, tables)
    family.note_in(run)
    return list(summary.values())


def _select_isolated_keys(
    run: Run, column: str, num_buckets: int, can_reuse: bool
) -> tuple[list[int], bool]:
    """Return the keys to exclude from the buckets, and whether they match the previous run's.

    Keys that are no longer hot stay isolated until a new key becomes hot, because moving them into
    the buckets would require rewriting the whole table group.
    """
    dataset_name = f"hot_keys/{column}"
    previous_keys_df = run.db.dataset(dataset_name) if can_reuse else None

    def select_keys() -> DataFrame:
        hot_keys_df = _find_hot_keys(run.db, column, num_buckets)
        return (
            previous_keys_df
            if can_reuse and hot_keys_df.subtract(previous_keys_df).isEmpty()
            else hot_keys_df
        )

    key_rows = sorted(run.write(dataset_name, select_keys).read().collect())
    return [key for (key,) in key_rows], can_reuse and key_rows == sorted(
        previous_keys_df.collect()
    )


def _bucket_table(
    run: Run, family: Family, earlier: Family | None, apart: str, table: Table
) -> str:
    """Bucket a table's new files, or the whole table, and register its folders in `family`."""
    db, name = run.db, table.name
    layers, isolated_folders, pending_paths = [], [], db.paths(name)
    if earlier and (
        not earlier.loose(db, name) or _can_add_layer(earlier.layers[name], run)
    ):
        layers, isolated_folders = [*earlier.layers[name]], [*earlier.apart[name]]
        pending_paths = earlier.loose(db, name)
    paths, row_counts = [], []
    for folders, dataset, condition, layout in (
        (layers, name, f"NOT ({apart})", Bucketed(table, family.column, family.count)),
        (isolated_folders, f"hot/{name}", apart, run.layout(table)),
    ):
        active_paths = listed_paths_within(db, name, folders)
        row_count = db.read(name, active_paths).count() if active_paths else 0
        if pending_paths:
            df = db.read(name, pending_paths).where(condition)
            step = run.write(dataset, df, measures={"size": "count(*)"}, layout=layout)
            row_count += step.measured["size"]
            # Keep one layer even for an empty table, so that there is a folder to read.
            if step.measured["size"] or (folders is layers and not active_paths):
                folders.append(step.data.path)
                active_paths.append(step.data.path)
        paths += active_paths
        row_counts.append(f"{row_count}L")
    run.keep(table, paths)
    referenced_paths = {*paths, *map(parent_of, paths)}
    family.layers[name] = [
        layer for layer in layers if layer in referenced_paths
    ] or layers[-1:]
    family.apart[name] = [
        folder for folder in isolated_folders if folder in referenced_paths
    ]
    return f"('{name}', '{family.column}', {family.count}, {', '.join(row_counts)})"


def _can_add_layer(layers: list[str], run: Run) -> bool:
    """Check if the run can add a layer. One glob reads all layers, so they need one file system."""
    return len(layers) < MAX_LAYERS and root_of(layers[0]) == root_of(run.folder.path)


def _find_hot_keys(db: Database, column: str, buckets: int) -> DataFrame:
    """Return the hot keys of a table group. There are always fewer than `2 * buckets`."""
    keys_df = union_all(
        db[table.name].select(column) for table in TABLE_GROUPS_BY_KEY[column]
    )
    key_counts_df, metrics = materialize_with_metrics(
        keys_df.where(f"{column} IS NOT NULL").groupBy(column).count(),
        size="sum(count)",
    )
    threshold = max((metrics["size"] or 0) // (2 * buckets), MIN_HOT_KEY_ROWS)
    return key_counts_df.where(f"count > {threshold}").select(column)
