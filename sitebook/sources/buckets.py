"""Shuffle-free joins on bucketed tables.

`bucket_tables` buckets a group of tables (a `Family`) by their shared join key, using the same
bucket count. A hot key would skew its bucket, so every table in the group stores that key's rows
separately. This splits the data by key into two smaller databases: one whose joins need no shuffle,
and one with a few hot keys, whose skew adaptive execution handles as usual.

Later writes leave unbucketed files that belong to neither part. The next `bucket_tables` run turns
them into a new layer: a folder with the same bucketing. Spark joins a bucket's files from all
layers in a single task.
"""

from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sitebook.model import get_table
from sitebook.operators.joins import with_join_hint, union_all
from sitebook.sources.database import Database
from sitebook.sources.files import parent_of, path_of_uri
from sitebook.sources.layouts import Bucketed
from sitebook.sources.run import Run

# Target number of rows per task when unbucketed tables are repartitioned instead.
ROWS_PER_TASK = 150_000
# Keys with more rows are not repartitioned, so there are at most four hot keys per ROWS_PER_TASK.
HOT_ROWS = ROWS_PER_TASK // 4


@dataclass(frozen=True)
class Family:
    """A table group's bucketing metadata: folders of bucket `layers` and isolated rows (`apart`)."""

    column: str
    count: int
    layers: dict[str, list[str]]
    apart: dict[str, list[str]]

    @classmethod
    def of(cls, db: Database, column: str) -> "Family | None":
        """Load the latest bucketing metadata for `column`, from this snapshot or an earlier one."""
        metadata = db.marks.get(f"buckets:{column}")
        return metadata and cls(**metadata)

    def note_in(self, run: Run) -> None:
        """Record the bucketing metadata in the run's output, so that later snapshots inherit it."""
        run.marks[f"buckets:{self.column}"] = asdict(self)

    def loose(self, db: Database, name: str) -> list[str]:
        """Return the table's paths that were written since it was last bucketed."""
        processed_paths = set(
            listed_paths_within(
                db, name, self.layers.get(name, []) + self.apart.get(name, [])
            )
        )
        return [path for path in db.paths(name) if path not in processed_paths]


def listed_paths_within(db: Database, name: str, folders: Collection[str]) -> list[str]:
    """Return the table's current paths within `folders`, either whole folders or single files."""
    return [path for path in db.paths(name) if _is_listed(path, folders)]


def run_co_partitioned(
    db: Database,
    column: str,
    table_names: Collection[str],
    query: Callable[[Database], DataFrame],
    deal_out: bool = False,
) -> DataFrame:
    """Run a query on the given tables. It must only combine rows with the same `column` value.

    Uses the tables' buckets if they exist and no table has unbucketed files. Otherwise, `deal_out`
    repartitions the tables by `column` first, so that the query needs no further shuffle. This
    costs one scan of the column, plus a second scan of the tables if any key is hot. It is
    worthwhile for a query that would otherwise shuffle the same rows twice.
    """
    family = Family.of(db, column)
    if family is None or any(family.loose(db, name) for name in table_names):
        return (
            _run_repartitioned(db, column, table_names, query)
            if deal_out
            else query(db)
        )
    result_df = query(_BucketedView(db, family))
    hot_key_view = _FolderView(db, family.apart)
    return (
        result_df.unionByName(query(hot_key_view))
        if any(map(hot_key_view.paths, table_names))
        else result_df
    )


def _run_repartitioned(
    db: Database,
    column: str,
    table_names: Collection[str],
    query: Callable[[Database], DataFrame],
) -> DataFrame:
    """Run a query on tables repartitioned by `column`, processing hot keys separately."""
    baseline_df = query(db)
    # If Spark already broadcasts the join, there is no shuffle to avoid.
    if "BroadcastHashJoin" in baseline_df._jdf.queryExecution().sparkPlan().toString():
        return baseline_df
    key_counts_df = (
        union_all(db[name].select(column) for name in table_names)
        .groupBy(column)
        .count()
    )
    non_hot_row_count, hot_keys, is_null_hot = key_counts_df.selectExpr(
        f"coalesce(sum(count) FILTER (WHERE count <= {HOT_ROWS}), 0)",
        f"collect_list({column}) FILTER (WHERE count > {HOT_ROWS})",
        f"any({column} IS NULL AND count > {HOT_ROWS})",
    ).first()
    hot_keys_sql = ", ".join(f"{key}L" for key in hot_keys) or "NULL"
    is_hot = f"{column} IN ({hot_keys_sql})" + (
        f" OR {column} IS NULL" if is_null_hot else ""
    )
    num_partitions = max(
        db.spark.sparkContext.defaultParallelism,
        ceil(non_hot_row_count / ROWS_PER_TASK),
    )
    result_df = query(
        _RepartitionedView(db, column, f"({is_hot}) IS NOT TRUE", num_partitions)
    )
    if hot_keys or is_null_hot:
        result_df = result_df.unionByName(
            query(_HotKeyView(db, column, is_hot, len(hot_keys)))
        )
    return result_df


class _RepartitionedView(Database):
    """A view of the rows matching `condition`, hash-partitioned by `column`."""

    co_located = True

    def __init__(
        self, whole: Database, column: str, condition: str, num_partitions: int
    ):
        super().__init__(whole.spark, whole.folder.path)
        self._whole = whole
        self._column = column
        self._condition = condition
        self._tasks = num_partitions

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table. Parent partitions are bounded, so hint a hash join to avoid sorting."""
        df = (
            self._whole[name]
            .where(self._condition)
            .repartition(self._tasks, self._column)
        )
        return (
            df.hint("shuffle_hash") if _is_unique_on(self, name, self._column) else df
        )


class _HotKeyView(Database):
    """A view of the rows matching `condition`, which selects a known number of hot `keys`."""

    def __init__(self, whole: Database, column: str, condition: str, keys: int):
        super().__init__(whole.spark, whole.folder.path)
        self._whole = whole
        self._column = column
        self._condition = condition
        self._keys = keys

    def __getitem__(self, name: str) -> DataFrame:
        df = self._whole[name].where(self._condition)
        return (
            with_join_hint(df, self._keys)
            if _is_unique_on(self, name, self._column)
            else df
        )


def _is_unique_on(db: Database, name: str, column: str) -> bool:
    """Return whether `column` is the table's primary key and is known to be unique."""
    return get_table(name).key == (column,) and db.is_unique(name)


class _FolderView(Database):
    """A view that restricts each table to the paths within its `folders`."""

    def __init__(self, whole: Database, folders: dict[str, list[str]]):
        super().__init__(whole.spark, whole.folder.path)
        self._whole, self._folders = whole, folders

    def paths(self, name: str) -> list[str]:
        return listed_paths_within(self._whole, name, self._folders[name])


class _BucketedView(_FolderView):
    co_located = True

    def __init__(self, whole: Database, family: Family):
        super().__init__(whole, family.layers)
        self._family = family

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table's layers as whole folders, skipping files superseded by later writes."""
        table = get_table(name)
        layers = self._folders[name]
        active_paths = set(self.paths(name))
        df = Bucketed(table, self._family.column, self._family.count).read(
            self.spark, layers
        )
        if active_paths.issuperset(layers):
            return df
        files = map(path_of_uri, df.inputFiles())
        stale_file_names = [
            file.rpartition("/")[2]
            for file in files
            if not _is_listed(file, active_paths)
        ]
        return df.where(~col("_metadata.file_name").isin(stale_file_names)).select(
            *table.columns
        )


def _is_listed(path: str, listed_paths: Collection[str]) -> bool:
    return path in listed_paths or parent_of(path) in listed_paths
