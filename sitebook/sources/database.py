"""Read the firm's tables from a folder using their declared schemas."""

import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from sitebook.functions.routines import create_functions
from sitebook.functions.sql import all_not_null, month_start
from sitebook.model import FEEDS, TABLES, get_table
from sitebook.operators.dedupe import least_of_few_repeats, least_rows
from sitebook.operators.joins import no_rows, union_all
from sitebook.schema import DuplicatePolicy, Table
from sitebook.sources.files import (
    FileStats,
    Folder,
    as_pattern,
    fingerprint,
    list_files,
    parent_of,
)
from sitebook.sources.layouts import MONTH

MANIFEST = "_manifest.json"
RUN_RECORD = "_run.json"
# Streaming tables keep growing, so a stream writes a numbered manifest here each time it catches up.
STREAM_MANIFESTS = "_manifests"

# At or above this size, finding duplicate keys first is cheaper than sorting the whole table.
LARGE_TABLE_BYTES = 256 << 20

# Matches the path suffix of a month partition folder, or of a part file inside one.
_MONTH_PARTITION_PATTERN = re.compile(rf"/{MONTH}=[^/]+(/part-[^/]+)?\Z")


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from the stored files or has a different type."""


class Database:
    """A snapshot of the tables.

    The folder is either a raw extract with one `<table>.parquet` per table, or the output of a
    job. An output's manifest lists the files of every table, changed or not, so the output of
    one job can be the input of the next.
    """

    # Whether rows with the same key are co-located in all tables, e.g. by `buckets`.
    co_located = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        manifest = self.folder.read_json(MANIFEST) or _read_latest_manifest(
            self.folder / STREAM_MANIFESTS
        )
        if _is_unfinished(self.folder, manifest):
            raise FileNotFoundError(f"the job that writes {folder} has not finished")
        self.is_extract = manifest is None
        self._manifest = manifest or {"tables": {}, "datasets": {}, "marks": {}}

    @property
    def marks(self) -> dict[str, Any]:
        """Metadata that earlier jobs recorded for later ones, such as issued ids and feed offsets."""
        return self._manifest["marks"]

    @property
    def datasets(self) -> dict[str, dict[str, Any]]:
        """The path and schema of each auxiliary dataset, such as quarantined rows."""
        return {
            name: {**entry, "path": self.folder.resolve(entry["path"])}
            for name, entry in self._manifest["datasets"].items()
        }

    @property
    def tables(self) -> dict[str, list[str]]:
        """The paths of every table and feed."""
        return {table.name: self.paths(table.name) for table in TABLES + FEEDS}

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's files and folders."""
        table_paths = self._manifest["tables"].get(name, [f"{name}.parquet"])
        return [self.folder.resolve(path) for path in table_paths]

    def files(self, *names: str) -> dict[str, FileStats]:
        """Return the file sizes and modification times for each named table."""
        return list_files(self.spark, {name: self.paths(name) for name in names})

    def fingerprints(self, *names: str) -> dict[str, str]:
        """Return a hash of each table's file listing, for change detection."""
        return {
            name: fingerprint(file_stats)
            for name, file_stats in self.files(*names).items()
        }

    def _is_large(self, name: str) -> bool:
        cumulative_sizes = accumulate(
            Folder(self.spark, path).size() for path in self.paths(name)
        )
        return any(size >= LARGE_TABLE_BYTES for size in cumulative_sizes)

    def is_unique(self, name: str) -> bool:
        """Return whether the table's keys are known to be unique and non-null, e.g. after a load."""
        return (
            get_table(name).repeats is DuplicatePolicy.NEVER
            or uniqueness_marker(name) in self.marks
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table as stored, including duplicates."""
        return self.read(name, self.paths(name))

    def read(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read the given files and folders using the table's declared schema."""
        ddl = get_table(name).ddl
        if not paths:
            return no_rows(self.spark, ddl)
        return self.spark.read.schema(ddl).parquet(*map(as_pattern, paths))

    def partitioned(self, name: str, *expressions: str) -> DataFrame:
        """Read a table with extra `expressions`, plus `month` if it is partitioned by month.

        Filtering on that column, or using `prune_to_months`, prunes the other month partitions.
        """
        table = get_table(name)
        if table.month_column is None:
            return self[name].selectExpr("*", *expressions)
        paths_by_base = defaultdict(list)
        for path in self.paths(name):
            base_path, is_partitioned = _MONTH_PARTITION_PATTERN.subn("", path)
            paths_by_base[base_path if is_partitioned else None].append(path)
        dfs = (
            self._with_month(table, base_path, paths)
            for base_path, paths in paths_by_base.items()
        )
        return union_all(df.selectExpr("*", *expressions) for df in dfs)

    def _with_month(
        self, table: Table, base_path: str | None, paths: Sequence[str]
    ) -> DataFrame:
        """Read rows with `month` from the partitions under `base_path`, or from their date if it is None."""
        if base_path is None:
            month_expr = f"{month_start(table.month_column)} AS {MONTH}"
            return self.read(table.name, paths).selectExpr("*", month_expr)
        reader = self.spark.read.schema(f"{table.ddl}, {MONTH} date").option(
            "basePath", base_path
        )
        return reader.parquet(*map(as_pattern, paths))

    def with_computed(self, name: str) -> DataFrame:
        """Read a table and append its computed columns."""
        return self[name].selectExpr("*", *get_table(name).computed_columns)

    def keys(self, name: str) -> DataFrame:
        """Return the distinct keys of a table."""
        return self.records(name, *get_table(name).key)

    def records(self, name: str, *columns: str) -> DataFrame:
        """Return one row per non-null key, with the key and `columns` (all columns by default).

        Exact duplicates are dropped, and conflicts resolve to the row that sorts first. Only the
        columns that affect the result are read and shuffled.
        """
        return self.records_among(self[name], name, *columns)

    def records_among(self, df: DataFrame, name: str, *columns: str) -> DataFrame:
        """Like `records`, for a subset of the table that contains every row for each of its keys."""
        table = get_table(name)
        output_columns = list(dict.fromkeys([*table.key, *(columns or table.columns)]))
        if self.is_unique(name):
            return df.selectExpr(*output_columns)
        df = df.where(all_not_null(*table.key))
        value_columns = [column for column in table.columns if column not in table.key]
        while value_columns and value_columns[-1] not in output_columns:
            value_columns.pop()
        if table.repeats is DuplicatePolicy.COPIES or not value_columns:
            return df.selectExpr(*output_columns).distinct()
        is_sort_expensive = not self.co_located and self._is_large(name)
        deduplicate = least_of_few_repeats if is_sort_expensive else least_rows
        return deduplicate(df, table.key, value_columns).selectExpr(*output_columns)

    def dataset(self, name: str) -> DataFrame:
        """Read an auxiliary dataset, such as "quarantine/staff"."""
        datasets = self.datasets
        if name not in datasets:
            raise ValueError(
                f"{self.folder.path} has no dataset {name!r}, only {list(datasets)}"
            )
        schema = StructType.fromJson(datasets[name]["schema"])
        return (
            self.spark.read.schema(schema)
            .parquet(datasets[name]["path"])
            .select(schema.names)
        )

    def verify(self, table: Table) -> None:
        """Raise `SchemaMismatch` unless the files have every declared column with its declared type.

        A plain read with the declared schema would silently fill a missing column with nulls.
        Only one path is checked from each group of paths written or delivered together.
        """
        sample_paths = {
            parent_of(_MONTH_PARTITION_PATTERN.sub("/", path)): path
            for path in self.paths(table.name)
        }
        for path in sample_paths.values():
            folder = Folder(self.spark, path)
            if folder.exists() and all(
                name.startswith((".", "_")) for name in folder.names()
            ):
                continue
            dtypes = self.spark.read.parquet(as_pattern(path)).dtypes
            stored_types = {name.lower(): dtype for name, dtype in dtypes}
            # Whether a stored timestamp is inferred to have a time zone depends on the session.
            mismatches = [
                f"{field.name} is {stored_types.get(field.name, 'missing')}, not {field.type}"
                for field in table.fields
                if stored_types.get(field.name)
                not in (field.type, field.type.removesuffix("_ntz"))
            ]
            if mismatches:
                raise SchemaMismatch(f"{path}: {'; '.join(mismatches)}")

    def create_views(self) -> None:
        """Register the checksum functions and temp views of the ten tables, with computed columns."""
        create_functions(self.spark)
        for table in TABLES:
            self.with_computed(table.name).createOrReplaceTempView(table.name)


def open_job_output(spark: SparkSession, folder: str) -> Database:
    """Open a job's output. Fail on other folders so a mistyped path is not treated as empty history."""
    db = Database(spark, folder)
    if db.is_extract:
        raise FileNotFoundError(f"{folder} is not the output of a job")
    return db


def uniqueness_marker(name: str) -> str:
    """Return the `marks` key that flags a table as unique. Only jobs that skip key checks clear it."""
    return f"unique:{name}"


def prune_to_months(
    df: DataFrame, reference_df: DataFrame, date_column: str
) -> DataFrame:
    """Filter a `Database.partitioned` result to the months found in `date_column` of `reference_df`.

    The number of distinct months is small, so they are broadcast and the scan skips all other
    partitions. Spark applies dynamic partition pruning only when there is a comparison filter;
    the one here drops only nulls.
    """
    months_df = reference_df.where(
        f"{month_start(date_column)} <= {date_column}"
    ).selectExpr(f"{month_start(date_column)} {MONTH}")
    return df.join(broadcast(months_df.distinct()), MONTH, "left_semi")


def _is_unfinished(folder: Folder, manifest: dict[str, Any] | None) -> bool:
    if manifest is None:
        return folder.read_json(RUN_RECORD) is not None
    return (
        "with" in manifest and (folder / manifest["with"]).read_json(MANIFEST) is None
    )


def _read_latest_manifest(manifest_folder: Folder) -> dict[str, Any] | None:
    names = [name for name in manifest_folder.names() if name.endswith(".json")]
    return manifest_folder.read_json(names[-1]) if names else None
