"""Copy-on-write table updates that rewrite only the files containing changed rows.

An initial scan finds those files. It reads only the key columns and skips row groups outside the
key range. The new snapshot references all other files in place, so the cost scales with the size
of the change rather than the size of the table.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from sitebook.operators.joins import lookup_join
from sitebook.operators.keysets import KeySet
from sitebook.schema import Table
from sitebook.sources.database import Database, prune_to_months
from sitebook.sources.files import parent_of, path_of_uri, get_tracking_path
from sitebook.sources.run import Run
from sitebook.sources.steps import Step

Transform = Callable[[DataFrame], DataFrame]

REMAINING = "removed=false"
REMOVED = "removed=true"

# The column that exposes the size of each row's source file to `affected_filter`.
FILE_BYTES_COLUMN = "_file_bytes"


@dataclass(frozen=True)
class RewriteResult:
    """The result of a rewrite: the written `step` and the rows of the `untouched` files."""

    step: Step
    untouched: DataFrame

    def rows(self, *default_exprs: str) -> DataFrame:
        """Return all rows, including removed ones. `default_exprs` fill new columns in untouched rows."""
        untouched_df = self.untouched.selectExpr("*", *default_exprs)
        return self.step.read().select(*untouched_df.columns).unionByName(untouched_df)


def rewrite_affected_files(
    run: Run,
    table: Table,
    affected_filter: Transform | None,
    transform: Transform,
    measures: Mapping[str, str] | None = None,
) -> RewriteResult:
    """Rewrite the files that contain an affected row by applying `transform` to all their rows.

    `affected_filter` selects the affected rows; if it is None, every file is rewritten.
    `transform` may also add rows and columns. Rows that it flags as `removed` are stored outside
    the table, in the `removed=true` partition of the dataset named after the table.
    """
    db = run.db
    affected_paths, untouched_paths = (
        split_files(db, table, affected_filter)
        if affected_filter
        else (db.paths(table.name), [])
    )
    transformed_df = transform(db.read(table.name, affected_paths))
    has_removed_flag = "removed" in transformed_df.columns
    live_predicate = "NOT removed" if has_removed_flag else "true"
    step = run.write(
        table.name,
        transformed_df,
        partition_by=["removed"] if has_removed_flag else [],
        measures={"remaining": f"count_if({live_predicate})", **(measures or {})},
        layout=run.layout(table, live_predicate),
    )
    written_path = step.partition(REMAINING) if has_removed_flag else step.data.path
    run.keep(table, untouched_paths)
    if step.measured["remaining"] or not untouched_paths:
        run.extend(table, written_path)
    return RewriteResult(step, db.read(table.name, untouched_paths))


def matching(keys_df: DataFrame, on: Mapping[str, str]) -> Transform:
    """Build a semi-join filter against `keys_df`. `on` maps table columns to `keys_df` columns."""
    return partial(
        _filter_by_keys, KeySet.of(keys_df.select(*on.values()).distinct().toDF(*on))
    )


def make_key_filter(table: Table, keys_df: DataFrame) -> Transform:
    """Build a filter for rows whose key is in `keys_df`, scanning only those keys' month partitions."""
    key_set = KeySet.of(keys_df.select(*table.key).distinct())
    date_column = table.month_column
    return lambda rows: _filter_by_keys(
        key_set,
        prune_to_months(rows, key_set.rows, date_column) if date_column else rows,
    )


def _filter_by_keys(wanted: KeySet, rows: DataFrame) -> DataFrame:
    join_keys = wanted.rows.columns
    return lookup_join(
        rows.where(wanted.spans(join_keys[0])), wanted.rows, join_keys, "left_semi"
    )


def split_files(
    db: Database, table: Table, affected_filter: Transform
) -> tuple[list[str], list[str]]:
    """Split a table's paths into those that contain an affected row and those that do not.

    The driver collects one path per file, as it does when Spark lists the table.
    """
    df = db.partitioned(
        table.name,
        "_metadata.file_path _file",
        f"_metadata.file_size {FILE_BYTES_COLUMN}",
    )
    listed_paths = dict.fromkeys(db.paths(table.name))
    affected_uris = affected_filter(df).select("_file").distinct().collect()
    affected_paths = {
        get_tracking_path(path_of_uri(uri), listed_paths) for (uri,) in affected_uris
    }
    replaced_paths = affected_paths | {
        parent_of(path) for path in affected_paths.difference(listed_paths)
    }
    untouched_paths = sorted(
        {get_tracking_path(path_of_uri(uri), listed_paths) for uri in df.inputFiles()}
        - affected_paths
    )
    sibling_files = (
        file for file in untouched_paths if parent_of(file) in replaced_paths
    )
    return sorted(affected_paths), [
        *(path for path in listed_paths if path not in replaced_paths),
        *sibling_files,
    ]
