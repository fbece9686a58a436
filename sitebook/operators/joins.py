"""Natural joins and skew-tolerant joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sitebook.sources.scratch import materialize_with_metrics

# Approximate number of right-side rows per salted join key in a sharded join.
SHARD_SIZE = 256

# Broadcast threshold for `with_join_hint`. This many narrow rows take some tens of megabytes.
BROADCAST_MAX_ROWS = 300_000


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "left",
    co_located: bool = False,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a lookup `table` with few rows per key.

    `on` names shared columns, or maps expressions over `df` to columns of `table`. The result
    has the columns of `df` followed by the non-key columns of `table`.

    Adaptive query execution (AQE) broadcasts `table` if it is small at runtime, and otherwise
    splits a skewed key across tasks. It does the latter only for a join fed directly by two
    shuffles of its own, whose partitioning no downstream operator relies on. Joining on computed
    copies of the keys guarantees that, even right after an aggregation or another join on the same
    key. `co_located` inputs are bucketed by the key, have no skew, and join without a shuffle.
    """
    if not isinstance(on, Mapping):
        on = {name: name for name in ([on] if isinstance(on, str) else on)}
    join_keys = [f"_key_{position}" for position in range(len(on))]

    def alias_keys(keys: Iterable[str]) -> list[str]:
        template = "{0} AS {1}" if co_located else "greatest({0}, {0}) AS {1}"
        return list(map(template.format, keys, join_keys))

    lookup_columns = [f"`{name}`" for name in table.columns if name not in on.values()]
    left = df.selectExpr("*", *alias_keys(on))
    right = table.selectExpr(*alias_keys(on.values()), *lookup_columns)
    return left.join(right, join_keys, how).drop(*join_keys)


def with_join_hint(table: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a narrow table with few rows, and a sort-merge join otherwise.

    The planner's estimate is based on file size, and sorted ids compress to almost nothing.
    """
    return table.hint("broadcast" if row_count <= BROADCAST_MAX_ROWS else "merge")


def sharded_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Perform a salted inner join, for keys that may have many rows on both sides.

    AQE detects skew from input size, so it misses a small key whose output is quadratic. The right
    rows of such a key are hashed into shards by the expression `spread_by`, and its left rows are
    replicated to every shard.
    """
    hot_keys_df, metrics = materialize_with_metrics(
        right.groupBy(*on).count().where(f"count > {SHARD_SIZE}").toDF(*on, "_size"),
        keys="count(*)",
    )
    if metrics["keys"] == 0:
        return left.join(right, list(on))
    num_shards = f"coalesce(_size DIV {SHARD_SIZE}, 0) + 1"
    left_salt = f"explode(sequence(0, {num_shards} - 1))"
    right_salt = f"pmod(xxhash64({spread_by}), {num_shards})"
    left, right = (
        lookup_join(df, hot_keys_df, on).selectExpr(*df.columns, f"{salt} AS _shard")
        for df, salt in ((left, left_salt), (right, right_salt))
    )
    return left.join(right.hint("merge"), [*on, "_shard"]).drop("_shard")


def shared_columns(left: DataFrame, right: DataFrame) -> dict[str, str]:
    """Map left column names to the right column names that match them, ignoring case."""
    right_names = {name.lower(): name for name in right.columns}
    return {
        name: right_names[name.lower()]
        for name in left.columns
        if name.lower() in right_names
    }


def natural_join(
    first: DataFrame, *others: DataFrame, how: str = "inner", co_located: bool = False
) -> DataFrame:
    """Join from left to right on all shared column names, keeping one copy of each.

    `how` is "inner" or "left". Nulls and empty strings never match. Inputs with no shared column
    raise `ValueError` rather than being cross joined. See `lookup_join` for `co_located`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a natural join is 'inner' or 'left', not {how!r}")

    def join_pair(left: DataFrame, right: DataFrame) -> DataFrame:
        join_keys = shared_columns(left, right)
        if not join_keys:
            raise ValueError(f"{left.columns} and {right.columns} share no column name")
        for name, dtype in right.dtypes:
            if dtype == "string" and name in join_keys.values():
                right = right.where(f"{name} != ''")
        return lookup_join(left, right, join_keys, how, co_located)

    return reduce(join_pair, others, first)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given DDL schema, which the optimizer knows is empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))").where(
        "false"
    )
