"""Exact medians for groups of any size. Spark's built-in median buffers each group in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sitebook.functions.sql import exprs
from sitebook.operators.joins import lookup_join
from sitebook.operators.ordering import OrderedGroups
from sitebook.sources.scratch import materialize

# Buckets per factor of e. All positive doubles fit into 1.5 million such buckets.
HISTOGRAM_RESOLUTION = 1024


def exact_medians(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Compute the `median` of a positive column per group, averaging the middle two if even-sized.

    A log-scale histogram locates the buckets containing the middle values, and only those buckets
    are sorted. `df` is scanned twice, and the grouping columns must not be null.
    """
    bucketed_df = df.selectExpr(
        *group_by, column, f"floor(ln({column}) * {HISTOGRAM_RESOLUTION}) AS bucket"
    )
    bucket_key = [*group_by, "bucket"]
    candidates_df = (
        lookup_join(
            bucketed_df,
            materialize(_find_median_buckets(bucketed_df, group_by)),
            bucket_key,
            "inner",
        )
        .groupBy(*exprs(*bucket_key, "low", "high", column))
        .agg(*exprs("count(*) AS held"))
    )
    return materialize(
        OrderedGroups.of(candidates_df, bucket_key, [column])
        .with_running_sums(through="held")
        .rows.where("through >= low AND through - held < high")
        .groupBy(*exprs(*group_by))
        .agg(*exprs(f"(min({column}) + max({column})) / 2 AS median"))
    )


def _find_median_buckets(bucketed_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the buckets containing a middle value, with bucket-relative ranks `low` and `high`."""
    partition_clause = f"PARTITION BY {', '.join(group_by)}"
    return (
        bucketed_df.groupBy(*exprs(*group_by, "bucket"))
        .agg(*exprs("count(*) AS held"))
        .selectExpr(
            "*",
            f"sum(held) OVER ({partition_clause} ORDER BY bucket) - held AS below",
            f"sum(held) OVER ({partition_clause}) AS size",
        )
        .selectExpr(
            "*", "(size + 1) DIV 2 - below AS low", "size DIV 2 + 1 - below AS high"
        )
        .where("low <= held AND high >= 1")
        .selectExpr(*group_by, "bucket", "low", "high")
    )
