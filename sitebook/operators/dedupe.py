"""Deduplication operators that select one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sitebook.functions.sql import exprs
from sitebook.operators.constraints import find_duplicate_keys
from sitebook.operators.joins import lookup_join
from sitebook.operators.sieve import split_by_bloom_filter
from sitebook.sources.scratch import materialize


def nulls_last_sort_key(values: Sequence[str]) -> str:
    """Return a SQL struct that sorts by `values` from left to right, with nulls last."""
    return f"struct({', '.join(f'{value} IS NULL AS _no_{value}, {value}' for value in values)})"


def least_rows(rows: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Return the minimum row per key, comparing `values` from left to right with nulls last.

    The result does not depend on row order. Partial aggregation shuffles only one candidate per
    key and task, regardless of how many duplicates a key has.
    """
    min_df = rows.groupBy(*exprs(*key)).agg(
        *exprs(f"min({nulls_last_sort_key(values)}) AS _least")
    )
    return min_df.selectExpr(*key, *(f"_least.{value}" for value in values))


def drop_exact_duplicates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like `distinct`, but optimized for wide rows with few duplicate keys.

    Only candidate duplicates are shuffled as full rows.
    """
    duplicate_keys = materialize(
        rows.groupBy(*key).count().where("count > 1").select(*key)
    )
    candidates, unique_df = split_by_bloom_filter(rows, duplicate_keys)
    return unique_df.unionByName(candidates.distinct())


def least_of_few_repeats(
    rows: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Like `least_rows`, but optimized for non-null keys with few duplicates.

    Only rows with a duplicate key are sorted.
    """
    rows = rows.selectExpr(*key, *values)
    duplicate_keys = materialize(find_duplicate_keys(rows, key).selectExpr(*key))
    deduplicated_df = least_rows(
        lookup_join(rows, duplicate_keys, key, "left_semi"), key, values
    )
    return lookup_join(rows, duplicate_keys, key, "left_anti").unionByName(
        deduplicated_df
    )
