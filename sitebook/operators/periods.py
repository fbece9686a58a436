"""Operations on inclusive date periods, stored in the columns `date_from` and `date_to`.

Periods are never exploded into days. Windows run only after rows are aggregated by start date, so
their size is bounded by the number of distinct dates, however many rows a key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sitebook.functions.sql import exprs, month_start, months
from sitebook.operators.joins import lookup_join, sharded_join


def keep_longest_per_start(periods_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the longest period per key and start date. The covered days are unchanged."""
    return periods_df.groupBy(*exprs(*key, "date_from")).agg(
        *exprs("max(date_to) AS date_to")
    )


def disjoint_periods(periods_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return non-overlapping periods that cover the same days for each key."""
    return (
        _with_prior_coverage(periods_df, key)
        .selectExpr(*key, "greatest(date_from, covered_to + 1) AS date_from", "date_to")
        .where("date_from <= date_to")
    )


def label_islands(periods_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add `run_from`, the first day of the island (run of consecutive days) a period belongs to.

    Periods that start an island also get `idle_days`, the gap since the key's previous island.
    """
    is_island_start = "(datediff(date_from, covered_to) <= 1) IS NOT TRUE"
    islands_df = _with_prior_coverage(periods_df, key).selectExpr(
        *key,
        "date_from",
        f"max(IF({is_island_start}, date_from, NULL)) OVER ({_window_by_start(key)}) AS run_from",
        f"IF({is_island_start}, datediff(date_from, covered_to) - 1, NULL) AS idle_days",
    )
    return lookup_join(periods_df, islands_df, [*key, "date_from"], "inner")


def overlapping_pairs(periods_df: DataFrame, key: str, label: str) -> DataFrame:
    """Return each pair of a key's overlapping periods once. `label` must be unique within a key.

    Returns the key, `label_a` < `label_b`, `overlap_from` and `overlap_to`. Two periods overlap
    exactly when the later one starts inside the earlier one, so a period is joined only to those
    that start in a month it spans. The cost scales with the number of overlaps, not of all pairs.
    """
    earlier_df = periods_df.selectExpr(
        key,
        f"struct(date_from, {label} AS label, date_to) AS earlier",
        f"explode({months('date_from', 'date_to')}) AS month",
    )
    later_df = periods_df.selectExpr(
        key,
        f"struct(date_from, {label} AS label, date_to) AS later",
        f"{month_start('date_from')} AS month",
    )
    return (
        sharded_join(earlier_df, later_df, [key, "month"], spread_by="later.label")
        .where("earlier < later AND later.date_from <= earlier.date_to")
        .selectExpr(
            key,
            "least(earlier.label, later.label) AS label_a",
            "greatest(earlier.label, later.label) AS label_b",
            "later.date_from AS overlap_from",
            "least(earlier.date_to, later.date_to) AS overlap_to",
        )
    )


def _window_by_start(key: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(key)} ORDER BY date_from"


def _with_prior_coverage(periods_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add `covered_to`, the latest end date among the key's periods that start earlier."""
    preceding_window = (
        f"{_window_by_start(key)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return keep_longest_per_start(periods_df, key).selectExpr(
        "*", f"max(date_to) OVER ({preceding_window}) AS covered_to"
    )
