"""Row lifetimes, expressed in the numbered steps of a feed.

A lifetime is an `id` with the steps at which it was created (`born`) and deleted (`died`).
Pre-existing rows have `born` = 0, and `died` is null for rows the feed never deletes. Ids are never
reused, so each has one lifetime, and a point-in-time existence check is a join instead of a replay.
"""

from pyspark.sql import DataFrame

from sitebook.functions.sql import exprs
from sitebook.operators.joins import lookup_join
from sitebook.operators.ordering import OrderedGroups
from sitebook.operators.rules import found_flag_column


def with_deletion_step(creations_df: DataFrame, deletes_df: DataFrame) -> DataFrame:
    """Add `died`: the first step after `born` at which a delete targets the id."""
    first_deletes_df = (
        lookup_join(
            deletes_df.selectExpr("id", "step"),
            creations_df.selectExpr("id", "born"),
            "id",
            "inner",
        )
        .where("step > born")
        .groupBy("id")
        .agg(*exprs("min(step) AS died"))
    )
    return creations_df.join(first_deletes_df, "id", "left")


def mark_exists_at_step(
    edits_df: DataFrame, lifetimes_df: DataFrame, column: str
) -> DataFrame:
    """Like `rules.mark_found`, but match only rows that exist just before each edit's `step`."""
    joined_df = lookup_join(
        edits_df, lifetimes_df.selectExpr("id", "born", "died"), {column: "id"}
    )
    exists_at_step = "born < step AND (died IS NULL OR died >= step)"
    return joined_df.selectExpr(
        *edits_df.columns,
        f"IF({exists_at_step}, true, NULL) AS {found_flag_column(column)}",
    )


def filter_unblocked_deletes(
    deletes_df: DataFrame, references_df: DataFrame
) -> DataFrame:
    """Return the deletes whose id is not referenced by any row existing at that step.

    `references_df` has the lifetimes of the referencing rows, with the referenced id in `held`. A
    running reference count per id avoids a many-to-many join between deletes and references.
    """
    events_df = (
        references_df.selectExpr(
            "held AS id", "stack(2, born, 1, died, -1) AS (step, change)"
        )
        .unionByName(deletes_df.selectExpr("id", "step", "0 AS change"))
        .where("step IS NOT NULL")
        .groupBy("id", "step")
        .agg(*exprs("sum(change) AS change"))
    )
    reference_counts = OrderedGroups.of(events_df, ["id"], ["step"]).with_running_sums(
        holders="change"
    )
    return reference_counts.rows.where("change = 0 AND holders = 0").selectExpr(
        "id", "step"
    )
