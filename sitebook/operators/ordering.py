"""Row numbers, ranks and running aggregates without a window over a whole table or skewed group.

Rows are range-partitioned into blocks of similar size. Each block is processed independently, and
only per-block summaries are exchanged. Spark samples the range boundaries, so the blocks are
materialized before they are reused.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from sitebook.functions.sql import exprs
from sitebook.operators.joins import lookup_join
from sitebook.sources.scratch import materialize

# monotonically_increasing_id() stores the row's position in its partition in the lowest 33 bits.
_POSITION_IN_BLOCK = f"monotonically_increasing_id() % {2**33}L"

# SQL templates that combine an aggregate over earlier blocks with the one inside a block.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
}


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str, first: int = 1
) -> DataFrame:
    """Set the column `name` to consecutive row numbers from `first`, ordered by `order_by`.

    If `order_by` is unique, the numbers are deterministic across partitionings and retries.
    """
    sort_exprs = exprs(*order_by)
    blocks_df = materialize(
        df.repartitionByRange(*sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .selectExpr(
            "*", "spark_partition_id() AS _block", f"{_POSITION_IN_BLOCK} AS _position"
        )
    )
    sizes = dict(
        blocks_df.groupBy("_block").count().collect()
    )  # One row per shuffle partition.
    preceding_sizes = (sizes.get(block, 0) for block in range(max(sizes, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=first)
    )
    row_number = F.expr(f"array({offsets})[_block] + _position")
    return blocks_df.withColumn(name, row_number).drop("_block", "_position")


def rank_descending(df: DataFrame, column: str, unique_by: str, name: str) -> DataFrame:
    """Add the descending rank of `column` as `name`. Ties share a rank, as in SQL `rank()`.

    `unique_by` is a tiebreaker that lets a frequent value be split across several blocks.
    """
    numbered_df = number_rows(df, [f"-{column}", unique_by], "_number")
    ranks_df = numbered_df.groupBy(column).agg(*exprs(f"min(_number) AS {name}"))
    return lookup_join(numbered_df.drop("_number"), ranks_df, column, "inner")


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of ordered rows, range-partitioned so that no task holds all of a large group."""

    blocks: DataFrame
    order_by: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Group rows, treating nulls as equal. `order_by` must be unique within each group."""
        group_expr = f"struct({', '.join(group_by)})" if group_by else "0"
        partitioned_df = df.repartitionByRange(*exprs(*group_by, *order_by))
        blocks_df = partitioned_df.selectExpr(
            "*", f"{group_expr} AS _group", "spark_partition_id() AS _block"
        )
        return cls(materialize(blocks_df), tuple(order_by))

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop("_group", "_block")

    def where(self, condition: str) -> "OrderedGroups":
        return replace(self, blocks=self.blocks.where(condition))

    def with_running_sums(self, **named_exprs: str) -> "OrderedGroups":
        """Add the running sum of each expression within its group, including the current row."""
        return self._scan("sum", "CURRENT ROW", named_exprs)

    def with_previous(
        self, name: str, *columns: str, where: str = "true"
    ) -> "OrderedGroups":
        """Add the group's latest preceding row that satisfies `where`, or null if there is none.

        The row is a struct of the ordering columns and `columns`.
        """
        row_expr = f"IF({where}, struct({', '.join([*self.order_by, *columns])}), NULL)"
        return self._scan("max", "1 PRECEDING", {name: row_expr})

    def _scan(
        self, agg_func: str, frame_end: str, named_exprs: dict[str, str]
    ) -> "OrderedGroups":
        block_window = (
            f"OVER (PARTITION BY _group, _block ORDER BY {', '.join(self.order_by)} "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        )
        partial_df = self.blocks.selectExpr(
            "*",
            *(
                f"{agg_func}({expr}) {block_window} AS _own_{name}"
                for name, expr in named_exprs.items()
            ),
        )
        # Safe to broadcast: only one group can cross each boundary, so it has fewer rows than
        # there are blocks.
        carry_df = broadcast(self._carried_in(agg_func, named_exprs))
        combined_exprs = (
            f"{_COMBINE_TEMPLATES[agg_func].format(f'_carried_{name}', f'_own_{name}')} AS {name}"
            for name in named_exprs
        )
        joined_df = partial_df.join(carry_df, ["_group", "_block"], "left")
        return replace(
            self, blocks=joined_df.selectExpr(*self.blocks.columns, *combined_exprs)
        )

    def _carried_in(self, agg_func: str, named_exprs: dict[str, str]) -> DataFrame:
        """For each block that continues a group, aggregate over the group's preceding blocks."""
        window_spec = "PARTITION BY _group ORDER BY _block"
        preceding_window = (
            f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        return (
            self.blocks.groupBy("_group", "_block")
            .agg(
                *exprs(
                    *(
                        f"{agg_func}({expr}) AS {name}"
                        for name, expr in named_exprs.items()
                    )
                )
            )
            .selectExpr(
                "_group",
                "_block",
                f"row_number() OVER ({window_spec}) > 1 AS _continues",
                *(
                    f"{agg_func}({name}) {preceding_window} AS _carried_{name}"
                    for name in named_exprs
                ),
            )
            .where("_continues")
        )
