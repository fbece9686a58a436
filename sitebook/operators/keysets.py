"""Materialized key sets with min/max bounds, used for data skipping on sorted files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from sitebook.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class KeySet:
    """Distinct keys, with the `lowest` and `highest` values of their first column, an id."""

    rows: DataFrame
    lowest: int | None
    highest: int | None

    @classmethod
    def of(cls, keys_df: DataFrame) -> "KeySet":
        """Materialize distinct keys, so that a small set can be joined without a shuffle."""
        id_column = keys_df.columns[0]
        df, bounds = materialize_with_metrics(
            keys_df, lowest=f"min({id_column})", highest=f"max({id_column})"
        )
        return cls(df, **bounds)

    def spans(self, column: str) -> str:
        """Return a range predicate on `column` that covers all ids and pushes down to Parquet."""
        if self.lowest is None:
            return "false"
        if self.lowest == self.highest:
            return f"{column} = {self.lowest}L"
        return f"{column} >= {self.lowest}L AND {column} <= {self.highest}L"
