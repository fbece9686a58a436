"""Linear regression with a separate intercept for each of any number of nested groups.

One-hot encoding would need a weight per vendor or spelling variant inside the solver. Here the
groups stay in a DataFrame: the slopes are estimated from within-group variation (a fixed-effects
fit), and each group's intercept is its mean residual, shrunk toward the parent group's intercept
when it has few rows. Fitting takes one aggregation, and an unseen group falls back to its nearest
known ancestor.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from sitebook.functions.sql import exprs
from sitebook.operators.joins import lookup_join
from sitebook.sources.scratch import materialize_with_metrics

# Weight of the parent group in a group's intercept, expressed as a number of rows.
PRIOR_ROWS = 2
# L2 regularization; keeps the slopes near zero when the features have little variance.
RIDGE_PENALTY = 1.0
# How far a prediction may lie outside the range of the training targets.
MARGIN = 1.0


@dataclass(frozen=True)
class NestedRegression:
    """Linear model of the form `target = group intercept + dot(slopes, features)`."""

    groups: Sequence[str]
    slopes: dict[str, float]
    cells: DataFrame
    overall_level: float
    bounds: tuple[float, float]

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, features: Sequence[str], groups: Sequence[str]
    ) -> "NestedRegression | None":
        """Fit the model, or return None if `df` is empty.

        The rows must not contain nulls. `groups` are ordered from coarsest to finest.
        """
        variables = [*features, target]
        pairs = [(feature, variable) for feature in features for variable in variables]
        group_stats, metrics = materialize_with_metrics(
            df.groupBy(*exprs(*groups)).agg(
                *exprs(
                    "count(*) AS size",
                    f"min({target}) AS lowest",
                    f"max({target}) AS highest",
                    *(f"avg({variable}) AS {variable}" for variable in variables),
                    *(f"covar_pop({a}, {b}) AS {a}_with_{b}" for a, b in pairs),
                )
            ),
            size="sum(size)",
            lowest="min(lowest)",
            highest="max(highest)",
            **{variable: f"sum(size * {variable})" for variable in variables},
            **{f"{a}_with_{b}": f"sum(size * {a}_with_{b})" for a, b in pairs},
        )
        if not metrics["size"]:
            return None
        scatter = np.array([metrics[f"{a}_with_{b}"] for a, b in pairs]).reshape(
            len(features), -1
        )
        coefficients = np.linalg.solve(
            scatter[:, :-1] + RIDGE_PENALTY * np.eye(len(features)), scatter[:, -1]
        )
        slopes = dict(zip(features, coefficients.tolist()))
        explained_sum = sum(
            slope * metrics[feature] for feature, slope in slopes.items()
        )
        return cls(
            groups,
            slopes,
            group_stats.selectExpr(
                *groups,
                "size",
                f"size * ({target} - {_dot_product_expr(slopes)}) AS residual",
            ),
            overall_level=(metrics[target] - explained_sum) / metrics["size"],
            bounds=(metrics["lowest"] - MARGIN, metrics["highest"] + MARGIN),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column, clipped to `bounds`."""
        joined, intercept = df, f"{self.overall_level!r}D"
        for depth in range(1, len(self.groups) + 1):
            group_columns = self.groups[:depth]
            totals = self.cells.groupBy(*exprs(*group_columns)).agg(
                *exprs(
                    f"sum(size) AS _size_{depth}", f"sum(residual) AS _residual_{depth}"
                )
            )
            joined = lookup_join(joined, totals, group_columns)
            intercept = (
                f"(coalesce(_residual_{depth}, 0) + {PRIOR_ROWS} * {intercept})"
                f" / (coalesce(_size_{depth}, 0) + {PRIOR_ROWS})"
            )
        low, high = self.bounds
        clipped = f"least(greatest({intercept} + {_dot_product_expr(self.slopes)}, {low!r}D), {high!r}D)"
        return joined.selectExpr(*df.columns, f"{clipped} AS prediction")


def fit_and_predict(
    train_df: DataFrame,
    df: DataFrame,
    target: str,
    features: Sequence[str],
    groups: Sequence[str],
) -> DataFrame:
    """Fit on `train_df` and add `prediction` to `df`; it is null if `train_df` is empty."""
    model = NestedRegression.fit(train_df, target, features, groups)
    return (
        model.predict(df) if model else df.selectExpr("*", "double(NULL) AS prediction")
    )


def _dot_product_expr(slopes: dict[str, float]) -> str:
    return f"({' + '.join(f'{slope!r}D * {feature}' for feature, slope in slopes.items())})"
