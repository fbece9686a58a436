"""Material price trends, outliers and quantiles."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import all_not_null, exprs, month_start
from sitebook.operators.joins import lookup_join
from sitebook.operators.medians import exact_medians
from sitebook.sources.database import Database
from sitebook.sources.scratch import materialize

# The sketch's rank error is at most 1 / QUANTILE_ACCURACY of a group's row count.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def unit_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's monthly unit price and its ratio to the previous calendar month's."""
    window = "OVER (PARTITION BY kind, unit ORDER BY price_month)"
    is_consecutive = f"lag(price_month) {window} = add_months(price_month, -1)"
    previous_price = f"IF({is_consecutive}, lag(unit_price) {window}, NULL)"
    return (
        _priced_purchases(Database(spark, data_dir))
        .groupBy(*exprs("kind", "unit", f"{month_start('ordered_on')} AS price_month"))
        .agg(
            *exprs(
                "count(*) AS purchase_count",
                "double(sum(price)) / double(sum(quantity)) AS unit_price",
            )
        )
        .selectExpr("*", f"unit_price / {previous_price} AS price_ratio")
    )


def overpriced_purchases(
    spark: SparkSession, data_dir: str, factor: float = 3
) -> DataFrame:
    """Return purchases whose unit price exceeds `factor` times the material's median that year."""
    group_cols = ["kind", "unit", "year"]
    purchases = materialize(
        _priced_purchases(Database(spark, data_dir), "employee_id").selectExpr(
            "material_id",
            "employee_id",
            "kind",
            "unit",
            "year(ordered_on) AS year",
            "double(price) / double(quantity) AS unit_price",
        )
    )
    return (
        lookup_join(
            purchases,
            exact_medians(purchases, group_cols, "unit_price"),
            group_cols,
            "inner",
        )
        .where(f"unit_price > {factor} * median")
        .selectExpr("* EXCEPT (unit, year, median)", "median AS median_unit_price")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of purchase prices per material kind.

    Each estimate is an actual price from the data. The sketch uses doubles, and a few hundred very
    large prices can map to the same double, so a second pass counts them to select the right one.
    """
    purchases = (
        Database(spark, data_dir)
        .records("material", "kind", "price")
        .where("price >= 0")
        .selectExpr("struct(kind) AS group", "price", "double(price) AS rough")
    )
    probabilities = ", ".join(map(str, QUANTILES.values()))
    sketch_expr = f"approx_percentile(rough, array({probabilities}), {QUANTILE_ACCURACY}) AS estimates"
    estimates = materialize(
        purchases.groupBy("group").agg(*exprs("count(*) AS total", sketch_expr))
    )
    quantile_exprs = (f"""coalesce(
            min(price) FILTER (WHERE double(price) = estimates[{i}] AND up_to >= {probability} * total),
            max(price) FILTER (WHERE double(price) = estimates[{i}])
        ) AS {name}""" for i, (name, probability) in enumerate(QUANTILES.items()))
    bucket_expr = " + ".join(
        f"int(rough > estimates[{i}])" for i in range(len(QUANTILES))
    )
    candidate_expr = "IF(array_contains(estimates, rough), price, NULL)"
    return (
        lookup_join(purchases, estimates, "group", "inner")
        .groupBy(
            *exprs(
                *estimates.columns,
                f"{bucket_expr} AS zone",
                f"{candidate_expr} AS price",
            )
        )
        .count()
        .selectExpr(
            "*", "sum(count) OVER (PARTITION BY group ORDER BY zone, price) AS up_to"
        )
        .groupBy(*exprs("group.kind AS kind", "total AS purchase_count"))
        .agg(*exprs(*quantile_exprs))
    )


def _priced_purchases(db: Database, *extra_cols: str) -> DataFrame:
    """Return purchases with a positive price and quantity and a non-null kind, unit and date."""
    required_cols = ("kind", "unit", "ordered_on")
    purchases = db.records("material", *required_cols, "quantity", "price", *extra_cols)
    return purchases.where(
        f"price > 0 AND quantity > 0 AND {all_not_null(*required_cols)}"
    )
