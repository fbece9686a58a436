"""Order duration prediction and order segmentation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import all_not_null, day
from sitebook.functions.text import trim_and_lower
from sitebook.operators.joins import lookup_join
from sitebook.operators.mixtures import cluster_compositions
from sitebook.operators.regression import fit_and_predict
from sitebook.sources.database import Database

# Example description: "roof renewal, 120 m2, narrow access".
WORK_TYPE_EXPR = r"regexp_extract(description, r'\A[^,;0-9]*', 0)"
AREA_EXPR = (
    r"try_cast(regexp_extract(description, r'(?i)\b([0-9]{1,9}) ?m2', 1) AS DOUBLE)"
)


def predict_order_duration(
    spark: SparkSession, data_dir: str, cut_off: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the construction duration in days of each order that had not ended before `cut_off`.

    Log duration is modelled as an intercept per work type plus a linear term in log area. Both
    features are parsed from the description.
    """
    orders = (
        Database(spark, data_dir)["job_order"]
        .where("start_date <= coalesce(end_date, start_date)")
        .selectExpr(
            "order_id",
            f"(end_date < {day(cut_off)}) IS TRUE AS known",
            "datediff(end_date, start_date) AS actual_days",
            "log1p(actual_days) AS log_days",
            f"coalesce({trim_and_lower(WORK_TYPE_EXPR)}, '') AS work",
            f"log1p(coalesce({AREA_EXPR}, 0)) AS log_area",
            "IF(log_area = 0, 1D, 0D) AS area_missing",
        )
    )
    predictions = fit_and_predict(
        orders.where("known"),
        orders.where("NOT known"),
        target="log_days",
        features=["log_area", "area_missing"],
        groups=["work"],
    )
    days_expr = "IF(prediction < 0, 0D, round(expm1(prediction), 1))"
    return predictions.selectExpr(
        "order_id", "actual_days", f"{days_expr} AS predicted_days"
    )


def segment_orders(
    spark: SparkSession, data_dir: str, num_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster orders into work types by each material kind's share of their purchases."""
    db = Database(spark, data_dir)
    counts = (
        db.records("material", "order_id", "kind")
        .where(all_not_null("order_id", "kind"))
        .groupBy("order_id", "kind")
        .count()
    )
    matched_counts = lookup_join(counts, db.keys("job_order"), "order_id", "left_semi")
    clustered = cluster_compositions(
        matched_counts.toDF("id", "ingredient", "count"), num_segments, seed
    )
    return clustered.toDF("order_id", "purchase_count", "segment")
