"""Audit checks and sampling for purchases."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import all_not_null, exprs
from sitebook.operators.joins import lookup_join
from sitebook.operators.ordering import OrderedGroups
from sitebook.sources.database import Database

# Purchases that match on all of these columns are potential duplicates.
DUPLICATE_MATCH_COLUMNS = ("order_id", "kind", "quantity", "unit", "price", "vendor")


def double_entered_purchases(
    spark: SparkSession, data_dir: str, max_days: int = 7
) -> DataFrame:
    """Return purchases that follow a matching purchase with a different id within `max_days`."""
    purchases = (
        Database(spark, data_dir)["material"]
        .where(all_not_null("order_id", "price", "ordered_on"))
        .selectExpr(
            "material_id",
            "ordered_on",
            *DUPLICATE_MATCH_COLUMNS,
            f"xxhash64({', '.join(DUPLICATE_MATCH_COLUMNS)}) AS digest",
        )
    )
    # Most purchases have no match, so filter them out by hash before sorting.
    duplicate_hashes = (
        purchases.groupBy("digest")
        .agg(*exprs("min(material_id) < max(material_id) AS shared"))
        .where("shared")
    )
    candidates = lookup_join(
        purchases, duplicate_hashes, "digest", "left_semi"
    ).distinct()
    return (
        OrderedGroups.of(
            candidates, DUPLICATE_MATCH_COLUMNS, ["ordered_on", "material_id"]
        )
        .with_previous("previous")
        .rows.selectExpr(
            "material_id",
            "previous.material_id AS previous_id",
            "order_id",
            "price",
            "datediff(ordered_on, previous.ordered_on) AS gap_days",
        )
        .where(f"gap_days <= {max_days}")
    )


def purchases_out_of_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return material purchases outside the order's construction period or the buyer's employment.

    There is one row per violated bound, with the number of days the purchase falls outside it.
    """
    db = Database(spark, data_dir)
    purchases = db["material"].selectExpr(
        "material_id", "order_id", "employee_id", "ordered_on"
    )
    purchases = lookup_join(
        purchases, db.records("job_order", "start_date", "end_date"), "order_id"
    )
    purchases = lookup_join(
        purchases, db.records("staff", "hired_on", "left_on"), "employee_id"
    )
    violations_expr = """stack(4,
        'before_start', datediff(start_date, ordered_on),
        'after_end', datediff(ordered_on, end_date),
        'before_hiring', datediff(hired_on, ordered_on),
        'after_leaving', datediff(ordered_on, left_on)) AS (reason, days_off)"""
    # Violations are rare, so deduplicate after the filter rather than before the joins.
    return (
        purchases.selectExpr("material_id", violations_expr)
        .where("days_off > 0")
        .distinct()
    )


def purchase_audit_sample(
    spark: SparkSession, data_dir: str, per_person: int = 5, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of each buyer's purchases, deterministic for a given input and seed.

    The purchases with the lowest seeded hashes are selected. Spark applies the limit within each
    task before the shuffle, so high-volume buyers do not cause skew.
    """
    db = Database(spark, data_dir)
    purchases = db.records("material", "employee_id").where("employee_id IS NOT NULL")
    counts = purchases.groupBy("employee_id").agg(*exprs("count(*) AS purchase_count"))
    window = (
        f"PARTITION BY employee_id ORDER BY xxhash64({seed}L, material_id), material_id"
    )
    return (
        purchases.selectExpr(f"row_number() OVER ({window}) AS pick_no", "*")
        .where(f"pick_no <= {per_person}")
        .join(counts, "employee_id")
    )
