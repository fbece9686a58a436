"""Cost and spend reports for orders, buyers and vendors."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import all_not_null, exprs, total, sum_or_zero
from sitebook.functions.text import trim_and_lower
from sitebook.operators.cooccurrence import association_rules
from sitebook.operators.joins import lookup_join
from sitebook.operators.ordering import OrderedGroups
from sitebook.sources.buckets import run_co_partitioned
from sitebook.sources.database import Database


def order_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's material cost, supervisor-entered labour cost and crew size.

    The three are aggregated separately before joining to avoid join fan-out.
    """
    db = Database(spark, data_dir)
    material_costs = (
        db.records("material", "order_id", "price")
        .groupBy("order_id")
        .agg(*exprs("sum(price) AS material"))
    )
    entries = db.records("hour_entry", "order_id", "employee_id", "entered_by", "hours")
    labour_cost_expr = "hours * CAST(hourly_rate AS DECIMAL(19))"
    labour_costs = (
        lookup_join(
            entries.where("order_id IS NOT NULL"),
            db.records("staff", "supervisor_id", "hourly_rate"),
            {"employee_id": "employee_id", "entered_by": "supervisor_id"},
            "inner",
        )
        .groupBy("order_id")
        .agg(*exprs("sum(hours) AS hours", f"sum({labour_cost_expr}) AS labour"))
    )
    crew_sizes = db.keys("work_assignment").groupBy("order_id").count()
    return (
        db.keys("job_order")
        .join(material_costs, "order_id", "left")
        .join(labour_costs, "order_id", "left")
        .join(crew_sizes, "order_id", "left")
        .selectExpr(
            "order_id",
            f"{sum_or_zero('material')} AS material_cost",
            "coalesce(hours, 0) AS labour_hours",
            f"{sum_or_zero('labour')} AS labour_cost",
            f"{total('material_cost + labour_cost')} AS total_cost",
            "coalesce(count, 0) AS crew_size",
        )
    )


def order_running_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of material cost per order, ordered by purchase date and id."""
    purchases = (
        Database(spark, data_dir)
        .records("material", "order_id", "ordered_on", "price")
        .where(all_not_null("order_id", "ordered_on"))
    )
    return (
        OrderedGroups.of(purchases, ["order_id"], ["ordered_on", "material_id"])
        .with_running_sums(purchase_no="1", cost="price")
        .rows.selectExpr("* EXCEPT (price, cost)", f"{total('cost')} AS running_cost")
    )


def buyer_spend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each authorised buyer's material and equipment spend per calendar year."""
    db = Database(spark, data_dir)

    def aggregate_by_year(table: str, date_column: str) -> DataFrame:
        return (
            db.records(table, "employee_id", "price", date_column)
            .where(all_not_null("employee_id", date_column))
            .groupBy(*exprs("employee_id", f"year({date_column}) AS spend_year"))
            .agg(*exprs(f"count(*) AS {table}_count", f"sum(price) AS {table}_spend"))
        )

    return (
        aggregate_by_year("material", "ordered_on")
        .join(
            aggregate_by_year("equipment", "bought_on"),
            ["employee_id", "spend_year"],
            "full",
        )
        .join(db.keys("buyer"), "employee_id")
        .selectExpr(
            "employee_id",
            "spend_year",
            "coalesce(material_count, 0) AS material_count",
            f"{sum_or_zero('material_spend')} AS material_spend",
            "coalesce(equipment_count, 0) AS equipment_count",
            f"{sum_or_zero('equipment_spend')} AS equipment_spend",
        )
    )


def material_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up material spend by year, site city and kind, with subtotals and a grand total.

    `detail` is the number of grouping columns in a row's grouping set. It distinguishes a subtotal
    from a group whose value is null.
    """

    def join_order_cities(db: Database) -> DataFrame:
        purchases = db.records("material", "order_id", "kind", "price", "ordered_on")
        return lookup_join(
            purchases,
            db.records("job_order", "city"),
            "order_id",
            "inner",
            db.co_located,
        )

    # Duplicate purchases share an order_id, so one shuffle covers both deduplication and the join.
    db = Database(spark, data_dir)
    has_duplicates = not db.is_unique("material")
    # Pre-aggregate at the finest grain so the rollup does not expand each purchase into four rows.
    base_totals = (
        run_co_partitioned(
            db,
            "order_id",
            ["job_order", "material"],
            join_order_cities,
            deal_out=has_duplicates,
        )
        .groupBy(*exprs("year(ordered_on) AS spend_year", "city", "kind"))
        .agg(*exprs("count(*) AS purchases", "sum(price) AS spent"))
    )
    return (
        base_totals.rollup("spend_year", "city", "kind")
        .agg(
            *exprs(
                "3 - bit_count(grouping_id()) AS detail",
                "sum(purchases) AS purchase_count",
                f"{sum_or_zero('sum(spent)')} AS spend",
            )
        )
        .selectExpr("detail", "* EXCEPT (detail)")
    )


def top_vendors_per_kind(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the top vendors by spend for each material kind, with their share of that spend.

    Kinds and vendors are trimmed and lowercased before ranking. Ties are broken by vendor name.
    """
    vendor_spend = (
        Database(spark, data_dir)
        .records("material", "kind", "vendor", "price")
        .where("price > 0 AND trim(kind) != '' AND trim(vendor) != ''")
        .groupBy("kind", "vendor")
        .agg(*exprs("sum(price) AS as_spelled"))
        .groupBy(
            *exprs(
                f"{trim_and_lower('kind')} AS kind",
                f"{trim_and_lower('vendor')} AS vendor",
            )
        )
        .agg(*exprs(f"{total('sum(as_spelled)')} AS spend"))
    )
    kind_totals = vendor_spend.groupBy("kind").agg(*exprs("sum(spend) AS kind_spend"))
    # Spark pushes the rank limit below the shuffle, so each task emits at most `top_n` rows per kind.
    rank_expr = "row_number() OVER (PARTITION BY kind ORDER BY spend DESC, vendor)"
    return (
        vendor_spend.selectExpr(
            "kind", f"{rank_expr} AS vendor_rank", "vendor", "spend"
        )
        .where(f"vendor_rank <= {top_n}")
        .join(kind_totals, "kind")
        .selectExpr(
            "* EXCEPT (kind_spend)", "double(spend) / double(kind_spend) AS spend_share"
        )
    )


def materials_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 2, min_share: float = 0.01
) -> DataFrame:
    """Find material kinds frequently bought for the same order, with confidence and lift."""
    basket_items = (
        Database(spark, data_dir)["material"]
        .where("order_id IS NOT NULL AND kind != ''")
        .selectExpr("order_id AS basket", "kind AS item")
    )
    rules = association_rules(basket_items, min_orders, min_share)
    return rules.toDF("kind_a", "kind_b", "order_count", "confidence", "lift")
