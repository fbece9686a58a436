"""Order counts and material costs per client."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import exprs, sum_or_zero
from sitebook.operators.ordering import rank_descending
from sitebook.sources.buckets import run_co_partitioned
from sitebook.sources.database import Database


def client_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's order counts, material cost and last purchase date, ranked by cost."""
    db = Database(spark, data_dir)
    client_totals = (
        run_co_partitioned(
            db, "order_id", ["job_order", "material"], _orders_with_costs
        )
        .groupBy("client_id")
        .agg(
            *exprs(
                "count(*) AS orders",
                "count_if(end_date IS NULL) AS unfinished",
                "sum(cost) AS cost",
                "max(last_purchase_on) AS last_purchase_on",
            )
        )
    )
    statement = (
        db.keys("firm_client")
        .join(client_totals, "client_id", "left")
        .selectExpr(
            "client_id",
            "coalesce(orders, 0) AS order_count",
            "coalesce(unfinished, 0) AS open_orders",
            f"{sum_or_zero('cost')} AS material_cost",
            "last_purchase_on",
        )
    )
    return rank_descending(
        statement, "material_cost", unique_by="client_id", name="cost_rank"
    )


def _orders_with_costs(db: Database) -> DataFrame:
    order_costs = (
        db.records("material", "order_id", "price", "ordered_on")
        .groupBy("order_id")
        .agg(*exprs("sum(price) AS cost", "max(ordered_on) AS last_purchase_on"))
    )
    return db.records("job_order", "client_id", "end_date").join(
        order_costs, "order_id", "left"
    )
