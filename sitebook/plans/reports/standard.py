"""The seven standard reports. None filters by date or status, and string matching is exact."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from sitebook.functions.sql import total
from sitebook.operators.joins import lookup_join
from sitebook.sources.buckets import run_co_partitioned
from sitebook.sources.database import Database

DEFAULT_ORDER = 1
DEFAULT_PRICE = Decimal(10_000)
DEFAULT_CITY = "Brno"


def order_materials(
    spark: SparkSession, data_dir: str, order_id: int = DEFAULT_ORDER
) -> DataFrame:
    """Return the material purchases for one order, or no rows if the order does not exist."""
    db = Database(spark, data_dir)
    order_filter = col("order_id") == order_id
    purchases = db.records("material", "order_id", "kind", "quantity", "unit", "price")
    # Broadcast the single order row to avoid shuffling its purchases into one task.
    order = broadcast(db.keys("job_order").where(order_filter))
    return (
        purchases.where(order_filter)
        .join(order, "order_id", "left_semi")
        .drop("order_id")
    )


def costly_equipment_buyers(
    spark: SparkSession, data_dir: str, price: Decimal = DEFAULT_PRICE
) -> DataFrame:
    """Return the employees who bought at least one equipment item costing more than `price`."""

    def find_buyers(db: Database) -> DataFrame:
        return _referenced_employees(db, db["equipment"].where(col("price") > price))

    return run_co_partitioned(
        Database(spark, data_dir), "employee_id", ["employee", "equipment"], find_buyers
    )


def workers_in_city(
    spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY
) -> DataFrame:
    """Return the employees ever assigned to an order whose site is in `city`."""

    def filter_assignments(partition_db: Database) -> DataFrame:
        order_ids = (
            partition_db["job_order"].where(col("city") == city).selectExpr("order_id")
        )
        return lookup_join(
            partition_db["work_assignment"],
            order_ids,
            "order_id",
            "left_semi",
            partition_db.co_located,
        )

    db = Database(spark, data_dir)
    return _referenced_employees(
        db,
        run_co_partitioned(
            db, "order_id", ["job_order", "work_assignment"], filter_assignments
        ),
    )


def material_cost_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total material cost of each order that has purchases.

    `price` is already the line total, so it is not multiplied by the quantity.
    """
    return run_co_partitioned(
        Database(spark, data_dir), "order_id", ["job_order", "material"], _order_costs
    )


def _order_costs(db: Database) -> DataFrame:
    costs = (
        db.records("material", "order_id", "price")
        .groupBy("order_id")
        .agg(expr(f"{total('sum(price)')} AS material_cost"))
    )
    return db.records("job_order", "city", "end_date").join(costs, "order_id")


def orders_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct orders assigned to each employee, including employees with none."""
    db = Database(spark, data_dir)
    order_counts = db.keys("work_assignment").groupBy("employee_id").count()
    return (
        people(db)
        .join(order_counts, "employee_id", "left")
        .selectExpr("* EXCEPT (count)", "coalesce(count, 0) AS order_count")
    )


def assigned_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees with at least one assignment."""
    db = Database(spark, data_dir)
    return _referenced_employees(db, db["work_assignment"])


def staff_in_order_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff who live in a city with at least one order."""
    db = Database(spark, data_dir)
    cities = db["job_order"].selectExpr("city").where("city != ''").distinct()
    return _referenced_employees(
        db, lookup_join(db["staff"], cities, "city", "left_semi")
    )


def people(db: Database) -> DataFrame:
    """Return the id and name of every employee."""
    return db.records("employee", "first_name", "last_name")


def _referenced_employees(db: Database, df: DataFrame) -> DataFrame:
    """Return the employees whose `employee_id` appears in `df`."""
    return people(db).join(
        df.selectExpr("employee_id").distinct(), "employee_id", "left_semi"
    )
