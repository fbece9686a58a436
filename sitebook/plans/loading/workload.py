"""End-to-end job that loads the raw data and runs the standard reports."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import total
from sitebook.model import TABLES
from sitebook.operators.joins import union_all
from sitebook.parallel import map_concurrently
from sitebook.plans.loading.loader import load_tables
from sitebook.plans.reports import standard
from sitebook.sources.run import Run
from sitebook.sources.scratch import new_scratch_path

# Maps each report to the column used as `amount` in the summary.
AMOUNT_COLUMNS = {
    "order_materials": "price",
    "material_cost_per_order": "material_cost",
    "orders_per_employee": "order_count",
}


def load_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    order_id: int = standard.DEFAULT_ORDER,
    price: Decimal = standard.DEFAULT_PRICE,
    city: str = standard.DEFAULT_CITY,
    earlier_load: str | None = None,
) -> DataFrame:
    """Load all tables, then run the seven standard reports on the accepted rows only.

    Tables are written to `<output_dir>/tables` and each full report to its own directory under
    `<output_dir>/reports`. Returns the id and, where applicable, the amount of every report row.
    """
    output_dir = output_dir or new_scratch_path(spark, "load_and_report")
    tables_dir = f"{output_dir}/tables"
    reports_dir = f"{output_dir}/reports"
    load_tables(spark, data_dir, tables_dir, *TABLES, earlier_load=earlier_load)
    reports = {
        "order_materials": partial(standard.order_materials, order_id=order_id),
        "costly_equipment_buyers": partial(
            standard.costly_equipment_buyers, price=price
        ),
        "workers_in_city": partial(standard.workers_in_city, city=city),
        "material_cost_per_order": standard.material_cost_per_order,
        "orders_per_employee": standard.orders_per_employee,
        "assigned_employees": standard.assigned_employees,
        "staff_in_order_cities": standard.staff_in_order_cities,
    }
    parameters = {"order_id": order_id, "price": price, "city": city}
    with Run(spark, tables_dir, reports_dir, "reports", reads=[], **parameters) as run:

        def run_report(name: str) -> DataFrame:
            report_df = run.write(name, reports[name](spark, tables_dir)).read()
            return report_df.selectExpr(
                f"'{name}' AS report",
                f"{report_df.columns[0]} AS row_id",
                f"{total(AMOUNT_COLUMNS.get(name, 'NULL'))} AS amount",
            )

        return union_all(map_concurrently(spark, run_report, reports).values())
