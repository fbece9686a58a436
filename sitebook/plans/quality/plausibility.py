"""Plausibility checks for rows that pass every declared rule but are logically inconsistent."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import day, exprs, month_start, sum_or_zero
from sitebook.model import JOB_ORDER, STAFF, WORK_ASSIGNMENT
from sitebook.operators.constraints import row_key
from sitebook.operators.joins import lookup_join, union_all
from sitebook.sources.database import Database

PERIOD_COLUMNS = {
    JOB_ORDER: ("start_date", "end_date"),
    STAFF: ("hired_on", "left_on"),
    WORK_ASSIGNMENT: ("date_from", "date_to"),
}


def check_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order, staff and assignment rows whose end date precedes their start date."""
    db = Database(spark, data_dir)
    return union_all(
        db[table.name]
        .where(f"{end_column} < {start_column}")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{row_key(table)} AS row_key",
            f"{start_column} AS first_day",
            f"{end_column} AS last_day",
        )
        for table, (start_column, end_column) in PERIOD_COLUMNS.items()
    )


def wages_outside_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payslips with a positive wage for a month outside the staff member's employment."""
    db = Database(spark, data_dir)
    payslips = db.records("payslip", "wage").where("wage > 0")
    reason_expr = f"""
        CASE WHEN last_day(pay_month) < hired_on THEN 'before_hiring'
             WHEN {month_start("pay_month")} > left_on THEN 'after_leaving'
        END AS reason"""
    return (
        lookup_join(
            payslips, db.records("staff", "hired_on", "left_on"), "employee_id", "inner"
        )
        .selectExpr(*payslips.columns, reason_expr)
        .where("reason IS NOT NULL")
    )


def equipment_of_leavers(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Summarise the equipment still assigned to each staff member who left before `as_of`.

    This equipment must be reassigned; until then it blocks deletion of the buyer's records.
    """
    db = Database(spark, data_dir)
    equipment_totals = (
        db["equipment"]
        .groupBy("employee_id")
        .agg(
            *exprs(
                "count(*) AS piece_count", f"{sum_or_zero('sum(price)')} AS total_price"
            )
        )
    )
    return (
        db.records("staff", "left_on")
        .where(f"left_on < {day(as_of)}")
        .join(equipment_totals, "employee_id")
    )
