"""Payslip reports on hourly rates and leave."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sitebook.functions.sql import day, exprs, month_start, total
from sitebook.model import AMOUNT_TYPE, PAYSLIP
from sitebook.plans.reports.standard import people
from sitebook.sources.database import Database, prune_to_months
from sitebook.sources.feeds import pending_hours


def payslip_report(
    spark: SparkSession,
    data_dir: str,
    employee_id: int | None = None,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Return all payslips, or one employee's, with the hourly rate derived from wage and hours.

    `first_month` and `last_month` accept any day of the month and prune partitions out of range.
    """
    db = Database(spark, data_dir)
    partitioned = db.partitioned("payslip")
    for comparison, bound in ((">=", first_month), ("<=", last_month)):
        if bound:
            partitioned = partitioned.where(
                f"month {comparison} {day(bound.replace(day=1))}"
            )
    payslips, employees = db.records_among(partitioned, "payslip"), people(db)
    if employee_id is not None:
        payslips, employees = (
            df.where(col("employee_id") == employee_id) for df in (payslips, employees)
        )
    # Each employee has one payslip per date, so the join key is not skewed.
    return payslips.join(employees, "employee_id").selectExpr(
        *employees.columns,
        *payslips.drop("employee_id").columns,
        "try_divide(double(wage), hours) AS hourly_rate",
    )


def payslips_awaiting_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payslips that already have a wage but still have pending hour entries.

    Recording hours never updates a wage, so these payslips need a correction. Each row includes
    the count and total hours of its pending entries, regardless of who entered them. Only month
    partitions with pending entries are read.
    """
    db = Database(spark, data_dir)
    entries = pending_hours(db).where("hours IS NOT NULL")
    pending_totals = (
        entries.selectExpr(
            "entry_id", "employee_id", f"{month_start('work_date')} pay_month", "hours"
        )
        .distinct()
        .groupBy(*PAYSLIP.key)
        .agg(*exprs("count(*) AS waiting_entries", "sum(hours) AS waiting_hours"))
    )
    pruned = prune_to_months(db.partitioned("payslip"), entries, "work_date")
    payslips = db.records_among(pruned, "payslip", "hours", "wage")
    return payslips.where("wage IS NOT NULL").join(pending_totals, list(PAYSLIP.key))


def leave_balance(
    spark: SparkSession, data_dir: str, hours_per_day: int = 8
) -> DataFrame:
    """Return the hours of paid and unpaid leave taken and remaining per staff member and year.

    Allowances are neither carried over nor prorated, and the balance may be negative.
    """
    db = Database(spark, data_dir)
    leave_types = ("paid", "unpaid")
    leave_taken = (
        db.records("payslip", "paid_leave", "unpaid_leave")
        .groupBy(*exprs("employee_id", "year(pay_month) AS leave_year"))
        .agg(
            *exprs(
                *(
                    f"coalesce(sum({kind}_leave), 0) AS {kind}_taken"
                    for kind in leave_types
                )
            )
        )
    )
    allowances = db.records("staff", "paid_leave_days", "unpaid_leave_days")
    balance_exprs = (
        f"{total(f'{hours_per_day} * {kind}_leave_days - {kind}_taken')} AS {kind}_left"
        for kind in leave_types
    )
    return leave_taken.join(allowances, "employee_id").selectExpr(
        *leave_taken.columns, *balance_exprs
    )


def pay_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payslips whose hourly rate, to two decimals, differs from the employee's prior one."""
    # Each employee has one payslip per date, which bounds the size of a window partition.
    window = "OVER (PARTITION BY employee_id ORDER BY pay_month)"
    return (
        Database(spark, data_dir)
        .records("payslip", "hours", "wage")
        .where("hours > 0 AND wage > 0")
        .selectExpr(
            "employee_id", "pay_month", f"CAST(wage / hours AS {AMOUNT_TYPE}) AS rate"
        )
        .selectExpr(
            "employee_id",
            "pay_month",
            f"lag(pay_month) {window} AS previous_month",
            f"lag(rate) {window} AS old_rate",
            "rate AS new_rate",
        )
        .where("old_rate != new_rate")
    )
