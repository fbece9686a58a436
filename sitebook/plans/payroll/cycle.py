"""The monthly payroll cycle: open payslips, record hours, calculate wages and issue payments."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import day, exprs, month_start, months, total
from sitebook.model import (
    AMOUNT_TYPE,
    EMPLOYEE,
    HOUR_ENTRY,
    PAYSLIP,
    RECORD_CHANGE,
    STAFF,
)
from sitebook.operators.joins import lookup_join
from sitebook.operators.rules import exceeds_size_expr, reject_if, with_violations
from sitebook.plans.changes.merges import merge_payslips
from sitebook.plans.payroll import ledger
from sitebook.plans.payroll.slips import rewrite_payslips
from sitebook.schema import Rule
from sitebook.sources.database import Database, open_job_output
from sitebook.sources.feeds import HOURS_POSITION, pending_hours
from sitebook.sources.layouts import ClusteredLayout
from sitebook.sources.rewrites import rewrite_affected_files, make_key_filter
from sitebook.sources.run import Run
from sitebook.sources.scratch import materialize
from sitebook.sources.steps import Step

# Validation rules for hour entries, applied after joining in the employee's `supervisor_id`.
HOUR_RULES = (
    Rule("required", "employee_id", "employee_id IS NULL"),
    Rule("required", "work_date", "work_date IS NULL"),
    Rule("required", "hours", "hours IS NULL"),
    Rule("supervisor", "entered_by", "(entered_by = supervisor_id) IS NOT TRUE"),
)


def run_payroll(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date = date(2022, 1, 1),
    last_month: date = date(2024, 12, 1),
    earlier_run: str | None = None,
) -> DataFrame:
    """Open payslips for a period, record hours, merge changes, calculate wages and issue transfers.

    Returns every payslip with its final measures and the `amount` and `outcome` of its transfer.
    Payslips without a transfer have the outcome 'no_employee' or 'open'. Each stage runs as a job
    with its own subdirectory, so a restart resumes where it stopped and later runs are incremental.
    For a new extract, pass `earlier_run` as described in `payment_orders`.
    """
    period = {"first_month": first_month, "last_month": last_month}
    stages = {
        "opened": partial(open_payslips, **period),
        "with_hours": record_hours,
        "corrected": merge_payslips,
        "closed": close_payslips,
        "paid": partial(payment_orders, earlier_run=earlier_run),
    }
    input_tables = [PAYSLIP, STAFF, EMPLOYEE, HOUR_ENTRY, RECORD_CHANGE]
    with Run(spark, data_dir, output_dir, "run_payroll", input_tables, **period) as run:
        current_dir = data_dir
        for name, stage in stages.items():
            transfers = stage(spark, current_dir, run.folder.resolve(name))
            current_dir = run.folder.resolve(name)
        final_db = Database(spark, current_dir)
        run.adopt(final_db)
    employee_keys = final_db.keys("employee").selectExpr("*", "true AS known")
    return (
        lookup_join(final_db["payslip"], employee_keys, "employee_id")
        .join(
            transfers.drop("bank_account", "payment_symbol"), list(PAYSLIP.key), "left"
        )
        .selectExpr(
            "* EXCEPT (known, outcome)",
            "coalesce(outcome, IF(known, 'open', 'no_employee')) AS outcome",
        )
    )


def open_payslips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date = date(2022, 1, 1),
    last_month: date = date(2025, 1, 1),
) -> DataFrame:
    """Create an empty payslip for each month in which a staff member was employed but has none.

    A single day of employment qualifies. An existing payslip may be dated any day of the month.
    """
    input_tables = [STAFF, EMPLOYEE, PAYSLIP]
    period = {"first_month": first_month, "last_month": last_month}
    with Run(
        spark, data_dir, output_dir, "open_payslips", input_tables, **period
    ) as run:
        missing = _missing_payslips(run.db, first_month, last_month)
        step = run.write("payslip", missing, layout=ClusteredLayout(PAYSLIP))
        run.extend(PAYSLIP, step.data.path)
    return step.read().selectExpr(*PAYSLIP.key)


def _missing_payslips(db: Database, first_month: date, last_month: date) -> DataFrame:
    start = f"greatest(hired_on, {day(first_month)})"
    end = f"least(left_on, {day(last_month)})"
    in_period = f"month BETWEEN {month_start(day(first_month))} AND {day(last_month)}"
    existing = (
        db.partitioned("payslip")
        .where(in_period)
        .selectExpr("employee_id", "month pay_month")
    )
    value_fields = (field for field in PAYSLIP.fields if field.name not in PAYSLIP.key)
    return (
        db.records("staff", "hired_on", "left_on")
        .where("hired_on <= coalesce(left_on, hired_on)")
        .join(db.keys("employee"), "employee_id", "left_semi")
        .selectExpr("employee_id", f"explode({months(start, end)}) AS pay_month")
        .join(existing.distinct(), list(PAYSLIP.key), "left_anti")
        .selectExpr(
            "*",
            *(f"CAST(NULL AS {field.type}) AS {field.name}" for field in value_fields),
        )
    )


def record_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the hours entered by direct supervisors to the matching monthly payslips.

    Missing payslips are created. If a monthly total would overflow its column, all of its entries
    are rejected instead. Rejected entries go to "quarantine/hour_entry" with their violations.
    """
    input_tables = [HOUR_ENTRY, STAFF, EMPLOYEE, PAYSLIP]
    with Run(spark, data_dir, output_dir, "record_hours", input_tables) as run:
        entries = materialize(_validate_hour_entries(run.db))
        valid_entries = entries.where("violations = ''")
        metrics = {"last_entry": "max(last_entry)", "overflows": "count_if(overflows)"}
        result = rewrite_payslips(
            run, valid_entries, lambda df: _add_hours(df, valid_entries), metrics
        )
        quarantine = run.write(
            "quarantine/hour_entry",
            lambda: _rejected_hour_entries(entries, result.step),
            measures={"last_entry": "max(entry_id)"},
        )
        last_entry_ids = {
            step.measured["last_entry"] for step in (result.step, quarantine)
        } - {None}
        if last_entry_ids:
            run.marks[HOURS_POSITION] = max(last_entry_ids)
    payslips = result.rows("0L AS entries_added", "false AS removed").where(
        "NOT removed"
    )
    return payslips.selectExpr(*PAYSLIP.key, "hours", "entries_added")


def _validate_hour_entries(db: Database) -> DataFrame:
    """Return the pending entries, including duplicates, with `pay_month` and `violations` added."""
    employees = (
        db.keys("employee")
        .selectExpr("*", "true AS known")
        .join(db.records("staff", "supervisor_id"), "employee_id", "full")
    )
    foreign_key_rule = Rule(
        "parent", "employee_id", "employee_id IS NOT NULL AND known IS NULL"
    )
    return with_violations(
        lookup_join(pending_hours(db), employees, "employee_id"),
        [*HOUR_RULES, foreign_key_rule],
        [*HOUR_ENTRY.columns, f"{month_start('work_date')} AS pay_month"],
    )


def _add_hours(payslips: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert hours into the payslips. A new payslip whose total overflows is flagged `removed`."""
    monthly_hours = (
        entries.selectExpr("entry_id", *PAYSLIP.key, "hours")
        .distinct()
        .groupBy(*PAYSLIP.key)
        .agg(
            *exprs(
                "sum(hours) AS added",
                "count(*) AS entries",
                "max(entry_id) AS last_entry",
            )
        )
    )
    new_total = "coalesce(hours, 0) + added"
    return (
        payslips.selectExpr("*", "true AS stored")
        .join(monthly_hours, list(PAYSLIP.key), "full")
        .selectExpr(
            "*",
            f"({exceeds_size_expr(PAYSLIP.field('hours'), new_total)}) IS TRUE AS overflows",
        )
        .selectExpr(
            *(column for column in PAYSLIP.columns if column != "hours"),
            f"int(IF(overflows OR added IS NULL, hours, {new_total})) AS hours",
            "IF(overflows, 0, coalesce(entries, 0)) AS entries_added",
            "last_entry",
            "overflows",
            "stored IS NULL AND overflows AS removed",
        )
    )


def _rejected_hour_entries(entries: DataFrame, payslip_step: Step) -> DataFrame:
    violations_expr = "violations"
    if payslip_step.measured["overflows"]:
        overflow_keys = (
            payslip_step.read().where("overflows").selectExpr(*PAYSLIP.key, "overflows")
        )
        entries = lookup_join(entries, materialize(overflow_keys), PAYSLIP.key)
        violations_expr = reject_if("overflows", "size:hours")
    return (
        entries.selectExpr(*HOUR_ENTRY.columns, violations_expr)
        .where("violations != ''")
        .distinct()
    )


def close_payslips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill in missing wages as hours times the hourly rate, and return the newly closed payslips.

    Hours must be non-negative, the rate must be positive, and both must fit their columns.
    Leave and bonus do not affect the wage. All other stored rows are left unchanged.
    """
    with Run(spark, data_dir, output_dir, "close_payslips", [PAYSLIP, STAFF]) as run:
        row_struct = f"struct({', '.join(PAYSLIP.columns)})"
        rates = run.db.records("staff", "hourly_rate").where(
            f"hourly_rate > 0 AND NOT {exceeds_size_expr(STAFF.field('hourly_rate'), 'hourly_rate')}"
        )
        closable = run.db.records("payslip").where(
            f"wage IS NULL AND hours >= 0 AND NOT {exceeds_size_expr(PAYSLIP.field('hours'), 'hours')}"
        )
        wages = lookup_join(closable, rates, "employee_id", "inner").selectExpr(
            *PAYSLIP.key,
            f"{row_struct} AS slip",
            "hourly_rate",
            f"CAST(hours * hourly_rate AS {AMOUNT_TYPE}) AS earned",
        )
        closed = run.write("closed_payslips", wages).read()
        wage_expr = f"IF({row_struct} = slip, earned, wage) AS wage"

        def fill_wages(payslips: DataFrame) -> DataFrame:
            joined = lookup_join(payslips, closed, PAYSLIP.key)
            return joined.selectExpr(
                *(wage_expr if c == "wage" else c for c in PAYSLIP.columns)
            )

        rewrite_affected_files(
            run, PAYSLIP, make_key_filter(PAYSLIP, closed), fill_wages
        )
    return closed.selectExpr(
        *PAYSLIP.key, "slip.hours", "hourly_rate", "earned AS wage"
    )


def payment_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_run: str | None = None,
) -> DataFrame:
    """Create a bank transfer of wage plus bonus for each payslip that has a wage.

    A transfer is withheld if the account fails its checksum or nothing is due. The "transfers"
    dataset is partitioned by outcome. The partition sent to the bank, `outcome=pay`, is further
    partitioned by month and registered in a ledger. A payslip paid by an earlier run is still
    returned as 'pay', but is written to `outcome=paid_before` so that it is never paid twice.

    Each output inherits the ledger from its input, or from `earlier_load` for a load. If the input
    has no ledger, as with a new raw extract, pass the last output that paid as `earlier_run`.
    """
    input_tables = [PAYSLIP, EMPLOYEE]
    with Run(
        spark,
        data_dir,
        output_dir,
        "payment_orders",
        input_tables,
        earlier_run=earlier_run,
    ) as run:
        if earlier_run:
            ledger.inherit_ledger(run, open_job_output(spark, earlier_run))
        payees = run.db.with_computed("employee").selectExpr(
            "employee_id", "bank_account", "payment_symbol", "account_valid"
        )
        closed = run.db.records("payslip", "wage", "bonus").where("wage IS NOT NULL")
        amount_expr = total("wage + coalesce(bonus, 0)")
        paid_keys = ledger.paid_payslip_keys(run).selectExpr("*", "true AS issued")
        payslips = closed.join(paid_keys, list(PAYSLIP.key), "left")
        transfers = lookup_join(payslips, payees, "employee_id", "inner").selectExpr(
            *PAYSLIP.key,
            "bank_account",
            "payment_symbol",
            f"{amount_expr} AS amount",
            f"""CASE WHEN account_valid = 0 THEN 'bad_account'
                     WHEN {amount_expr} <= 0 THEN 'nothing_due'
                     WHEN issued THEN 'paid_before'
                     ELSE 'pay'
                END AS outcome""",
            "IF(outcome = 'pay', date_format(pay_month, 'yyyy-MM'), 'all') AS month",
        )
        # Without the rebalance, every task would write a small file to every month partition.
        partition_cols = ["outcome", "month"]
        step = run.write(
            "transfers", transfers.hint("rebalance", *partition_cols), partition_cols
        )
        ledger.register_transfers(
            run, step.partition("outcome=pay"), step.schema[: -len(partition_cols)]
        )
    outcome_expr = "IF(outcome = 'paid_before', 'pay', outcome) AS outcome"
    return step.read().selectExpr("* EXCEPT (outcome, month)", outcome_expr)
