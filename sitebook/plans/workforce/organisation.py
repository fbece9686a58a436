"""Reports on in-house staff and the reporting hierarchy.

Staff rows are deduplicated by keeping the minimum row per employee. Supervisor references may be
dangling or form cycles.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import day, exprs, month_start, months, total, sum_or_zero
from sitebook.operators.hierarchy import (
    descendant_totals,
    find_cycles,
    resolve_parent_chains,
)
from sitebook.operators.joins import lookup_join
from sitebook.sources.database import Database


def direct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each in-house worker's supervisor and number of direct reports."""
    db = Database(spark, data_dir)
    staff_df = db.records("staff", "supervisor_id")
    report_counts_df = (
        staff_df.where("supervisor_id != employee_id")
        .groupBy(*exprs("supervisor_id AS employee_id"))
        .count()
    )
    names_df = db.records("employee", "last_name").join(
        db.keys("staff"), "employee_id", "left_semi"
    )
    staff_with_counts_df = staff_df.join(report_counts_df, "employee_id", "left")
    return lookup_join(
        staff_with_counts_df, names_df, {"supervisor_id": "employee_id"}
    ).selectExpr(
        "employee_id",
        "supervisor_id",
        "last_name AS supervisor_last_name",
        "coalesce(count, 0) AS report_count",
    )


def supervisor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end point and depth of each worker's supervisor chain.

    A chain ends at the 'top', is 'broken' by a supervisor who is not staff, or enters a 'cycle'.
    """
    return resolve_parent_chains(
        _supervisor_edges(Database(spark, data_dir))
    ).selectExpr(
        "node AS employee_id",
        "ending AS chain_end",
        "last AS top_id",
        "int(steps) AS depth",
    )


def supervisor_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workers in supervisor cycles. Each cycle is identified by its lowest id."""
    members_df = find_cycles(_supervisor_edges(Database(spark, data_dir)))
    return lookup_join(
        members_df, members_df.groupBy("cycle").count(), "cycle", "inner"
    ).toDF("employee_id", "cycle_id", "cycle_length")


def team_totals(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Return each worker's wage for `year`, and their team's size and total wage at any depth."""
    db = Database(spark, data_dir)
    wages_df = (
        db.records("payslip", "wage")
        .where(
            f"pay_month >= {day(date(year, 1, 1))} AND pay_month <= {day(date(year, 12, 31))}"
        )
        .groupBy(*exprs("employee_id AS node"))
        .agg(*exprs("sum(wage) AS wage"))
    )
    weighted_nodes_df = (
        _supervisor_edges(db)
        .join(wages_df, "node", "left")
        .selectExpr("node", "parent", "1L AS people", f"{sum_or_zero('wage')} AS wage")
    )
    return descendant_totals(weighted_nodes_df, ["people", "wage"]).selectExpr(
        "node AS employee_id",
        "wage AS own_wage",
        "people_below AS team_size",
        f"{total('wage_below')} AS team_wage",
    )


def reassign_supervisors(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Find the nearest active ancestor of each active worker whose supervisor left before `as_of`.

    The new supervisor is null if the chain ends, cycles among leavers or leads back to the worker.
    """
    staff_df = Database(spark, data_dir).records("staff", "supervisor_id", "left_on")
    has_left = f"(left_on < {day(as_of)}) IS TRUE"
    # Keep only the leavers' parent edges, so that every chain stops at the first active employee.
    edges_df = staff_df.selectExpr(
        "employee_id AS node", f"IF({has_left}, supervisor_id, NULL) AS parent"
    )
    active_df = staff_df.where(f"NOT {has_left}").drop("left_on")
    leavers_df = staff_df.where(has_left).selectExpr("employee_id AS node")
    successors_df = lookup_join(
        resolve_parent_chains(edges_df).join(leavers_df, "node"),
        active_df.selectExpr("employee_id AS last", "employee_id AS successor"),
        "last",
    )
    return lookup_join(
        active_df, successors_df, {"supervisor_id": "node"}, "inner"
    ).selectExpr(
        "employee_id",
        "supervisor_id AS old_supervisor_id",
        "IF(successor != employee_id, successor, NULL) AS new_supervisor_id",
        "IF(successor != employee_id, int(steps) + 1, NULL) AS steps_up",
    )


def headcount_by_month(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2022, 1, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Return the month-end in-house headcount, hires and leavers per month and specialty."""
    db = Database(spark, data_dir)
    hire_month = month_start("hired_on")
    leave_month = month_start("left_on")
    employed_months = months(
        f"greatest(hired, {day(first_month)})", f"least(gone, {day(last_month)})"
    )
    # Pre-aggregate workers with the same hire and leave month before exploding into months.
    return (
        db.records("staff", "hired_on", "left_on")
        .where("hired_on <= coalesce(left_on, hired_on)")
        .join(db.records("employee", "specialty"), "employee_id")
        .groupBy(
            *exprs("specialty", f"{hire_month} AS hired", f"{leave_month} AS gone")
        )
        .count()
        .selectExpr("*", f"explode({employed_months}) AS month_start")
        .groupBy("month_start", "specialty")
        .agg(
            *exprs(
                "sum(IF(gone = month_start, 0, count)) AS headcount",
                "sum(IF(hired = month_start, count, 0)) AS hires",
                "sum(IF(gone = month_start, count, 0)) AS leavers",
            )
        )
    )


def _supervisor_edges(db: Database) -> DataFrame:
    return db.records("staff", "supervisor_id").toDF("node", "parent")
