"""Reports on workers and sites, derived from work assignments.

Assignment date ranges are inclusive. Jobs that take a `cut_off` ignore later days and treat
open-ended assignments as ending on that date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import all_not_null, day, exprs
from sitebook.operators import periods
from sitebook.operators.cooccurrence import find_frequent_pairs
from sitebook.operators.joins import lookup_join
from sitebook.sources.database import Database
from sitebook.sources.scratch import materialize

DEFAULT_CUT_OFF = date(2024, 12, 31)
ASSIGNMENT_KEY = ("order_id", "employee_id")

# A theta sketch of 2^12 entries counts exactly up to that size, and within about 1.6% beyond it.
HLL_LG_CONFIG_K = 12


def assignment_overlaps(
    spark: SparkSession, data_dir: str, cut_off: date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Return each pair of orders on which a worker's assignments overlap, with the overlap days."""
    assignments_df = Database(spark, data_dir).records(
        "work_assignment", "date_from", "date_to"
    )
    clipped_df = materialize(_clip_to_cut_off(assignments_df, cut_off))
    pairs_df = periods.overlapping_pairs(clipped_df, "employee_id", "order_id")
    return pairs_df.selectExpr(
        "employee_id",
        "label_a AS order_a",
        "label_b AS order_b",
        "overlap_from",
        "overlap_to",
        "datediff(overlap_to, overlap_from) + 1 AS overlap_days",
    )


def employee_busy_periods(
    spark: SparkSession, data_dir: str, cut_off: date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Return each worker's contiguous work periods, with order counts and preceding idle days."""
    assignments_df = _clip_to_cut_off(
        Database(spark, data_dir)["work_assignment"], cut_off
    )
    return (
        periods.label_islands(assignments_df, ["employee_id"])
        .groupBy(*exprs("employee_id", "run_from AS busy_from"))
        .agg(
            *exprs(
                "max(date_to) AS busy_to",
                "count(DISTINCT order_id) AS order_count",
                "max(idle_days) AS idle_days_before",
            )
        )
    )


def order_crew_load(
    spark: SparkSession, data_dir: str, cut_off: date = DEFAULT_CUT_OFF
) -> DataFrame:
    """Return each order's peak crew size, the first day it was reached, and total person-days.

    Crew size is a running total of each order's net arrivals and departures per day.
    """
    db = Database(spark, data_dir)
    work_periods_df = periods.disjoint_periods(
        _clip_to_cut_off(db["work_assignment"], cut_off), ASSIGNMENT_KEY
    )
    contractors_df = db.keys("contractor").selectExpr("*", "true AS external")
    crew_changes_df = lookup_join(
        work_periods_df, contractors_df, "employee_id"
    ).selectExpr(
        "order_id",
        "external",
        """stack(2, date_from, 1, datediff(date_to, date_from) + 1,
                    date_to + 1, -1, 0) AS (day, change, days)""",
    )
    return (
        crew_changes_df.groupBy("order_id", "day")
        .agg(
            *exprs(
                "sum(change) AS change",
                "sum(days) AS days",
                "sum(IF(external, days, 0)) AS external_days",
            )
        )
        .selectExpr(
            "*", "sum(change) OVER (PARTITION BY order_id ORDER BY day) AS crew"
        )
        .groupBy("order_id")
        .agg(
            *exprs(
                "max(crew) AS peak_crew",
                "min_by(day, (-crew, day)) AS peak_on",
                "sum(days) AS person_days",
                "sum(external_days) AS contractor_days",
            )
        )
    )


def regular_coworkers(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return worker pairs that share at least `min_orders` orders, with Jaccard similarity."""
    assignments_df = Database(spark, data_dir)["work_assignment"].where(
        all_not_null(*ASSIGNMENT_KEY)
    )
    memberships_df = assignments_df.selectExpr(
        "employee_id AS member", "order_id AS group"
    )
    return find_frequent_pairs(memberships_df, min_orders).selectExpr(
        "member_a AS employee_a",
        "member_b AS employee_b",
        "shared AS shared_orders",
        "shared / (groups_a + groups_b - shared) AS similarity",
    )


def hours_without_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hour entries whose worker was not assigned to the order, at all or on that day."""
    db = Database(spark, data_dir)
    assignments_df = (
        db["work_assignment"]
        .where(all_not_null(*ASSIGNMENT_KEY))
        .selectExpr(
            *ASSIGNMENT_KEY,
            "date_from",
            f"coalesce(date_to, {day(date.max)}) AS date_to",
        )
    )
    # Keep one period per start date, so each list is bounded by the number of calendar days.
    assigned_periods_df = (
        periods.keep_longest_per_start(assignments_df, ASSIGNMENT_KEY)
        .groupBy(*ASSIGNMENT_KEY)
        .agg(*exprs("collect_list(struct(date_from, date_to)) AS periods"))
    )
    entries_df = (
        db["hour_entry"]
        .where(all_not_null(*ASSIGNMENT_KEY, "work_date"))
        .selectExpr("entry_id", "employee_id", "order_id", "work_date", "hours")
    )
    is_covered = (
        "exists(periods, p -> work_date >= p.date_from AND work_date <= p.date_to)"
    )
    return (
        lookup_join(entries_df, assigned_periods_df, ASSIGNMENT_KEY)
        .where(f"{is_covered} IS NOT TRUE")
        .selectExpr(
            *entries_df.columns,
            "IF(periods IS NULL, 'not_assigned', 'outside_period') AS reason",
        )
        .distinct()
    )


def approx_workers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct workers who started an assignment, per city and year.

    The row with a null `work_year` covers all years. It merges the yearly sketches, so the
    assignments are scanned only once.
    """
    db = Database(spark, data_dir)
    assignments_df = db["work_assignment"].where(
        all_not_null("employee_id", "date_from")
    )
    order_cities_df = db.records("job_order", "city").where("city != ''")
    estimate_expr = (
        f"theta_sketch_estimate(theta_union_agg(workers, {HLL_LG_CONFIG_K}))"
    )
    return (
        lookup_join(assignments_df, order_cities_df, "order_id", "inner")
        .groupBy(*exprs("city", "year(date_from) AS year"))
        .agg(*exprs(f"theta_sketch_agg(employee_id, {HLL_LG_CONFIG_K}) AS workers"))
        .selectExpr("city", "explode(array(year, NULL)) AS work_year", "workers")
        .groupBy("city", "work_year")
        .agg(*exprs(f"{estimate_expr} AS worker_estimate"))
    )


def _clip_to_cut_off(assignments_df: DataFrame, cut_off: date) -> DataFrame:
    """Cap assignment end dates at `cut_off`, dropping rows with a null key or an empty range."""
    return (
        assignments_df.where(all_not_null(*ASSIGNMENT_KEY))
        .selectExpr(
            *ASSIGNMENT_KEY, "date_from", f"least(date_to, {day(cut_off)}) AS date_to"
        )
        .where("date_from <= date_to")
    )
