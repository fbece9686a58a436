"""Streaming aggregations of worked hours."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import all_not_null, month_start
from sitebook.model import HOUR_ENTRY
from sitebook.operators.joins import lookup_join
from sitebook.operators.rules import with_violations
from sitebook.plans.payroll.cycle import HOUR_RULES
from sitebook.sources.database import Database
from sitebook.sources.scratch import materialize
from sitebook.streaming.runner import (
    process_available_batches,
    read_stream,
    stream_folder,
)
from sitebook.streaming.sinks import UpsertTable, AppendOnlyLog

# Days from the Monday of the work week until entries count as late (the next week's Wednesday).
ALLOWED_LATENESS_DAYS = 9


def stream_monthly_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each worker's monthly hours, counting only entries made by their direct supervisor.

    Other entries are quarantined, and count as refused if they have an employee ID and a work date.
    """
    db = Database(spark, data_dir)
    folder = stream_folder(db, output_dir, "stream_monthly_hours")
    log = AppendOnlyLog(folder, HOUR_ENTRY)
    monthly_table = UpsertTable(
        folder / "monthly_hours",
        "employee_id bigint, pay_month date, "
        "hours bigint, accepted_entries bigint, refused_entries bigint",
        key=["employee_id", "pay_month"],
    )
    supervisors = materialize(db.records("staff", "supervisor_id"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries = lookup_join(
            log.unseen(batch_df, batch_id), supervisors, "employee_id"
        )
        validated_df = log.append(
            with_violations(entries, HOUR_RULES, log.columns), batch_id
        )
        increments = validated_df.where(
            all_not_null("employee_id", "work_date")
        ).selectExpr(
            "employee_id",
            f"{month_start('work_date')} AS pay_month",
            "IF(accepted, hours, 0L) AS hours",
            "bigint(accepted) AS accepted_entries",
            "bigint(NOT accepted) AS refused_entries",
        )
        monthly_table.accumulate(
            increments,
            batch_id,
            **_sum_exprs("hours", "accepted_entries", "refused_entries"),
        )

    process_available_batches(
        read_stream(db, HOUR_ENTRY, files_per_batch), folder, process_batch
    )
    return monthly_table.read()


def stream_weekly_site_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each site's weekly hours and distinct worker count, totaling late hours separately.

    Lateness is based on `entered_at`, not on arrival time. Workers already counted are stored as
    rows in a separate table, because a per-site set of them would be unbounded.
    """
    db = Database(spark, data_dir)
    folder = stream_folder(db, output_dir, "stream_weekly_site_hours")
    log = AppendOnlyLog(
        folder,
        HOUR_ENTRY,
        "order_id",
        "employee_id",
        "work_date",
        "hours",
        "entered_at",
    )
    key_schema = "order_id bigint, week_start date"
    key = ["order_id", "week_start"]
    worker_table = UpsertTable(
        folder / "weekly_site_workers",
        f"{key_schema}, employee_id bigint",
        [*key, "employee_id"],
    )
    weekly_table = UpsertTable(
        folder / "weekly_site_hours",
        f"{key_schema}, hours bigint, worker_count bigint, late_hours bigint",
        key,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries = log.append(log.unseen(batch_df, batch_id), batch_id).selectExpr(
            "*",
            "trunc(work_date, 'week') AS week_start",
            f"datediff(date(entered_at), week_start) >= {ALLOWED_LATENESS_DAYS} AS late",
        )
        batch_workers = (
            entries.where("NOT late").selectExpr(*key, "employee_id").distinct()
        )
        new_workers = batch_workers.join(
            worker_table.before(batch_id, batch_workers),
            batch_workers.columns,
            "left_anti",
        )
        worker_table.upsert(new_workers, batch_id)
        hour_increments = entries.selectExpr(
            *key, "IF(late, 0, hours) AS hours", "IF(late, hours, 0) AS late_hours"
        )
        worker_increments = new_workers.selectExpr(*key, "1 AS worker_count")
        increments = hour_increments.unionByName(
            worker_increments, allowMissingColumns=True
        )
        weekly_table.accumulate(
            increments, batch_id, **_sum_exprs("hours", "worker_count", "late_hours")
        )

    stream_df = read_stream(db, HOUR_ENTRY, files_per_batch).selectExpr(*log.columns)
    process_available_batches(
        stream_df.where(all_not_null(*log.columns)), folder, process_batch
    )
    return weekly_table.read()


def _sum_exprs(*columns: str) -> dict[str, str]:
    return {column: f"coalesce(sum({column}), 0)" for column in columns}
