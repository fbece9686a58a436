"""Streaming jobs over the edit feed, whose events may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import exprs
from sitebook.model import JOB_ORDER, RECORD_CHANGE
from sitebook.operators.edits import IS_DELETE, IS_UPDATE, names, get_valid_edits
from sitebook.sources.database import Database
from sitebook.streaming.runner import (
    process_available_batches,
    read_stream,
    stream_folder,
)
from sitebook.streaming.sinks import UpsertTable, AppendOnlyLog


def stream_order_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of each order's status and change time, seeded from the stored orders.

    The state holds one edit per order: a delete if there is one, otherwise the latest valid status
    update. This max aggregate is unaffected by arrival order and duplicates. State is also kept for
    unknown orders, and orders are joined last, so a late-arriving order still gets its edits.
    """
    db = Database(spark, data_dir)
    folder = stream_folder(db, output_dir, "stream_order_status")
    schema = "order_id bigint, status string, changed_at timestamp_ntz, deleted boolean"
    status_table = UpsertTable(folder / "order_status", schema, key=["order_id"])
    default_exprs = "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at", "false AS deleted"
    status_table.start_with(
        db["job_order"].selectExpr("order_id", "status", *default_exprs)
    )
    edits = read_stream(db, RECORD_CHANGE, files_per_batch).where(
        f"target_table = 'job_order' AND ({IS_UPDATE} OR {IS_DELETE})"
    )
    effective_edits = (
        get_valid_edits(edits, JOB_ORDER)
        .where(f"{IS_DELETE} OR {names('status')}")
        .groupBy("order_id")
        .agg(
            *exprs(
                f"max(struct({IS_DELETE} AS deleted, changed_at, change_id, status)) AS edit"
            )
        )
        .selectExpr("order_id", "edit.status", "edit.changed_at", "edit.deleted")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if status_table.has_taken(batch_id):
            # The state store only advances when the batch is evaluated, so force that on a replay.
            batch_df.write.format("noop").mode("append").save()
        status_table.upsert(batch_df, batch_id)

    process_available_batches(effective_edits, folder, process_batch)
    status_expr = "IF(changed_at IS NULL, stored_status, status) AS status"
    return (
        db["job_order"]
        .selectExpr("order_id", "status AS stored_status")
        .join(status_table.read(), "order_id", "left")
        .where("deleted IS NOT TRUE")
        .selectExpr("order_id", status_expr, "changed_at")
    )


def stream_edit_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize each editor's edits into a table used to monitor bulk changes and mass deletes.

    A session continues while edits are at most `gap_minutes` apart. A late edit can extend a stored
    session or bridge two, in which case the merged session replaces them.
    """
    db = Database(spark, data_dir)
    folder = stream_folder(
        db, output_dir, "stream_edit_sessions", gap_minutes=gap_minutes
    )
    log = AppendOnlyLog(folder, RECORD_CHANGE, "made_by", "changed_at", "change_kind")
    session_table = UpsertTable(
        folder / "edit_sessions",
        "made_by bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
        "edit_count bigint, delete_count bigint",
        key=["made_by", "session_start"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        edits = log.append(log.unseen(batch_df, batch_id), batch_id)
        existing_df = session_table.before(
            batch_id, matching=edits.selectExpr("made_by")
        )
        session_table.upsert(
            _merge_sessions(
                existing_df, _pre_aggregate_edits(edits, gap_minutes), gap_minutes
            ),
            batch_id,
        )

    stream_df = read_stream(db, RECORD_CHANGE, files_per_batch).where(
        "made_by IS NOT NULL"
    )
    process_available_batches(stream_df.selectExpr(*log.columns), folder, process_batch)
    return session_table.read()


def _pre_aggregate_edits(edits: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate edits into partial sessions using tumbling windows of `gap_minutes`.

    This bounds the number of rows per editor by elapsed time rather than by edit volume.
    """
    return (
        edits.groupBy(*exprs("made_by", f"window(changed_at, '{gap_minutes} minutes')"))
        .agg(
            *exprs(
                "min(changed_at) AS session_start",
                "max(changed_at) AS session_end",
                "count(*) AS edit_count",
                f"count_if({IS_DELETE}) AS delete_count",
            )
        )
        .drop("window")
    )


def _merge_sessions(
    existing_df: DataFrame, new_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return sessions containing new edits, plus `removed` tombstones for those they replace."""
    window_spec = "PARTITION BY made_by ORDER BY session_start, fresh"
    max_prior_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_within_gap = f"session_start - {max_prior_end} <= INTERVAL {gap_minutes} MINUTES"
    partial_sessions = (
        existing_df.selectExpr("*", "false AS fresh")
        .unionByName(new_df.selectExpr("*", "true AS fresh"))
        .selectExpr("*", f"IF({is_within_gap}, NULL, session_start) AS opening")
        .selectExpr("*", f"max(opening) OVER ({window_spec}) AS merged_start")
    )
    # An existing session whose start changes is also emitted under its old key, as a tombstone.
    session_keys = (
        "array_distinct(array(merged_start, IF(fresh, merged_start, session_start)))"
    )
    return (
        partial_sessions.selectExpr(
            "* EXCEPT (session_start)", f"explode({session_keys}) AS session_start"
        )
        .groupBy("made_by", "session_start")
        .agg(
            *exprs(
                "max(session_end) AS session_end",
                "sum(edit_count) AS edit_count",
                "sum(delete_count) AS delete_count",
                "bool_or(session_start != merged_start) AS removed",
                "bool_or(fresh) AS fresh",
            )
        )
        .where("fresh OR removed")
        .drop("fresh")
    )
