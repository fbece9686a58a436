"""Streaming ingestion and aggregation of material purchases."""

from pyspark.sql import DataFrame, SparkSession

from sitebook.functions.sql import total
from sitebook.model import MATERIAL
from sitebook.operators.admission import as_stored
from sitebook.operators.rules import validate_rows
from sitebook.sources.database import Database
from sitebook.streaming.runner import (
    process_available_batches,
    publish_manifest,
    read_stream,
    stream_folder,
)
from sitebook.streaming.sinks import UpsertTable, AppendOnlyLog


def stream_material_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append valid purchases to a table, quarantine the rest, and return all validation results.

    A purchase must reference an existing order and buyer. Duplicates are dropped and do not count
    as violations. Other jobs can use `output_dir` as their input to read the accepted purchases.
    """
    db = Database(spark, data_dir)
    folder = stream_folder(db, output_dir, "stream_material_intake")
    log = AppendOnlyLog(folder, MATERIAL)
    parent_keys = {link.parent: db.keys(link.parent) for link in MATERIAL.parent_links}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_rows(
            log.unseen(batch_df, batch_id), MATERIAL, parent_keys
        )
        log.append(as_stored(validated_df, MATERIAL), batch_id)

    process_available_batches(
        read_stream(db, MATERIAL, files_per_batch), folder, process_batch
    )
    publish_manifest(db, folder, MATERIAL, log.paths())
    results_df = log.accepted().unionByName(log.quarantine())
    return results_df.selectExpr(
        "material_id", "violations = '' AS accepted", "violations"
    )


def stream_material_cost(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each order's purchase count, material cost and latest purchase date."""
    db = Database(spark, data_dir)
    folder = stream_folder(db, output_dir, "stream_material_cost")
    log = AppendOnlyLog(folder, MATERIAL, "order_id", "price", "ordered_on")
    cost_table = UpsertTable(
        folder / "material_cost",
        "order_id bigint, purchase_count bigint, material_cost decimal(28,2), last_ordered_on date",
        key=["order_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = log.append(log.unseen(batch_df, batch_id), batch_id).selectExpr(
            "order_id",
            "1L AS purchase_count",
            "price AS material_cost",
            "ordered_on AS last_ordered_on",
        )
        cost_table.accumulate(
            increments,
            batch_id,
            purchase_count="sum(purchase_count)",
            material_cost=total("sum(material_cost)"),
            last_ordered_on="max(last_ordered_on)",
        )

    stream_df = read_stream(db, MATERIAL, files_per_batch).where("order_id IS NOT NULL")
    process_available_batches(stream_df.selectExpr(*log.columns), folder, process_batch)
    # Join orders last, so purchases that arrive before their order are still counted.
    return db.records("job_order", "city").join(cost_table.read(), "order_id")
