"""Helpers for reading a table as a stream and processing all available data."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame

from sitebook.operators.joins import union_all
from sitebook.schema import Table
from sitebook.session import temporary_settings
from sitebook.sources.database import STREAM_MANIFESTS, Database
from sitebook.sources.files import Folder, as_pattern
from sitebook.sources.scratch import new_scratch_path, passing_scratch

# Use RocksDB to keep state off the executor heap. Existing session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_folder(
    db: Database, output_dir: str | None, job: str, **parameters: int
) -> Folder:
    """Return the folder for a job's tables and checkpoint, by default a new shared scratch path."""
    folder = Folder(db.spark, output_dir or new_scratch_path(db.spark, job))
    folder.claim(
        "_stream.json", {"job": job, "input": db.folder.path, "parameters": parameters}
    )
    return folder


def publish_manifest(
    db: Database, folder: Folder, table: Table, paths: list[str]
) -> None:
    """Write a manifest that lets the folder be opened as a `Database`.

    The manifest lists the stream's input tables, with `table` overridden to point at `paths`.
    """
    manifest_folder = folder / STREAM_MANIFESTS
    filename = f"{len(paths):010d}.json"
    if filename not in manifest_folder.names():
        tables = db.tables | {table.name: paths or [(folder / "no_rows").create().path]}
        manifest_folder.write_json(
            filename, {"tables": tables, "marks": db.marks, "datasets": db.datasets}
        )


def read_stream(db: Database, table: Table, files_per_batch: int | None) -> DataFrame:
    """Read a table's existing and future files as a stream, using its declared schema."""
    db.verify(table)
    reader = db.spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob; using a glob also supports single-file paths.
    names_by_folder = defaultdict(list)
    for path in db.paths(table.name):
        folder, name = as_pattern(path).rsplit("/", 1)
        names_by_folder[folder].append(name)
    patterns = (
        f"{folder}/{{{','.join(names)}}}" for folder, names in names_by_folder.items()
    )
    return union_all(reader.parquet(pattern) for pattern in patterns)


def process_available_batches(
    stream_df: DataFrame,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call `process_batch` on each micro-batch's new or updated rows until no new files remain.

    After a restart, the last batch may be replayed with the same ID and rows.
    """
    spark = stream_df.sparkSession

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with passing_scratch(spark):
            process_batch(batch_df, batch_id)

    missing_settings = {
        k: v for k, v in STATE_STORE_SETTINGS.items() if spark.conf.get(k, None) is None
    }
    with temporary_settings(spark, missing_settings):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_with_cleanup)
            .option("checkpointLocation", folder.resolve("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
