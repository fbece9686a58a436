"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sitebook.sources.files import Folder
from sitebook.sources.steps import write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A block's scratch path is stored as a Spark local property so that its child threads inherit it.
_BLOCK_FOLDER = "sitebook.scratch"


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temp folder."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='sitebook-')}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's subfolder of the shared folder."""
    app_id = spark.conf.get("spark.app.id")
    return f"{shared_folder(spark)}/sitebook-{app_id}/{label}-{uuid4().hex}"


class _ScratchFolder(Folder):
    """A randomly named temporary folder, the only kind that the library ever deletes."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "scratch"))

    def remove(self) -> None:
        self._files.delete(self._root, True)


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within the block on exit. DataFrames used later must not depend on it."""
    sc = spark.sparkContext
    folder = _ScratchFolder(spark)
    previous_path = sc.getLocalProperty(_BLOCK_FOLDER)
    sc.setLocalProperty(_BLOCK_FOLDER, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_BLOCK_FOLDER, previous_path)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Parquet works better than `checkpoint()` here: readers can prune columns, and the planner sees
    the actual size. A checkpoint keeps its plan's size estimate, which compounds with every loop
    iteration and causes a large table to be shuffled for a join with a few rows derived from it.
    """
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also compute aggregates over all rows in the same pass."""
    spark = rows.sparkSession
    scratch_dir = spark.sparkContext.getLocalProperty(_BLOCK_FOLDER)
    path = (
        f"{scratch_dir}/{uuid4().hex}"
        if scratch_dir
        else new_scratch_path(spark, "scratch")
    )
    metrics = write_parquet(rows, path, measures=measures)
    return spark.read.schema(rows.schema).parquet(path), metrics
