"""Helpers to read the corpus, materialize intermediate results and join results to documents."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from sitebook.session import temporary_settings
from sitebook.sources.scratch import (
    new_scratch_path,
    materialize_with_metrics,
    passing_scratch,
)

_MATERIALIZE_CONF = {
    # Materialized results are never recomputed, so their shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and write them to shared storage, where they survive executor loss."""
    return store_measured(rows)[0]


def store_measured(
    rows: DataFrame, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also compute aggregates over all rows in the same pass."""
    with temporary_settings(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize_with_metrics(rows, **measures)


def materialize_with_count(
    rows: DataFrame, where: str = "true"
) -> tuple[DataFrame, int]:
    """Like `materialize`, but also count the rows that match the `where` predicate."""
    materialized_df, metrics = store_measured(rows, counted=f"count_if({where})")
    return materialized_df, metrics["counted"]


def materialize_with_cleanup(
    spark: SparkSession, work: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `work`, then delete any intermediate data it materialized."""
    path = new_scratch_path(spark, "outcome")
    with passing_scratch(spark):
        result_df = work()
        with temporary_settings(spark, _MATERIALIZE_CONF):
            result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def text_key(docs_df: DataFrame) -> Column:
    """Build a join key from `doc_id` and a hash of `text`, which disambiguates duplicate or null ids."""
    return struct(
        docs_df["doc_id"].cast("long").alias("doc_id"),
        xxhash64(docs_df["text"]).alias("variant"),
    )


def join_by_text_key(docs_df: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left join the column `name` from `results`, which must have at most one row per `text_key`.

    The column is null for unmatched rows and replaces any existing column of that name. All other
    columns of `docs_df` pass through, regardless of their names.
    """
    # Compute the key before the join so that `text` is not shuffled unless it is used downstream.
    keyed_df = docs_df.drop(name).withColumn(name, text_key(docs_df))
    # Joining on a derived copy of the key leaves Spark free to split skewed partitions.
    lookup_df = results.selectExpr("greatest(text_key, text_key) AS text_key", name)
    joined_df = keyed_df.join(
        lookup_df, keyed_df[name] == lookup_df["text_key"], "left"
    )
    return joined_df.drop(keyed_df[name], lookup_df["text_key"])
