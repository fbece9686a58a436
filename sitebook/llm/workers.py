"""Helpers for running NumPy code inside Spark tasks on size-limited Arrow batches.

Spark reads the batch size from the session when a DataFrame is executed, not when it is built.
The first use of this module therefore sets it for the rest of the session, unless already set.
"""

import io
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitebook.sources.files import Folder
from sitebook.sources.scratch import new_scratch_path

# Kept small because intermediate arrays are tens of times larger than the input text.
BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Task output: chunks of rows, each a sequence of columns (NumPy arrays, Arrow arrays or lists).
Chunks = Iterable[Sequence[Any]]


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Chunks], schema: str | StructType
) -> DataFrame:
    """Apply `func` to each Arrow record batch."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Chunks:
        for batch in batches:
            yield from func(batch)

    return map_partitions(df, process_partition, schema)


def replace_column(
    df: DataFrame,
    input_col: str,
    schema: str,
    func: Callable[[pa.Array], Sequence[Any]],
) -> DataFrame:
    """Replace `input_col` with the columns in `schema`, computed by `func` for each batch.

    Other columns pass through, unless their name collides with a new column.
    """
    new_schema = StructType.fromDDL(schema)
    names = [name.lower() for name in df.columns]
    keep_indices = [
        i for i, name in enumerate(names) if name not in (input_col, *new_schema.names)
    ]
    renamed_df = df.toDF(*(f"_{i}" for i in range(len(names))))
    reordered_df = renamed_df.select(
        *(f"_{i}" for i in [*keep_indices, names.index(input_col)])
    )

    def convert_batch(batch: pa.RecordBatch) -> Chunks:
        *passthrough, column = batch.columns
        yield *passthrough, *func(column)

    return map_batches(
        reordered_df,
        convert_batch,
        StructType([*(df.schema[i] for i in keep_indices), *new_schema]),
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Chunks],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's iterator of record batches."""
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Chunks], schema: str
) -> DataFrame:
    """Apply `func` to each group as one Arrow table. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _to_record_batches(func(group), arrow_schema), arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def _to_record_batches(
    chunks: Chunks, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in chunks:
        yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)


def _prepare_arrow_execution(
    spark: SparkSession, schema: str | StructType
) -> pa.Schema:
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    _ship_library(spark)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


@cache
def _ship_library(spark: SparkSession) -> None:
    """Zip and distribute this package so executors can import it without installing it."""
    package = __name__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files(package), package):
            archive.writestr(name, source)
    folder = Folder(spark, new_scratch_path(spark, "library"))
    name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.write_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.resolve(name))


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
