"""Exact top-k search by integer inner product, with MaxScore pruning.

A dimension is a term, and the vectors' components in it are its postings. These are stored once, in
segments of similar vectors with bounds for every term. A query skips a segment whose bounds cannot
reach its k-th score. Otherwise the terms whose bounds together stay below that score are not
essential, and only the others' postings are traversed. The rest are probed for single candidates,
highest bound first, for as long as the candidate can still enter the top k.

A task takes a block of queries through one shard of the stored segments, which it reads from the
shared folder, so the vectors are never shuffled to meet the queries. A window merges the shards.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from sitebook.functions.sql import all_not_null, exprs
from sitebook.llm.arrays import Ragged
from sitebook.llm.postings import HIGHEST, LOWEST, Segment, split_into_segments, search
from sitebook.llm.tables import materialize, materialize_with_count
from sitebook.llm.workers import Chunks, file_system, map_batches

SEGMENT_SIZE = 4096
# This many vectors are ordered together, and become one file of segments.
FILE_SIZE = 1 << 16
_MAX_TASKS = 100_000


def quantize(rows: DataFrame, scale: int) -> DataFrame:
    """`vec_id` with the `vector` of floor(scale * x) for each component x of its `embedding`.

    Embeddings that are null or have a null, NaN or infinite component are left out. A component
    beyond a long becomes the nearest long.
    """
    finite = "forall(embedding, x -> coalesce(abs(x) < DOUBLE('Infinity'), false))"
    vector = f"transform(embedding, x -> floor({scale} * DOUBLE(x)))"
    return rows.where(finite).selectExpr("vec_id", f"{vector} AS vector")


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_size: int = 1 << 22,
    block_size: int = 256,
) -> DataFrame:
    """For each query the `k` vectors of highest score: `query_id`, `rank`, `vec_id`, `score`.

    Both sides have `vec_id` and an integer `vector`. A query never finds its own id, ties go to
    the smaller id, and with fewer than k candidates all are returned. Vectors may have any lengths;
    missing and null components count as 0. Rows with a null id or vector take no part, and of rows
    with one id the least vector stands. If either side is empty, so is the result. Scores are exact
    for any components, and only one that would be returned but does not fit a long is an error.
    Other columns are ignored.

    A task searches about `shard_size` vectors for `block_size` queries. The shared folder must be
    on a file system that Arrow can reach.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    blocks, n_queries = _build_segments(queries, block_size)
    segments, n_vectors = _build_segments(vectors, SEGMENT_SIZE)
    files = sorted(map(unquote, materialize(segments).inputFiles()))
    n_blocks = n_queries // block_size + 1
    idle_cores = vectors.sparkSession.sparkContext.defaultParallelism // n_blocks
    n_shards = min(max(ceil(n_vectors / shard_size), idle_cores), len(files)) or 1
    work = blocks.selectExpr("*", f"explode(sequence(0, {n_shards - 1})) AS shard")
    found = map_batches(
        work.repartition(min(n_blocks * n_shards, _MAX_TASKS)),
        partial(
            _search_shards, k, [files[shard::n_shards] for shard in range(n_shards)]
        ),
        "query_id long, vec_id long, score long",
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    overflow = "raise_error('an inner product exceeds 64 bits; use a smaller scale')"
    checked = f"IF(score IN ({LOWEST}L, {HIGHEST}L), {overflow}, score) AS score"
    merged = found.selectExpr("*", rank).where(f"rank <= {k}")
    return merged.selectExpr("query_id", "rank", "vec_id", checked)


def _build_segments(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """One vector per id, in segments of at most `size`, and the number of those vectors."""
    stored, count = materialize_with_count(
        rows.where(all_not_null("vec_id", "vector"))
        .groupBy(*exprs("BIGINT(vec_id) AS vec_id"))
        .agg(*exprs("min(CAST(vector AS ARRAY<BIGINT>)) AS vector"))
    )
    # Vectors with the same strongest term leave the bounds of the other terms low.
    alike = exprs("size(vector)", "array_position(vector, array_max(vector))", "vec_id")
    ordered = stored.coalesce(count // FILE_SIZE + 1).sortWithinPartitions(*alike)
    schema = ", ".join(f"{name} binary" for name in Segment._fields)
    return map_batches(ordered, partial(_serialize_segments, size), schema), count


def _serialize_segments(size: int, batch: pa.RecordBatch) -> Chunks:
    lists = batch["vector"]
    components = lists.flatten().fill_null(0)
    lengths = lists.value_lengths()
    vectors = Ragged.of_lengths(components.to_numpy(), lengths.to_numpy())
    for segment in split_into_segments(batch["vec_id"].to_numpy(), vectors, size):
        yield [[field.tobytes()] for field in segment]


def _search_shards(k: int, shards: list[list[str]], work: pa.RecordBatch) -> Chunks:
    for row in work.to_pylist():
        yield search(Segment.of_bytes(row), _read_segments(shards[row["shard"]]), k)


def _read_segments(files: list[str]) -> Iterator[Segment]:
    for system, path in map(file_system, files):
        with pq.ParquetFile(path, filesystem=system, buffer_size=1 << 20) as content:
            for batch in content.iter_batches(1, use_threads=False):
                yield from map(Segment.of_bytes, batch.to_pylist())
