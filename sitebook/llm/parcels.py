"""Shuffle large numbers of tiny records, such as one for every few bytes of the corpus.

As individual Spark rows, these records would be mostly overhead. Instead, they are serialized into
compressed blocks (the `parcel` column), one per batch and bucket, which Spark groups by bucket.

Records are NumPy structured arrays that start with `HEADER_FIELDS`. A task that can resolve a
record locally sets its weight to 0. A resolved record need not be co-located with others of its
key and can go to any bucket. This limits skew: in each shuffle, a hot key's bucket receives about
one record per map task rather than one per document.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from sitebook.llm.arrays import mixed_run_mask, mix64, run_start_mask
from sitebook.llm.workers import Chunks, map_batches, map_groups

HEADER_FIELDS = [("key", "<u8"), ("doc_id", "<i8"), ("weight", "<u4")]
TAGGED_RECORD_DTYPE = np.dtype([*HEADER_FIELDS, ("tag", "<i8")])

BUCKET_BYTES = 12 << 20
# Each shuffle partitions by at most this many key bits. More buckets require additional shuffles,
# which keeps blocks large regardless of corpus size.
FAN_OUT_BITS = 11

_SHUFFLE_BLOCK_SCHEMA = "bucket long, size int, parcel binary"


def shuffle_reduce(
    rows: DataFrame,
    emit: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    reduce: Callable[[np.ndarray], Chunks],
    schema: str,
    *,
    dtype: np.dtype,
    expected: int,
    combine: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Shuffle the records from `emit` into bounded buckets and `reduce` each, sorted by key.

    Keys must be uniformly distributed hashes. `expected` is the estimated record count. Between
    shuffles, `combine` may resolve more of the records that have been co-located so far.
    """
    total_bits = (expected * dtype.itemsize // BUCKET_BYTES).bit_length()
    serializer = _RecordSerializer(dtype)
    used_bits = min(total_bits, FAN_OUT_BITS)
    blocks = map_batches(
        rows, partial(serializer.send, emit, used_bits), _SHUFFLE_BLOCK_SCHEMA
    )
    while used_bits < total_bits:
        salted = blocks.selectExpr(
            "*", f"pmod(xxhash64(parcel), {1 << total_bits - used_bits}) AS lane"
        )
        used_bits = min(total_bits, used_bits + FAN_OUT_BITS)
        rebucket = partial(serializer.forward, combine, used_bits)
        blocks = map_groups(salted, ["bucket", "lane"], rebucket, _SHUFFLE_BLOCK_SCHEMA)
    return map_groups(
        blocks,
        ["bucket"],
        lambda group: reduce(sort_by_key(serializer.open(group))),
        schema,
    )


def shared_records(
    rows: DataFrame, emit: Callable[[pa.RecordBatch], np.ndarray], expected: int
) -> DataFrame:
    """Return the `TAGGED_RECORD_DTYPE` records from `emit` whose key occurs in multiple documents.

    One row per key holds the key's total count in `occurrences`; its other rows hold 0.
    """
    return shuffle_reduce(
        rows,
        lambda batch: [_combine_shared_keys(emit(batch))],
        _select_shared_keys,
        "key long, doc_id long, tag long, occurrences long",
        dtype=TAGGED_RECORD_DTYPE,
        expected=expected,
        combine=_combine_shared_keys,
    )


def _combine_shared_keys(records: np.ndarray) -> np.ndarray:
    """For each key in multiple documents, put the total weight on one record and zero the rest."""
    records = sort_by_key(records)
    is_run_start = run_start_mask(records["key"])
    weights = records["weight"]
    is_shared = mixed_run_mask(is_run_start, records["doc_id"])
    records["weight"] = np.where(
        is_shared, _sum_run_weights(is_run_start, weights), weights
    )
    return records


def _select_shared_keys(records: np.ndarray) -> Chunks:
    is_run_start = run_start_mask(records["key"])
    weights = records["weight"]
    is_shared = mixed_run_mask(is_run_start, records["doc_id"]) | (weights != 1)
    columns = (records["key"].view(np.int64), records["doc_id"], records["tag"])
    yield [
        column[is_shared]
        for column in (*columns, _sum_run_weights(is_run_start, weights))
    ]


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build records from the given fields, with a default weight of 1 (unresolved)."""
    records = np.empty(len(fields["key"]), dtype)
    for name, values in {"weight": 1, **fields}.items():
        records[name] = values
    return records


def sort_by_key(records: np.ndarray) -> np.ndarray:
    return records.take(np.argsort(np.ascontiguousarray(records["key"])))


def _sum_run_weights(first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each run's total weight at its first index, and 0 elsewhere."""
    totals = np.zeros(len(weights), np.int64)
    totals[first] = np.bincount(np.cumsum(first) - 1, weights)
    return totals


@dataclass(frozen=True)
class _RecordSerializer:
    """Serializes records into columnar blocks, which compress better than a row-wise layout."""

    dtype: np.dtype

    def send(self, emit: Callable, bucket_bits: int, batch: pa.RecordBatch) -> Chunks:
        for records in emit(batch):
            yield self._pack(records, bucket_bits)

    def forward(self, combine: Callable, bucket_bits: int, blocks: pa.Table) -> Chunks:
        yield self._pack(combine(self.open(blocks)), bucket_bits)

    def open(self, blocks: pa.Table) -> np.ndarray:
        sizes = blocks["size"].to_pylist()
        records = np.empty(sum(sizes), self.dtype)
        decompress = zstandard.ZstdDecompressor().decompress
        start = 0
        for size, block in zip(sizes, blocks["parcel"].to_pylist()):
            payload = decompress(block)
            block_records = records[start : start + size]
            for name, (field_dtype, offset) in self.dtype.fields.items():
                block_records[name] = np.frombuffer(
                    payload, field_dtype, size, offset * size
                )
            start += size
        return records

    def _pack(self, records: np.ndarray, bucket_bits: int) -> list:
        partition_keys = records["key"].copy()
        resolved = np.flatnonzero(records["weight"] == 0)
        partition_keys[resolved] = mix64(records["doc_id"][resolved])
        buckets = (partition_keys >> 1 >> 63 - bucket_bits).view(np.int64)
        # Sort by document within each block so that the ids compress well.
        order = np.lexsort(
            [records["doc_id"].astype(np.uint16), buckets.astype(np.uint16)]
        )
        records, buckets = records.take(order), buckets[order]
        fields = [np.ascontiguousarray(records[name]) for name in self.dtype.names]
        starts = np.flatnonzero(run_start_mask(buckets))
        ends = np.append(starts, len(records))[1:]
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = [
            compress(b"".join(field[start:end] for field in fields))
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return [buckets[starts], ends - starts, blocks]
