"""Pack documents into fixed-capacity training sequences with minimal padding.

Each partition packs its own pieces using best-fit decreasing. Nearly full bins are final, and their
tokens are never shuffled. Underfull bins become the items of the next level, which packs them in
fewer groups, as in a tree aggregation.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from sitebook.functions.sql import exprs
from sitebook.llm.bpe import ID_TYPE
from sitebook.llm.expressions import let
from sitebook.llm.tables import materialize, store_measured
from sitebook.llm.workers import Chunks, map_groups, map_partitions
from sitebook.operators.joins import lookup_join

# A bin's id is the id of its first item, and `fill` is the total size of its items.
_PLACEMENT_SCHEMA = "bin long, offset long, fill long"
# A partition packs and flushes its buffered pieces once they reach this size.
_MAX_BUFFER_BYTES = 32 << 20
# Fraction of a bin that may be unused for it to count as final. It grows at each level so that bins
# that cannot be combined are not reshuffled indefinitely: at 0.5 or more, each group leaves at most
# one underfull bin.
_FIRST_SLACK, _SLACK_GROWTH = 1 / 512, 4


def split_into_pieces(encoded_df: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append `end_id` to each document's `ids` and split documents that exceed the capacity.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids`. Only a document's first
    piece may be shorter than the capacity. A document with empty or null ids yields just the end
    token. Every row is treated as a document, even with a null or duplicate id. Other columns are
    ignored.
    """
    width = ID_TYPE.itemsize
    end_token_hex = np.array(end_id, ID_TYPE).tobytes().hex()
    first_end = f"(length(ids) DIV {width} - 1) % {capacity} + 1"
    ends = f"sequence({first_end}, length(ids) DIV {width}, {capacity})"
    start = f"greatest(end - {capacity}, 0)"
    length = f"least(end, {capacity})"
    piece = f"struct({start}, {length}, substring(ids, {width} * {start} + 1, {width} * {length}))"
    # Bind the ids to a variable to avoid copying them out of the row for every piece.
    pieces = let("ids", "whole", f"transform({ends}, end -> {piece})")
    return (
        encoded_df.selectExpr(
            "doc_id", f"concat(coalesce(ids, X''), X'{end_token_hex}') AS whole"
        )
        .selectExpr("doc_id", f"posexplode({pieces}) AS (piece, cut)")
        .selectExpr("doc_id", "piece", "cut.*")
        .toDF("doc_id", "piece", "start", "length", "ids")
    )


def pack(pieces_df: DataFrame, capacity: int, group_size: int = 1 << 17) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` so sequences are contiguous and within capacity.

    Every row, including duplicates, is placed exactly once by its `length`; a null length counts
    as 0. A length that is negative or exceeds the capacity raises an error. Rows of equal length
    are placed in partition order. Empty input gives empty output. Existing `sequence_id` and
    `offset` columns are replaced, and other columns pass through. Each task packs about
    `group_size` items.
    """
    if capacity < 1 or group_size < 2:
        raise ValueError(
            "the capacity must be at least 1 and the group size at least 2"
        )
    size_expr = "CAST(coalesce(length, 0) AS BIGINT)"
    items_df = pieces_df.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS row",
        "monotonically_increasing_id() AS item",
        f"{size_expr} AS size",
    )
    schema = StructType([*items_df.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    is_underfull = _is_underfull(capacity, _FIRST_SLACK)
    binned_df, metrics = store_measured(
        map_partitions(
            items_df, partial(_pack_partition, capacity, group_size), schema
        ),
        open=f"count_if(item = bin AND {is_underfull})",
        misfits=f"count_if(size NOT BETWEEN 0 AND {capacity})",
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} lengths are not between 0 and {capacity}"
        )
    underfull_df = binned_df.where(is_underfull)
    if levels := _pack_levels(underfull_df, metrics["open"], capacity, group_size):
        placements = levels.pop()
        for level in reversed(levels):
            placements = materialize(_nested(level, placements))
        underfull_df = _nested(underfull_df, placements)
    packed_df = binned_df.where(f"NOT {is_underfull}").unionByName(underfull_df)
    return packed_df.selectExpr("row.*", "bin AS sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with `ids`, `doc_ids` and `offsets`.

    Every piece is listed, including duplicates and those with a null `doc_id`; null `ids` add no
    tokens. Empty input gives empty output. Other columns are ignored.
    """
    parts = expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    ids = "aggregate(array_compact(parts.ids), X'', (joined, ids) -> concat(joined, ids)) AS ids"
    sequences_df = packed_df.groupBy("sequence_id").agg(parts)
    return sequences_df.select(
        "sequence_id", *exprs(ids, "parts.doc_id AS doc_ids", "parts.offset AS offsets")
    )


def _is_underfull(capacity: int, slack: float) -> str:
    return f"fill <= {int(max(capacity * (1 - slack), capacity / 2))}"


def _pack_levels(
    df: DataFrame, count: int, capacity: int, group_size: int
) -> list[DataFrame]:
    """Repack the `count` underfull bins of `df` level by level; return each level's placements."""
    levels, slack = [], _FIRST_SLACK
    while count > 1:
        n_groups = -(-count // group_size)
        items_df = df.where("item = bin").selectExpr(
            "item",
            "fill AS size",
            f"pmod(xxhash64(item, {len(levels)}), {n_groups}) AS part",
        )
        is_underfull = _is_underfull(capacity, slack)
        level, metrics = store_measured(
            map_groups(
                items_df,
                ["part"],
                partial(_pack_group, capacity),
                f"item long, {_PLACEMENT_SCHEMA}",
            ),
            open=f"count_if(item = bin AND {is_underfull})",
        )
        levels.append(level)
        if n_groups == 1:
            break
        df = level.where(is_underfull)
        count = metrics["open"]
        slack = slack * _SLACK_GROWTH
    return levels


def _nested(level: DataFrame, places: DataFrame) -> DataFrame:
    """Remap items to their parent bin and offset, for bins that have a placement in `places`."""
    parent_df = places.selectExpr(
        "item AS inner", "bin AS outer_bin", "offset AS shift"
    )
    return lookup_join(level, parent_df, {"bin": "inner"}).selectExpr(
        *level.drop("bin", "offset").columns,
        "coalesce(outer_bin, bin) AS bin",
        "offset + coalesce(shift, 0) AS offset",
    )


def _pack_partition(
    capacity: int, group_size: int, batches: Iterator[pa.RecordBatch]
) -> Chunks:
    """Yield every row with its placement. Only short pieces are buffered, in bounded chunks."""
    buffer, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        sizes = batch["size"].to_numpy()
        is_short = (sizes >= 0) & (sizes < capacity)
        yield _assign_singleton_bins(batch.filter(~is_short))
        for chunk in pa.table(batch.filter(is_short)).to_batches(group_size):
            buffer.append(chunk)
            n_rows = n_rows + len(chunk)
            n_bytes = n_bytes + chunk.nbytes
            if n_rows >= group_size or n_bytes >= _MAX_BUFFER_BYTES:
                yield from _pack_buffered_batches(capacity, buffer)
                buffer, n_rows, n_bytes = [], 0, 0
    yield from _pack_buffered_batches(capacity, buffer)


def _pack_buffered_batches(capacity: int, buffer: list[pa.RecordBatch]) -> Chunks:
    if not any(map(len, buffer)):
        return []
    placements = _places(capacity, pa.Table.from_batches(buffer))
    batch_placements = np.hsplit(
        placements, np.cumsum([len(batch) for batch in buffer])
    )
    return (
        (*batch.columns, *placement)
        for batch, placement in zip(buffer, batch_placements)
    )


def _assign_singleton_bins(batch: pa.RecordBatch) -> list:
    return [
        *batch.columns,
        batch["item"],
        np.zeros(len(batch), np.int64),
        batch["size"],
    ]


def _pack_group(capacity: int, group: pa.Table) -> Chunks:
    yield group["item"].to_numpy(), *_places(capacity, group)


def _places(capacity: int, group: pa.Table) -> np.ndarray:
    """Return a (3, n) array with the bin, offset and fill of each item, in input order."""
    items = group["item"].to_numpy()
    sizes = group["size"].to_numpy()
    order = np.lexsort([items, -sizes])
    bins, offsets = map(np.array, _best_fit(sizes[order].tolist(), capacity))
    fills = np.bincount(bins, sizes[order]).astype(np.int64)
    placements = np.empty((3, len(items)), np.int64)
    placements[:, order] = items[order][bins], offsets, fills[bins]
    return placements


def _best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin it fits in, opening a new bin if there is none."""
    bins, offsets = [], []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0  # Bit r is set while some bin has exactly r free slots.
    for item, size in enumerate(sizes):
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << free_space - size
    return bins, offsets
