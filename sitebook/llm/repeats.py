"""Exact substring deduplication across documents, using a depth-limited suffix sort.

All suffixes of the corpus are radix-sorted on their first `width` bytes only; suffixes that still
tie are exactly the duplicate windows. The leading radix digit is the window's anchor (see
`suffixes`), so the first pass shuffles no text. Only windows whose anchor occurs in several
documents continue, with their bytes, to the remaining passes. Hashes are used only for
partitioning: every removed span has been compared byte by byte.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sitebook.functions.sql import exprs
from sitebook.llm.arrays import Ragged
from sitebook.llm.expressions import gaps, let, merge_spans, span
from sitebook.llm.parcels import (
    TAGGED_RECORD_DTYPE,
    make_records,
    shuffle_reduce,
    shared_records,
)
from sitebook.llm.suffixes import ByteWindows
from sitebook.llm.tables import (
    join_by_text_key,
    materialize,
    materialize_with_count,
    text_key,
)
from sitebook.operators.joins import lookup_join

# An anchor with more runs than this is a hot key. To avoid skew, its windows are partitioned by
# their full contents.
HOT_RUNS = 1 << 14
# The hot-key threshold grows with the corpus, so the broadcast list never exceeds this size.
_MAX_HOT_ANCHORS = 1 << 22
_HOT_RUN_BATCH_SIZE = 1 << 13

# An anchor's tag packs its run's start offset with the window count in this many low bits.
_COUNT_BITS = 16

# Long texts are processed in slices of this many windows. Adjacent slices overlap in bytes.
SLICE = 1 << 20
_MAX_TEXT_OFFSET = str(2**31 - 1)


def remove_repeats(
    docs: DataFrame, width: int = 50, indivisible: DataFrame | None = None
) -> DataFrame:
    """Remove every `width`-byte window that also occurs in a document with a smaller `doc_id`.

    Texts are UTF-8. Matches never cross document boundaries and are all computed against the
    original input. Adds these columns:

    - `removed`: the maximal removed byte spans;
    - `kept_bytes`: exactly the remaining bytes;
    - `kept_text`: the remainder as valid text, keeping whole any character a removal would split.

    `indivisible` optionally gives protected byte spans (`start`, `end`) keyed by `tables.text_key`.
    A protected span that would not be removed entirely is kept entirely, along with the delimiting
    byte on each side.

    Every row is returned. Null text is treated as empty, and rows with a null id are excluded from
    matching and left intact. Rows with the same id are not deduplicated against each other. Long
    texts are processed in slices and never truncated. Empty input gives empty output. Other columns
    pass through, except those with the three names above.
    """
    windows = ByteWindows(width)
    texts = docs.select(text_key(docs).alias("key"), "text").selectExpr(
        "key.*", "CAST(text AS BINARY) AS text"
    )
    texts = texts.where(f"doc_id IS NOT NULL AND length(text) >= {width}")
    spans = _find_repeated_spans(_slice_texts(texts, width), windows).groupBy(
        "doc_id", "variant"
    )
    merged = expr(merge_spans("collect_list(start)", "collect_list(end)")).alias(
        "removed"
    )
    removed = spans.agg(merged).selectExpr(
        "struct(doc_id, variant) AS text_key", "removed"
    )
    if indivisible is not None:
        removed = _exclude_protected_spans(materialize(removed), indivisible)
    char_aligned_spans = f"transform(removed, run -> {span(_snap_to_char_boundary('start', 1), _snap_to_char_boundary('end', -1))})"
    return (
        join_by_text_key(docs, materialize(removed), "removed")
        .withColumn("removed", expr("coalesce(removed, array())"))
        .withColumn("kept_bytes", expr(f"CAST({_remove_spans('removed')} AS BINARY)"))
        .withColumn("kept_text", expr(_remove_spans(char_aligned_spans)))
    )


def _slice_texts(texts: DataFrame, width: int) -> DataFrame:
    """Split each text into slices starting at byte `base`. Each window is in exactly one slice."""
    slice_expr = (
        f"struct(base AS base, substring(_text, base + 1, {SLICE + width - 1}) AS text)"
    )
    slices = f"transform(sequence(0, length(_text) - {width}, {SLICE}), base -> {slice_expr})"
    return texts.selectExpr(
        "doc_id", "variant", f"inline({let('_text', 'text', slices)})"
    )


def _exclude_protected_spans(removed: DataFrame, indivisible: DataFrame) -> DataFrame:
    """Subtract from each text's `removed` spans the protected spans they do not fully cover."""
    removed_spans = removed.selectExpr("text_key", "inline(removed)", "true AS cut")
    protected_spans = indivisible.selectExpr("text_key", "start", "end", "false AS cut")
    max_removed_end = (
        "max(IF(cut, end, 0)) OVER (PARTITION BY text_key ORDER BY start) AS cut_until"
    )
    preserved = (
        removed_spans.unionByName(protected_spans)
        .selectExpr("*", max_removed_end)
        .where("end > cut_until")
        .groupBy("text_key")
        .agg(
            *exprs("collect_list(start - 1) AS starts", "collect_list(end + 1) AS ends")
        )
    )
    spans_to_keep = merge_spans(
        "concat(_kept.start, starts)", "concat(_kept.end, ends)"
    )
    spans_to_remove = (
        f"filter({gaps(spans_to_keep, _MAX_TEXT_OFFSET)}, run -> run.start < run.end)"
    )
    trimmed_spans = let("_kept", gaps("removed", _MAX_TEXT_OFFSET), spans_to_remove)
    return removed.join(preserved, "text_key", "left").selectExpr(
        "text_key", f"IF(starts IS NULL, removed, {trimmed_spans}) AS removed"
    )


def _find_repeated_spans(texts: DataFrame, windows: ByteWindows) -> DataFrame:
    (total_bytes,) = texts.selectExpr("coalesce(sum(length(text)), 0)").first()
    expected_runs = 2 * total_bytes // (windows.longest_run + 1)
    shared_runs, n_shared_runs = materialize_with_count(
        shared_records(texts, partial(_anchors, windows), expected_runs).selectExpr(
            "doc_id",
            f"INT(tag >> {_COUNT_BITS}) AS start",
            f"INT(tag % {1 << _COUNT_BITS}) AS count",
            f"IF(occurrences > {HOT_RUNS}, struct(key, occurrences), NULL) AS frequent",
        )
    )
    hot_runs = shared_runs.where(
        f"frequent.occurrences > {n_shared_runs // _MAX_HOT_ANCHORS}"
    )
    hot_keys = (
        hot_runs.select("frequent.key").toArrow()["key"].to_numpy().view(np.uint64)
    )
    hot_keys_bc = texts.sparkSession.sparkContext.broadcast(np.sort(hot_keys))
    return shuffle_reduce(
        materialize(_excerpts(texts, shared_runs, windows.width)),
        partial(_emit_run_records, windows, hot_keys_bc),
        windows.repeated_spans,
        "doc_id long, variant long, start int, end int",
        dtype=windows.record,
        expected=n_shared_runs,
        combine=windows.decide_copies,
    )


def _anchors(windows: ByteWindows, batch: pa.RecordBatch) -> np.ndarray:
    runs = windows.runs(Ragged.of_binary(batch["text"]))
    doc_ids, base_offsets = (
        batch[name].to_numpy()[runs.row] for name in ("doc_id", "base")
    )
    tags = (base_offsets + runs.start) << _COUNT_BITS | runs.count
    return make_records(TAGGED_RECORD_DTYPE, key=runs.key, doc_id=doc_ids, tag=tags)


def _excerpts(texts: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    """Extract the substrings that cover the given runs of windows, each with its byte `offset`."""
    merged = merge_spans("collect_list(start)", "collect_list(start + count)")
    by_slice = runs.groupBy(*exprs("doc_id", f"start - start % {SLICE} AS base"))
    slice_spans = by_slice.agg(*exprs(f"{merged} AS stretches"))
    excerpt = f"substring(_text, s.start - base + 1, s.end - s.start + {width - 1})"
    excerpts = let(
        "_text",
        "text",
        f"transform(stretches, s -> struct(s.start offset, {excerpt} text))",
    )
    joined = lookup_join(texts, slice_spans, ["doc_id", "base"], "inner")
    return joined.selectExpr("doc_id", "variant", f"inline({excerpts})")


def _emit_run_records(
    windows: ByteWindows, hot: Broadcast, excerpts: pa.RecordBatch
) -> Iterator[np.ndarray]:
    texts = Ragged.of_binary(excerpts["text"])
    runs = windows.runs(texts)
    records = make_records(
        windows.record,
        key=runs.key,
        doc_id=excerpts["doc_id"].to_numpy()[runs.row],
        variant=excerpts["variant"].to_numpy()[runs.row],
        start=excerpts["offset"].to_numpy()[runs.row] + runs.start,
        count=runs.count,
        bytes=windows.bytes_of(
            texts.values, texts.starts[runs.row] + runs.start, runs.count
        ),
    )
    should_split = windows.decide_copies(records)["weight"] > 0
    should_split &= hot.value.searchsorted(runs.key, "left") < hot.value.searchsorted(
        runs.key, "right"
    )
    yield records.compress(~should_split)
    records = records.compress(should_split)
    for start in range(0, len(records), _HOT_RUN_BATCH_SIZE):
        yield windows.decide_copies(
            windows.one_by_one(records[start : start + _HOT_RUN_BATCH_SIZE])
        )


def _remove_spans(spans: str) -> str:
    """Build SQL that removes byte spans from the `text` column. `spans` may reference `_bytes`."""
    part = "CAST(substring(_bytes, gap.start + 1, gap.end - gap.start) AS STRING)"
    parts = f"transform({gaps(spans, 'length(_bytes)')}, gap -> {part})"
    return let(
        "_bytes", "CAST(coalesce(text, '') AS BINARY)", f"concat_ws('', {parts})"
    )


def _snap_to_char_boundary(endpoint: str, direction: int) -> str:
    """Build SQL that moves an endpoint of `run` in `direction` to a UTF-8 character boundary."""
    offsets = [f"run.{endpoint} + {direction * step}" for step in range(4)]
    cases = (
        f"WHEN substring(_bytes, {offset} + 1, 1) NOT BETWEEN X'80' AND X'BF' THEN {offset}"
        for offset in offsets[:-1]
    )
    return f"CASE {' '.join(cases)} ELSE {offsets[-1]} END"
