"""Test repeated-passage removal against a brute-force index of all byte windows."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from sitebook.llm import parcels, queries, repeats
from sitebook.llm.arrays import Ragged
from sitebook.llm.suffixes import ByteWindows, sort_suffixes
from sitebook.llm.tables import text_key
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import make_df, random_text, sample_rows, with_conflicting_columns


def brute_force_remove_repeats(rows: list[tuple], width: int) -> list[tuple]:
    """Return the document ID, removed spans and remaining bytes for each row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - width + 1):
            first_doc_by_window.setdefault(data[start : start + width], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return sort_rows(results)


def removed(docs_df, width: int) -> list[tuple]:
    rows = repeats.remove_repeats(docs_df, width).collect()
    return sort_rows(
        (r.doc_id, list(map(tuple, r.removed)), bytes(r.kept_bytes)) for r in rows
    )


def generate_overlapping_texts(seed: int) -> list[tuple]:
    """Generate (doc_id, text) rows over a small alphabet that share random substrings."""
    rng = random.Random(seed)
    texts = ["a" * 300, "ab" * 90, "\0" * 70]
    for _ in range(60):
        parts = []
        for source in rng.choices(texts, k=3):
            start = rng.randrange(len(source))
            parts += [source[start : start + rng.randrange(130)]]
            parts += rng.choices("ab é€😀\0", k=rng.randrange(1, 40))
        texts.append("".join(parts))
    return list(zip(rng.sample(range(-40, 40), len(texts)), texts))


def test_sample_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = sample_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_remove_repeats(rows, 50)
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert collect_sorted(queries.repeated_passages(spark, data_dir)) == expected


@pytest.mark.parametrize("width", [8, 13, 50])
def test_edge_cases_match_brute_force(spark, width):
    rows = generate_overlapping_texts(width)
    long_text = random_text(random.Random(1), 30_000)
    rows += [
        (50, None),
        (51, ""),
        (None, rows[5][1]),
        rows[7],
        (rows[8][0], rows[9][1]),
    ]
    rows += [
        (2**62, long_text),
        (60, long_text[100_000:150_000]),
        (61, "z" * width),
        (62, "z" * width),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "removed", "key", "text_key", "starts", "run", "a.b"
    )
    assert removed(docs_df, width) == brute_force_remove_repeats(rows, width)


def test_skewed_anchors_and_multiple_shuffles_preserve_results(spark, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_RUNS", 2)
    monkeypatch.setattr(parcels, "BUCKET_BYTES", 2000)
    monkeypatch.setattr(parcels, "FAN_OUT_BITS", 2)
    rows = generate_overlapping_texts(3)
    assert removed(make_df(spark, rows), 20) == brute_force_remove_repeats(rows, 20)


def test_slicing_preserves_results_and_bounds_excerpt_size(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE", 17)
    excerpt_dfs, original_fn = [], repeats._excerpts
    monkeypatch.setattr(
        repeats,
        "_excerpts",
        lambda *args: excerpt_dfs.append(original_fn(*args)) or original_fn(*args),
    )
    rows = generate_overlapping_texts(5)
    assert removed(make_df(spark, rows), 20) == brute_force_remove_repeats(rows, 20)
    assert max(len(row.text) for row in excerpt_dfs[0].collect()) == 17 + 19


def test_atomic_spans_are_never_partially_removed(spark):
    shared_text = "abcdefghijklmnopqrstuvwxyz"
    docs_df = make_df(
        spark, [(1, shared_text), (2, f"<<{shared_text}>>"), (3, f"{shared_text}!")]
    )
    spans = [(2, 0, 4), (2, 10, 14), (2, 28, 30), (3, 0, 26), (1, 3, 9)]
    atomic_spans_df = make_df(spark, spans, "doc_id long, start int, end int").join(
        docs_df.select("doc_id", text_key(docs_df).alias("text_key")), "doc_id"
    )
    result_df = repeats.remove_repeats(docs_df, 8, atomic_spans_df)
    assert collect_sorted(result_df.select("doc_id", "kept_text")) == [
        (1, shared_text),
        (2, "<<abcz>>"),
        (3, "!"),
    ]


def test_matches_never_cross_document_boundaries(spark):
    rows = [(1, "abcdefgh12345"), (2, "67890ijklmnop"), (3, "1234567890")]
    assert [spans for _, spans, _ in removed(make_df(spark, rows).coalesce(1), 10)] == [
        [],
        [],
        [],
    ]


def test_kept_text_preserves_utf8_character_boundaries(spark):
    # In UTF-8, é and ũ share their last byte, and é and è share their first.
    result_df = repeats.remove_repeats(
        make_df(spark, [(1, "é12345678é"), (2, "<ũ12345678è>")]), 8
    )
    row = result_df.where("doc_id = 2").first()
    assert (bytes(row.kept_bytes), row.kept_text) == (b"<\xc5\xa8>", "<ũè>")


def test_empty_table_returns_no_rows(spark):
    assert removed(make_df(spark, []), 50) == []


def test_equal_windows_have_equal_anchors_at_any_offset():
    texts = [text.encode() for _, text in generate_overlapping_texts(4)] * 3
    windows = ByteWindows(50)
    anchor_by_window, n_windows = {}, 0
    for row, start, count, key in zip(*windows.runs(Ragged.of_binary(pa.array(texts)))):
        n_windows += count
        for offset in range(start, start + count):
            assert (
                anchor_by_window.setdefault(texts[row][offset : offset + 50], key)
                == key
            )
    assert n_windows == sum(max(len(text) - 49, 0) for text in texts)


def test_suffixes_are_sorted_only_up_to_depth():
    data = b"bbbbbbbbbbX" b"aaaaaaaaaaY" b"bbbbbbbbbbA" b"aaaaaaaaaZ." b"aaaaaaaaaa!"
    suffixes, _, groups = sort_suffixes(
        np.frombuffer(data, np.uint8),
        np.arange(5) * 11,
        np.arange(5),
        np.zeros(5, int),
        10,
    )
    assert (suffixes.tolist(), groups.tolist()) == ([11, 44, 0, 22], [1, 1, 2, 2])
