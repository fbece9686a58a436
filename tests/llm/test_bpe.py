"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
import random
import tracemalloc
from functools import cache
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sitebook.llm import arrays, bpe, queries, words
from sitebook.llm.arrays import Ragged
from sitebook.llm.merges import MergeTable
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import make_df, random_text, sample_rows, with_conflicting_columns

# Fragments that exercise the boundary cases of the pre-tokenization regex.
EDGE_CASE_FRAGMENTS = [
    *"'stdml1² \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\ufeff!é漢😀\u0301\0",
    "re",
    "ve",
    "ll",
]
EDGE_CASE_FRAGMENTS += ["  ", "aaaa", "<|endoftext|>", "<|endoftext", "===="]


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def expected_ids(texts: list[str | None]) -> list[bytes]:
    encodings = library().encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]


def assert_round_trip(texts: list[str]) -> None:
    codec = bpe.load_codec()
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected_ids(texts)
    assert codec.decode(ids).to_pylist() == texts


def test_sample_matches_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(*sample_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(doc_ids, texts, expected_ids(texts))
    ]
    assert collect_sorted(queries.token_round_trip(spark, sample_dir)) == sort_rows(
        expected
    )


def test_round_trips_edge_case_combinations():
    rng = random.Random(0)
    assert_round_trip(
        ["".join(parts) for parts in product(EDGE_CASE_FRAGMENTS, repeat=3)]
    )
    assert_round_trip(
        ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=20)) for _ in range(5000)]
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(st.characters(codec="utf-8")), max_size=8))
def test_round_trips_arbitrary_text(texts):
    assert_round_trip(texts)


def test_round_trips_very_long_words():
    letters = "".join(random.Random(1).choices("aeinrst", k=20_000))
    assert_round_trip(
        [letters, "a" * 5001, " " * 3000 + "x", "-" * 777, "12" * 900, "漢" * 400]
    )


def test_word_cache_eviction_does_not_affect_output(monkeypatch):
    monkeypatch.setattr(words, "REMEMBERED_WORDS", 2)
    for _ in range(2):
        assert_round_trip(["one two three<|endoftext|>", "three two"])


def test_window_boundaries_do_not_affect_output(monkeypatch):
    monkeypatch.setattr(words, "WINDOW_BYTES", 31)
    monkeypatch.setattr(arrays, "SPELLED_AT_ONCE", 7)
    rng = random.Random(0)
    assert_round_trip(
        ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=size % 70)) for size in range(200)]
    )


def test_peak_memory_is_bounded_by_encoded_size(monkeypatch):
    monkeypatch.setattr(words, "WINDOW_BYTES", 1 << 16)
    monkeypatch.setattr(arrays, "SPELLED_AT_ONCE", 1 << 14)
    codec = bpe.load_codec()
    texts = pa.array([random_text(random.Random(0), 1000) * 1000])
    tracemalloc.start()
    ids = codec.encode(texts)
    decoded, (_, peak) = codec.decode(ids), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert decoded == texts and peak < 4 * ids.nbytes


def test_pair_compatibility_matches_exact_merge():
    merges = bpe.load_codec().merges
    rng = np.random.default_rng(0)
    left, right = (50_000 ** rng.random((2, 30_000))).astype(np.int64)
    right[:2000] = left[:2000]
    token_bytes = merges.spellings.rows(np.column_stack([left, right]).ravel())
    merged = merges.merge_exactly(Ragged(token_bytes.values, token_bytes.offsets[::2]))
    is_unchanged = (merged.lengths == 2) & (merged.values[merged.starts] == left)
    assert 0 < is_unchanged.sum() < len(is_unchanged)
    assert (merges.compatible(left, right) == is_unchanged).all()


def test_falls_back_to_exact_merge_only_for_mispredicted_words(monkeypatch):
    a, b, c, bc, ab = 97, 98, 99, 256, 257
    merges = MergeTable(
        [bytes([n]) for n in range(256)] + [b"bc", b"ab"], [(b, c, bc), (a, b, ab)]
    )
    fallback_words = []
    merge_exactly = merges.merge_exactly

    def merge_spy(words: Ragged) -> Ragged:
        fallback_words.extend(words.to_binary().to_pylist())
        return merge_exactly(words)

    monkeypatch.setattr(merges, "merge_exactly", merge_spy)
    encoded = merges.encode(Ragged.of_binary(pa.array(["abab", "abc", "bca"])))
    assert (encoded.values.tolist(), fallback_words) == (
        [ab, ab, a, bc, bc, a],
        [b"abc"],
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer():
    rows = np.random.default_rng(1).integers(0, [256, 256, 256, 256, 60_000], (500, 5))
    decoded = bpe.load_codec().decode(
        pa.array([row.astype("<u4").tobytes() for row in rows])
    )
    assert decoded.to_pylist() == library().decode_batch(
        rows.tolist(), skip_special_tokens=False
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "long text " * 300_000),
    ]
    encoded_df = bpe.encode_texts(
        with_conflicting_columns(make_df(spark, rows), "ids", "other")
    )
    expected = [(doc_id, "clash", text or "") for doc_id, text in rows]
    assert collect_sorted(bpe.decode_ids(encoded_df)) == expected
    assert collect_sorted(bpe.decode_ids(make_df(spark, [(None,)], "ids binary"))) == [
        ("",)
    ]
    assert collect_sorted(bpe.decode_ids(bpe.encode_texts(make_df(spark, [])))) == []


def test_replaces_invalid_utf8(spark):
    # Synthetic corruption: the text is truncated in the middle of a multi-byte character.
    encoded_df = bpe.encode_texts(
        spark.range(1).selectExpr("CAST(X'6F6BE282' AS STRING) AS text")
    )
    assert collect_sorted(bpe.decode_ids(encoded_df)) == [("ok\ufffd",)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_codec(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
