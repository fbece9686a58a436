"""Tests for chunking and sequence packing against the tokenizers library and naive best-fit decreasing."""

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from sitebook.llm import packing, queries
from sitebook.llm.tables import read_table
from sitebook.session import temporary_settings
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import make_df, sample_rows, with_conflicting_columns
from tests.llm.test_bpe import expected_ids

LENGTHS_SCHEMA = "doc_id long, length long"


def naive_best_fit(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is not None:
            free_space.remove(best_fit)
        free_space.append((capacity if best_fit is None else best_fit) - length)
    return len(free_space)


def count_valid_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed_df.selectExpr("sequence_id", "offset", "coalesce(length, 0)")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def ids(*token_ids: int) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def test_chunks_and_packs_sample(spark, sample_dir):
    doc_ids, texts = zip(*sample_rows(sample_dir, "documents", "doc_id", "text"))
    expected = []
    for doc_id, tokens in zip(doc_ids, expected_ids(texts)):
        tokens += ids(2)
        ends = sorted(range(len(tokens) // 4, 0, -1024))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, crc32(tokens[4 * start : 4 * end]))
            )
    packed_df = queries.packed_pieces(spark, sample_dir)
    assert [dtype for _, dtype in packed_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    assert [row[:5] for row in collect_sorted(packed_df)] == sort_rows(expected)
    assert count_valid_sequences(packed_df, 1024) == naive_best_fit(
        [r[3] for r in expected], 1024
    )


def test_packs_small_sample_partitions_locally(spark, sample_dir, monkeypatch):
    captured_dfs = []
    original_nested = packing._nested
    monkeypatch.setattr(
        packing, "_nested", lambda a, b: captured_dfs.append(a) or original_nested(a, b)
    )
    docs_df = read_table(spark, sample_dir, "documents")
    packed_df = packing.pack(
        queries.document_pieces(docs_df).drop("ids").repartition(4), 1024
    )
    lengths = [length for (length,) in collect_sorted(packed_df.select("length"))]
    assert count_valid_sequences(packed_df, 1024) <= 1.01 * naive_best_fit(
        lengths, 1024
    )
    n_short = sum(length < 1024 for length in lengths)
    assert 0 < captured_dfs[-1].where("item = bin").count() < n_short / 2


def test_hierarchical_packing_is_close_to_global_best_fit(spark):
    rng = random.Random(0)
    lengths = [rng.randint(1, 70) for _ in range(3000)]
    packed_df = packing.pack(
        make_df(spark, list(enumerate(lengths)), LENGTHS_SCHEMA), 100, group_size=150
    )
    assert collect_sorted(packed_df.select("doc_id", "length")) == list(
        enumerate(lengths)
    )
    assert count_valid_sequences(packed_df, 100) <= 1.01 * naive_best_fit(lengths, 100)


@pytest.mark.parametrize("group_size", [950, 10_000])
def test_packs_most_sequences_within_partitions(
    spark, as_if_large, monkeypatch, group_size
):
    captured_dfs = []
    original_nested = packing._nested
    monkeypatch.setattr(
        packing, "_nested", lambda a, b: captured_dfs.append(a) or original_nested(a, b)
    )
    pieces_df = spark.range(0, 6000, 1, 3).selectExpr(
        "id", "pmod(hash(id), 100) + 1 AS length"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "120"}
    ):
        packed_df = packing.pack(pieces_df, 100, group_size)
    input_rows = collect_sorted(pieces_df)
    assert collect_sorted(packed_df.select("id", "length")) == input_rows
    assert count_valid_sequences(packed_df, 100) <= 1.01 * naive_best_fit(
        [n for _, n in input_rows], 100
    )
    assert captured_dfs[-1].count() < len(input_rows) / 4


def test_merges_underfilled_bins_across_groups(spark):
    pieces_df = make_df(spark, [(n, 1) for n in range(60)], LENGTHS_SCHEMA)
    assert count_valid_sequences(packing.pack(pieces_df, 100, group_size=4), 100) == 1


def test_terminates_when_no_bins_can_be_merged(spark):
    pieces_df = make_df(spark, [(n, 51) for n in range(40)], LENGTHS_SCHEMA)
    assert count_valid_sequences(packing.pack(pieces_df, 100, group_size=4), 100) == 40


def test_only_first_piece_is_partial(spark):
    rows = [(1, None), (2, ids(7, 8)), (None, ids(3, 4, 5, 6, 7, 8)), (1, b"")]
    encoded_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, ids binary"), "piece", "whole", "end"
    )
    pieces_df = packing.split_into_pieces(encoded_df, 3, end_id=2)
    assert collect_sorted(pieces_df) == [
        (1, 0, 0, 1, ids(2)),
        (1, 0, 0, 1, ids(2)),
        (2, 0, 0, 3, ids(7, 8, 2)),
        (None, 0, 0, 1, ids(3)),
        (None, 1, 1, 3, ids(4, 5, 6)),
        (None, 2, 4, 3, ids(7, 8, 2)),
    ]
    sequences_df = packing.assemble_sequences(
        packing.pack(pieces_df.coalesce(1), 3)
    ).drop("sequence_id")
    (multi_doc_sequence,) = sequences_df.where("size(doc_ids) > 1").collect()
    assert multi_doc_sequence == (ids(2, 3, 2), [1, None, 1], [0, 1, 2])


def test_handles_edge_case_rows(spark):
    rows = [(1, 5), (1, 5), (None, 10), (2, None), (3, 0)]
    pieces_df = with_conflicting_columns(
        make_df(spark, rows, LENGTHS_SCHEMA), "offset", "item", "size", "row", "bin"
    )
    packed_df = packing.pack(pieces_df, 10)
    expected = sort_rows((*row, "clash") for row in rows)
    assert collect_sorted(packed_df.select("doc_id", "length", "bin")) == expected
    assert count_valid_sequences(packed_df, 10) == 2
    assert packing.pack(make_df(spark, [], LENGTHS_SCHEMA), 10).count() == 0
    with pytest.raises(ValueError, match="1 lengths"):
        packing.pack(pieces_df, 9)
