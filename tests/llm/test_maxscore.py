"""Tests for top-k search against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest

from sitebook.llm import maxscore, postings, queries
from sitebook.llm.arrays import Ragged
from sitebook.llm.tables import read_table
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import make_df, sample_rows, with_conflicting_columns
from tests.plans import get_physical_plan

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force(query_rows: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, weights in query_rows:
        scored = sorted(
            (-sum(w * x for w, x in zip(weights, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, n + 1, match_id, -neg_score)
            for n, (neg_score, match_id) in enumerate(scored[:k])
        ]
    return sort_rows(results)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [
        (vec_id, [math.floor(64 * x) for x in embedding])
        for vec_id, embedding in sample_rows(
            sample_dir, "embeddings", "vec_id", "embedding"
        )
    ]
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_sorted(result_df) == brute_force(
        [row for row in rows if row[0] % 20 == 0], rows, 20
    )


@pytest.mark.parametrize(
    "components", [(-1, 0, 0, 1), (0, 0, 0, 1, 2, 30), (-(2**28), 3, 2**28 + 1)]
)
def test_merges_shard_results_with_tied_scores(
    spark, as_if_large, monkeypatch, components
):
    monkeypatch.setattr(maxscore, "FILE_SIZE", 200)
    monkeypatch.setattr(maxscore, "SEGMENT_SIZE", 90)
    rng = random.Random(0)
    ids = rng.sample(range(-500, 500), 700)
    rows = [(n, rng.choices(components, k=rng.choice([0, 5, 12, 12]))) for n in ids]
    query_df = make_df(spark, rows[:50], VECTORS_SCHEMA)
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    result_df = maxscore.top_k(query_df, vectors_df, 7, shard_size=300, block_size=20)
    assert collect_sorted(result_df) == brute_force(rows[:50], rows, 7)


class CountingPostings(np.ndarray):
    """Postings array that counts elements read by indexing and disallows whole-array ufuncs."""

    reads = 0

    def __getitem__(self, index):
        selected = super().__getitem__(index)
        if np.may_share_memory(selected, self):
            return selected
        CountingPostings.reads += selected.size
        return np.asarray(selected)

    __array_ufunc__ = None


def fraction_of_postings_read(matrix: np.ndarray, segment_size: int) -> float:
    """Query every 20th row, verify the results, and return postings read relative to brute force."""
    matrix = matrix[np.argsort(matrix.argmax(axis=1))]
    ids = np.arange(len(matrix))
    vectors = Ragged.of_lengths(matrix.ravel(), [*map(len, matrix)])
    (query_block,) = postings.split_into_segments(
        ids[::20], vectors.rows(ids[::20]), len(ids)
    )
    segments = postings.split_into_segments(ids, vectors, segment_size)
    CountingPostings.reads = 0
    results = postings.search(
        query_block,
        (s._replace(postings=s[1].view(CountingPostings)) for s in segments),
        20,
    )
    scores = np.where(ids[::20, None] == ids, -(2**40), matrix[::20] @ matrix.T)
    assert (
        results[1].tolist()
        == np.argsort(-scores, kind="stable")[:, :20].ravel().tolist()
    )
    return CountingPostings.reads / (len(query_block.ids) * matrix.size)


def test_reads_fewer_postings_than_brute_force(data_root):
    embeddings = np.array(
        sample_rows(str(data_root / "sf0.1"), "embeddings", "embedding")
    )[:, 0]
    assert (
        fraction_of_postings_read(np.floor(64 * embeddings).astype(np.int64), 4096)
        < 0.9
    )


def test_prunes_segments_of_unrelated_topics():
    rng = np.random.default_rng(0)
    matrix = rng.integers(0, 3, (8000, 40))
    matrix[np.arange(8000), rng.integers(0, 40, 8000)] += rng.integers(100, 200, 8000)
    assert fraction_of_postings_read(matrix, 100) < 0.15


def test_shuffles_only_queries_and_results(spark, sample_dir):
    vectors_df = maxscore.quantize(read_table(spark, sample_dir, "embeddings"), 64)
    plan = get_physical_plan(
        maxscore.top_k(
            vectors_df.where("vec_id % 20 = 0"), vectors_df, 20, block_size=5
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_handles_large_components_and_high_dimensional_vector(spark):
    rng = random.Random(1)
    rows = [(n, [rng.randint(-30, 30) for _ in range(64)]) for n in range(300)]
    rows[0][1][5], rows[7][1][9], rows[20][1][2] = 64 * 5_000_000, -(2**55), 2**56 + 1
    rows += [(300, [rng.randint(-30, 30) for _ in range(400_000)])]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    result_df = maxscore.top_k(vectors_df.where("vec_id % 20 = 0"), vectors_df, 20)
    assert collect_sorted(result_df) == brute_force(rows[::20], rows, 20)


def test_raises_on_overflow_only_for_returned_scores(spark):
    vectors_df = make_df(
        spark, [(1, [2**40]), (2, [-(2**40)]), (3, [1]), (4, [0])], VECTORS_SCHEMA
    )
    query_df = vectors_df.where("vec_id = 1")
    assert collect_sorted(maxscore.top_k(query_df, vectors_df, 2)) == [
        (1, 1, 3, 2**40),
        (1, 2, 4, 0),
    ]
    with pytest.raises(Exception, match="exceeds 64 bits"):
        maxscore.top_k(query_df, vectors_df, 3).collect()


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, -0.01]),
        (1, [-1.0]),
        (2, []),
        (3, [0.5, 0.5]),
        (3, [0.5, 0.5]),
        (3, [9.0]),
    ]
    rows += [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (None, [1.0]),
    ]
    input_df = with_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<float>"), "vector", "x"
    )
    vectors_df = with_conflicting_columns(
        maxscore.quantize(input_df, 64), "score", "part", "rank"
    )
    result_df = maxscore.top_k(vectors_df.where("vec_id IN (0, 4)"), vectors_df, 20)
    assert collect_sorted(result_df) == [
        (0, 1, 3, 2016),
        (0, 2, 2, 0),
        (0, 3, 1, -4096),
    ]


def test_empty_queries_or_vectors_return_no_rows(spark):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    single_df = make_df(spark, [(1, [1])], VECTORS_SCHEMA)
    assert [
        maxscore.top_k(*dfs, 3).count()
        for dfs in [(empty_df, single_df), (single_df, empty_df)]
    ] == [0, 0]
