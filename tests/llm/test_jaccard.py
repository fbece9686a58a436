"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sitebook.llm import jaccard, queries
from sitebook.llm.arrays import Ragged
from sitebook.llm.jaccard import JaccardJoin
from sitebook.llm.sketches import ParitySketcher, shingle_sets
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    make_df,
    random_text,
    sample_rows,
    with_conflicting_columns,
    split_words,
)


def brute_force(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> tuple[list, list]:
    """Return (doc_id, shingle count, component ID) rows and the edges between distinct shingle sets."""
    sets = {}
    for doc_id, text in sorted(rows):
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        sets[doc_id] = frozenset(
            tuple(words[start : start + shingle_size]) for start in starts
        )
    canonical_ids = {shingles: doc_id for doc_id, shingles in reversed(sets.items())}
    component, edges = {doc_id: doc_id for doc_id in sets}, []
    for a, b in combinations(sets, 2):
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a]) + len(sets[b]) - intersection_size
        if intersection_size and 100 * intersection_size >= threshold_pct * union_size:
            low, high = sorted([component[a], component[b]])
            component = {
                doc: low if label == high else label for doc, label in component.items()
            }
            if (canonical_ids[sets[a]], canonical_ids[sets[b]]) == (a, b):
                edges.append((a, b, intersection_size, union_size))
    return [(doc_id, len(sets[doc_id]), component[doc_id]) for doc_id in sets], edges


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate texts of varying length, mutated repeatedly so many pairs are near the threshold."""
    rng, texts = random.Random(seed), []
    for length in (2, 6, 12, 30, 125, 133, 195, 290):
        variants = [random_text(rng, length).split()]
        for _ in range(30):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 100)):
                pos = rng.randint(0, len(words))
                words[pos : pos + rng.randint(0, 4)] = random_text(
                    rng, rng.randint(0, 4)
                ).split()
            variants.append(words)
        texts += [rng.choice([" ", "\n\t"]).join(words) for words in variants]
    return list(zip(rng.sample(range(-99, 999), len(texts)), texts))


def collect_classes(join: JaccardJoin) -> list[tuple]:
    return collect_sorted(join.classes().select("doc_id", "n_shingles", "component_id"))


def test_sample_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected, _ = brute_force(
        sample_rows(data_dir, "documents", "doc_id", "text"), 3, 90
    )
    assert [
        row[:3]
        for row in collect_sorted(queries.near_duplicate_classes(spark, data_dir))
    ] == expected


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 70)])
def test_classes_and_links_match_brute_force(spark, monkeypatch, words, percent):
    monkeypatch.setattr(jaccard, "TILE", 7)
    monkeypatch.setattr(jaccard, "CROWDED", words)
    monkeypatch.setattr(jaccard, "LISTED_GROUPS", words**3)
    long_text = random_text(random.Random(0), 40_000)
    rows = generate_near_duplicates(words) + [
        (1000, None),
        (1001, " \n"),
        (1002, ""),
        (1003, "AB É"),
    ]
    rows += [
        (1004, "ab É"),
        (1005, "ab é"),
        (1006, long_text),
        (1007, long_text[3000:]),
    ]
    docs_df = make_df(spark, [*rows, rows[40], (None, rows[41][1])])
    join = JaccardJoin(
        with_conflicting_columns(docs_df, "key", "variant", "n_shingles"),
        words,
        percent / 100,
    )
    assert (collect_classes(join), collect_sorted(join.links())) == brute_force(
        rows, words, percent
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i"),
        (2, "a b c d e f g h i j"),
        (3, "a b c d e f g h"),
    ]
    assert collect_classes(JaccardJoin(make_df(spark, rows), 1, 0.9)) == [
        (1, 9, 1),
        (2, 10, 1),
        (3, 8, 3),
    ]


def test_candidate_pairs_scale_linearly_for_near_duplicate_cluster(spark, monkeypatch):
    rng = random.Random(2)
    candidate_counts = []
    original_verify = JaccardJoin._verified
    base = random_text(rng, 200)
    boilerplate = random_text(rng, 60)
    rows = [(n, f"{base} {random_text(rng, 2)}") for n in range(400)]
    rows += [(n, f"{boilerplate} {random_text(rng, 100)}") for n in range(400, 800)]

    def verify_spy(join, pairs_df):
        candidate_counts.append(pairs_df.distinct().count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    components = [row[2] for row in collect_classes(JaccardJoin(make_df(spark, rows)))]
    assert components == [0] * 400 + list(range(400, 800))
    assert sum(candidate_counts) < 3 * 400


def test_candidate_pairs_scale_linearly_for_templated_pages(spark, monkeypatch):
    rng = random.Random(4)
    candidate_counts = []
    original_verify = JaccardJoin._verified

    def verify_spy(join, pairs_df):
        candidate_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    template = random_text(rng, 300)
    pages = [f"{template} {random_text(rng, 18)}" for _ in range(1000)]
    pairs_per_run = []
    for size in (500, 1000):
        # Every tenth page has a near-duplicate; all other pairs have a similarity of 0.89.
        texts = pages[:size] + [f"{page} again" for page in pages[:size:10]]
        classes = collect_classes(
            JaccardJoin(make_df(spark, list(enumerate(texts))), 3, 0.9)
        )
        assert [row[2] for row in classes] == [*range(size), *range(0, size, 10)]
        pairs_per_run.append(sum(candidate_counts) - sum(pairs_per_run))
    assert pairs_per_run[1] < 2.3 * pairs_per_run[0] and pairs_per_run[1] < 40 * 1000


def test_exact_duplicates_produce_no_shared_block_records(spark, monkeypatch):
    shared_dfs = []
    find_shared = jaccard.shared_records
    monkeypatch.setattr(
        jaccard,
        "shared_records",
        lambda *args: shared_dfs.append(find_shared(*args)) or shared_dfs[0],
    )
    text = random_text(random.Random(5), 100)
    JaccardJoin(make_df(spark, [(1, text), (2, text), (3, text.replace(" ", "\n"))]))
    assert shared_dfs[0].isEmpty()


def test_deduplication_keeps_one_row_per_class(spark):
    text = random_text(random.Random(3), 80)
    rows = [(4, text), (4, text), (9, text + " more"), (5, None), (6, ""), (None, text)]
    docs_df = with_conflicting_columns(
        make_df(spark, [*rows, (7, "one"), (7, "other")]), "row", "text_key"
    )
    deduplicated = collect_sorted(jaccard.drop_near_duplicates(docs_df))
    assert [row[0] for row in deduplicated] == [4, 5, 6, 7, None]
    assert set(deduplicated) <= set(collect_sorted(docs_df))


def test_empty_input_returns_no_classes(spark):
    assert collect_classes(JaccardJoin(make_df(spark, []))) == []


def test_hamming_distance_never_exceeds_symmetric_difference():
    sets = shingle_sets(
        pa.array([text for _, text in sort_rows(generate_near_duplicates(5))]), 3
    )
    sketches = ParitySketcher(Fraction(9, 10)).sketches(
        sets, np.full(len(sets.starts), 2)
    )
    bits = sketches.values.view(np.uint64).reshape(len(sets.starts), -1)
    members = [set(part.tolist()) for part in np.split(sets.values, sets.offsets[1:-1])]
    for a, b in combinations(range(len(members)), 2):
        assert np.bitwise_count(bits[a] ^ bits[b]).sum() <= len(members[a] ^ members[b])


def test_single_block_sets_share_a_join_key():
    sets = Ragged(
        np.array([1, 2, 4, 8, 1, 2, 4, 8, 16], np.uint64), np.array([0, 4, 9])
    )
    records = ParitySketcher(Fraction(4, 5)).block_records(sets, np.array([0, 1]))
    assert set(records["key"][records["doc_id"] == 0]) & set(
        records["key"][records["doc_id"] == 1]
    )
