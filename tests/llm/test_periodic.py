"""Tests for periodic runs and longest common extensions (LCE) against brute-force comparison."""

import random
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from sitebook.llm import periodic, queries
from sitebook.llm.arrays import Ragged
from sitebook.llm.extensions import DIFFERENCE_COVER, PERIOD, LCEIndex
from sitebook.llm.periodic import collapse_runs, find_runs
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import make_df, sample_rows, with_conflicting_columns, split_words
from tests.plans import get_physical_plan


def brute_force(
    words: list, min_length: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    word_ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        for start, end in np.flatnonzero(np.diff(matches)).reshape(-1, 2).tolist():
            if (length := end + period - start) >= max(
                min_length, min_repeats * period
            ):
                periods.setdefault((start, length), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda r: (r[0], r[2]),
    )


def expected_digests(doc_id: int | None, words: list[str]) -> tuple:
    runs = brute_force(words)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    serialized = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed = " ".join(word for pos, word in enumerate(words) if pos not in dropped)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(sha256(x.encode()).hexdigest() for x in (serialized, collapsed)),
    )


def nested_repeats(rng: random.Random, size: int) -> list[int]:
    """Generate a sequence with overlapping and nested runs by repeating its own suffixes."""
    words = [0]
    while len(words) < size:
        period = min(int(2 ** rng.uniform(0, 8)), len(words))
        words += (words[-period:] * 7)[: rng.randint(0, 7 * period)]
        words += rng.choices(range(3), k=rng.randint(0, 2))
    return words[:size]


def compute_runs(
    texts: list[list[int]], min_length: int, min_repeats: int
) -> list[list[tuple]]:
    batch = Ragged.of_lengths(
        np.array(sum(texts, []), np.int32), [len(text) for text in texts]
    )
    runs = find_runs(batch, min_length, min_repeats)
    parts = np.split(runs.T, runs[0].searchsorted(batch.offsets[1:-1]))
    return [
        list(map(tuple, part - [offset, 0, 0]))
        for part, offset in zip(parts, batch.starts)
    ]


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a, b in product(DIFFERENCE_COVER, repeat=2)} == set(
        range(PERIOD)
    )


@pytest.mark.parametrize("seed", range(5))
def test_lce_index_uses_sparse_samples_and_bounded_comparisons(monkeypatch, seed):
    words = np.array([*nested_repeats(random.Random(seed), 1500) * 3, 9])
    index = LCEIndex(words)
    limits = []
    original_compare = LCEIndex._compare
    monkeypatch.setattr(
        LCEIndex,
        "_compare",
        lambda *args: limits.extend(args[-1]) or original_compare(*args),
    )
    left = np.random.default_rng(seed).integers(0, 2900, 2000)
    right = left + np.random.default_rng(seed).choice([1, 2, 3, 64, 77, 1500], 2000)
    expected = [
        (words[a : a + len(words) - b] != words[b:]).argmax()
        for a, b in zip(left, right)
    ]
    assert (
        index.lengths(left, right).tolist()
        == index.lengths(right, left).tolist()
        == expected
    )
    assert len(index.samples) < len(words) / 7 and max(limits) < PERIOD < max(expected)


def test_all_short_binary_sequences_match_brute_force():
    texts = [
        list(words) for size in range(11) for words in product((0, 1), repeat=size)
    ]
    for rule in [(6, 4), (1, 2)]:
        assert compute_runs(texts, *rule) == [
            brute_force(text, *rule) for text in texts
        ]


@pytest.mark.parametrize("rule", [(6, 4), (2, 2), (40, 3)])
def test_finds_overlapping_and_nested_runs(monkeypatch, rule):
    monkeypatch.setattr(periodic, "POINTS_AT_ONCE", 50_000)
    rng, fibonacci = random.Random(0), [[0], [0, 1]]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [nested_repeats(rng, rng.randint(0, 2000)) for _ in range(30)]
    texts += [texts[-1], fibonacci[-1], [0] * 1000, [0] * 3, list(range(300)) * 4]
    assert compute_runs(texts, *rule) == [brute_force(text, *rule) for text in texts]


def test_sample_with_synthetic_repeats_matches_brute_force(spark, data_root):
    rows = sample_rows(str(data_root / "sf0.001"), "documents", "doc_id", "text")
    # Add synthetic runs by repeating a prefix of each text several times.
    rows += [(-n, f"{text[:300]} {text[: 9 * n] * (n % 7)}") for n, text in rows[1:80]]
    result_df = queries.run_digests(make_df(spark, [*rows, (None, None)]))
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 6 + ["string"] * 2
    expected = (
        expected_digests(doc_id, split_words(text))
        for doc_id, text in [*rows, (None, None)]
    )
    assert collect_sorted(result_df) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_edge_case_rows(spark):
    periodic_text = "\vé\xa0é\tb\n\n" * 4 + "É\x1c"
    rows = [
        (1, None),
        (2, ""),
        (3, " \r\f"),
        (4, periodic_text),
        (4, periodic_text),
        (None, "a b c " * 400_000),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "runs", "n_words", "collapsed", "start"
    )
    duplicate_row = (
        4,
        "clash",
        9,
        [{"start": 0, "length": 8, "period": 2}],
        "é\xa0é b É\x1c",
    )
    assert collect_sorted(collapse_runs(docs_df)) == [
        *((doc_id, "clash", 0, [], "") for doc_id in (1, 2, 3)),
        duplicate_row,
        duplicate_row,
        (
            None,
            "clash",
            1_200_000,
            [{"start": 0, "length": 1_200_000, "period": 3}],
            "a b c",
        ),
    ]
    assert collect_sorted(collapse_runs(make_df(spark, []))) == []
    with pytest.raises(ValueError, match="at least twice"):
        collapse_runs(docs_df, repeats=1)
