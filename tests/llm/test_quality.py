"""Test quality signals against a pure-Python reference and calibration against the exact binomial CDF."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from sitebook.llm import quality, queries
from sitebook.llm.quality import RiskBound
from sitebook.llm.tables import materialize
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import (
    make_df,
    random_text,
    sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.plans import assert_scalable_plan

DOCS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"
BASELINE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def baseline_signals(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (
        doc_id,
        *counts,
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def binomial_cdf(k: int, n: int, p: Fraction) -> float:
    return float(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_sample_signals_match_reference(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [baseline_signals(*row) for row in rows]
    assert collect_sorted(
        verdicts_df.select(*BASELINE_COLUMNS, "base_failed")
    ) == sort_rows(expected)
    assert verdicts_df.where("base_failed AND kept").isEmpty()
    assert_scalable_plan(verdicts_df)


def test_holdout_error_rates_are_within_bounds(spark, data_root):
    docs_df, labels_df = (
        spark.read.parquet(str(data_root / "sf0.1" / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    verdicts_df = quality.evaluate_quality(
        docs_df, labels_df.where("doc_id % 5 > 0")
    ).where("NOT base_failed")
    holdout_df = verdicts_df.join(labels_df.where("doc_id % 5 = 0"), "doc_id")
    holdout_df = materialize(
        holdout_df.selectExpr("stratum", "quality", "INT(kept) AS k")
    )
    for _, keep_rate in (
        holdout_df.where("quality = 1").groupBy("stratum").avg("k").collect()
    ):
        assert keep_rate >= 1 - RiskBound().false_rejection
    assert holdout_df.where("quality = 0").groupBy().avg("k").first()[0] < 0.25


def test_edge_cases_match_reference(spark):
    eight_words = "a b c d e f g h"
    long_text = random_text(random.Random(0), 50_000)
    texts = [None, "", " \n\n \n \n", "x\r\nx\nx\n😀\xa0<é>", "a " * 8, "a " * 9]
    texts += [f"{eight_words}\t1 {eight_words}"]
    texts += [
        f"{long_text} {long_text[:700]}",
        random_text(random.Random(1), 20),
        random_text(random.Random(1), 19),
    ]
    rows = [(n, text, "en") for n, text in enumerate(texts)]
    rows += [rows[8], (None, texts[8], None)]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "words", "kept", "stratum", "row", "text_key"
    )
    labels_df = make_df(
        spark, [(8, 1), (8, 0), (7, None), (None, 1), (99, 0)], LABELS_SCHEMA
    )
    verdicts_df = quality.evaluate_quality(docs_df, labels_df)
    expected = sort_rows(baseline_signals(*row[:2]) for row in rows)
    assert (
        collect_sorted(verdicts_df.selectExpr(*BASELINE_COLUMNS, "NOT kept"))
        == expected
    )
    filtered_df = quality.drop_rejected(docs_df, labels_df)
    assert (filtered_df.columns, [row[0] for row in collect_sorted(filtered_df)]) == (
        docs_df.columns,
        [7, 8, 8, None],
    )


def test_empty_tables(spark):
    assert (
        quality.evaluate_quality(
            make_df(spark, [], DOCS_SCHEMA), make_df(spark, [], LABELS_SCHEMA)
        ).count()
        == 0
    )


def test_binomial_lower_tail_matches_exact_cdf(spark):
    cases = [(0, 1), (0, 99), (1, 45), (2, 150), (20, 1000), (21, 1000), (75, 3000)]
    tail_expr = quality.binomial_lower_tail("k", "n", 0.03)
    for k, n, actual in (
        make_df(spark, cases, "k long, n long").selectExpr("*", tail_expr).collect()
    ):
        assert actual == pytest.approx(binomial_cdf(k, n, Fraction(3, 100)), rel=1e-9)


def test_cutoffs_depend_on_holdout_data_and_stratum_count(spark):
    def compute_cutoffs(**strata: list[float]) -> dict[str, float]:
        rows = [
            (name, severity)
            for name, severities in strata.items()
            for severity in severities
        ]
        holdout_df = make_df(spark, rows, "stratum string, severity double")
        return dict(
            quality.certify_cutoffs(holdout_df, RiskBound())
            .select("stratum", "cutoff")
            .collect()
        )

    # 0.97^99 is just under 0.05, and 0.97^135 is just under 0.05 / 3. Ties are not rejected.
    assert compute_cutoffs(a=[1.0] * 99) == {"a": 1.0}
    noisy_severities = [0.0] * 950 + [1.2] * 40 + [99.0] * 10
    assert compute_cutoffs(a=[0.0] * 134, b=[0.0] * 135, c=noisy_severities) == {
        "b": 1.0,
        "c": 1.21,
    }
