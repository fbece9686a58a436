"""Tests for secret scanning against a Python regex baseline. All credentials here are fake."""

import random
import re
from hashlib import sha256

from sitebook.llm import credentials, queries
from sitebook.llm.credentials import OwnershipConfig
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpus import make_df, sample_rows, with_conflicting_columns
from tests.plans import assert_scalable_plan, get_shuffled_columns

DOCS_SCHEMA = "doc_id long, text string, source string"
KEYWORD_PATTERN = (
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
BASELINE_PATTERNS = {
    "assign": (KEYWORD_PATTERN + "([A-Za-z0-9+/_.=-]+)", 8),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}
FAKE_SECRET = "Zq8_madeUp4ThisTest-x7Kp2Lm9"


def baseline_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in BASELINE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_matches_regex_baseline(spark, sample_dir):
    expected = []
    for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text"):
        serialized = ",".join(":".join(map(str, span)) for span in baseline_spans(text))
        counts = [serialized.count(kind) for kind in BASELINE_PATTERNS]
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    findings_df = queries.secret_findings(spark, sample_dir)
    assert [row[:6] for row in collect_sorted(findings_df)] == sort_rows(expected)
    assert_scalable_plan(findings_df)


def test_secret_findings_does_not_shuffle_text(spark, sample_dir, as_if_large):
    shuffled_columns = get_shuffled_columns(queries.secret_findings(spark, sample_dir))
    assert "doc_id" in shuffled_columns and "text" not in shuffled_columns


def test_edge_case_rows_match_regex_baseline(spark):
    rng = random.Random(0)
    fragments = [
        "TOKEN",
        "Api_Key",
        "passwd=",
        "secret: '",
        "ſecret=",
        "=",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    fragments += ["AKIA", "MADEUP12", "0123456789abcdef", "short"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    texts += [None, "", "é token=madeup12 " * 5000, "a" * 200_000]
    rows = [(n, text, None) for n, text in enumerate(texts)]
    rows += [rows[1], (2, texts[3], "s"), (None, texts[4], "s"), (None, texts[5], "s")]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA),
        "secrets",
        "text_key",
        "kind",
        "value",
        "owner",
    )
    actual = [
        (
            row.doc_id,
            [secret[:3] for secret in row.secrets if secret.kind in BASELINE_PATTERNS],
            row.kind,
        )
        for row in credentials.scan_secrets(docs_df).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], baseline_spans(row[1]), "clash") for row in rows
    )


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    def make_token_rows(value: str, *repositories: str) -> list[tuple]:
        return [(f"token={value}", repository) for repository in repositories]

    rows = [
        *make_token_rows("fromamanual", "a/1", "a/2", "b/1", "b/2", "c/1"),
        *make_token_rows("oneownersown", "a/1", "a/2", "a/3", "a/4", "a/5", "a/5"),
        *make_token_rows("leakedonce", "a/1", "b/1"),
        *make_token_rows("your_key_here", "a/1"),
    ]
    ownership = OwnershipConfig(
        repository="source", owner="substring_index(source, '/', 1)"
    )
    docs_df = make_df(spark, [(n, *row) for n, row in enumerate(rows)], DOCS_SCHEMA)
    classified_df = credentials.scan_secrets(docs_df, ownership).selectExpr(
        "text", "inline(secrets)"
    )
    result_df = classified_df.select(
        "text", "n_repositories", "n_owners", "verdict", "placeholder"
    )
    assert collect_sorted(result_df.distinct()) == [
        ("token=fromamanual", 5, 3, "example", False),
        ("token=leakedonce", 2, 2, "shared", False),
        ("token=oneownersown", 5, 1, "live", False),
        ("token=your_key_here", 1, 1, "live", True),
    ]


def test_redacts_all_secrets_except_widely_copied_values(spark):
    hex_secret = "0123456789abcdef" * 2
    example_text = f"password=changeme1 {FAKE_SECRET[::-1]}"
    rows = [
        (1, f'\ufeff😀 token = "{hex_secret}"\ufeff and {FAKE_SECRET}', "a"),
        (2, "password=Xk29example77Qz token=9f00000000c2Zq81", "a"),
        (3, f"a second owner has {FAKE_SECRET}", "b"),
        (4, None, "a"),
        (5, f"secret={FAKE_SECRET}", "a"),
        *(
            (doc_id, example_text, owner)
            for doc_id, owner in enumerate("abcde", start=6)
        ),
    ]
    redacted_df = credentials.redact_secrets(
        credentials.scan_secrets(make_df(spark, rows, DOCS_SCHEMA))
    )
    assert collect_sorted(redacted_df.select("doc_id", "text", "secrets.kind")) == [
        (
            1,
            '\ufeff😀 token = "[SECRET]"\ufeff and [SECRET]',
            ["assign", "hex", "opaque"],
        ),
        (2, "password=[SECRET] token=[SECRET]", ["assign", "assign"]),
        (3, "a second owner has [SECRET]", ["opaque"]),
        (4, None, []),
        (5, "secret=[SECRET]", ["assign"]),
        *((doc_id, example_text, ["assign"]) for doc_id in range(6, 11)),
    ]


def test_reports_matches_as_byte_offsets(spark):
    docs_df = make_df(
        spark,
        [(1, f"😀é token=short token=madeup12 é {FAKE_SECRET}", "a")],
        DOCS_SCHEMA,
    )
    assert collect_sorted(
        credentials.find_secret_byte_spans(docs_df).drop("text_key")
    ) == [(19, 33), (37, 65)]


def test_empty_input_returns_no_rows(spark):
    assert (
        credentials.redact_secrets(
            credentials.scan_secrets(make_df(spark, [], DOCS_SCHEMA))
        ).count()
        == 0
    )
