"""End-to-end pipeline tests, using synthetic documents with one targeted case per stage."""

import random
import re

import pytest

import corpus_pipeline
from sitebook.llm import bpe, credentials, packing, quality
from sitebook.llm.tables import read_table, materialize
from sitebook.session import temporary_settings
from sitebook.sources.files import Folder
from sitebook.sources.scratch import new_scratch_path
from tests.comparison import collect_sorted
from tests.llm.corpus import make_df, random_text, with_conflicting_columns
from tests.llm.test_packing import count_valid_sequences
from tests.plans import CODEGEN_ONLY_CONF

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    make_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    make_df(spark, [], DOCS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    rng = random.Random(0)
    clean_text, other_text, short_text, long_text = (
        random_text(rng, n_words) for n_words in (200, 100, 30, 20_000)
    )
    texts = {
        1: clean_text,
        2: "too short",
        3: None,
        4: clean_text + " again",
        5: f"{other_text}|{clean_text[100:600]}",
        6: clean_text[:400],
        7: f"{short_text} password=madeup1234",
        8: long_text,
        None: short_text,
    }
    rows = [(n, text, None, None, text and len(text)) for n, text in texts.items()]
    docs_df, ids_by_stage = make_df(spark, [*rows, rows[0]], DOCS_SCHEMA), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(
            spark,
            with_conflicting_columns(docs_df, "before", "secrets", "removed", "row"),
            data_dir,
        )
        assert result_df.dtypes == docs_df.dtypes
        docs_df = materialize(result_df)
        ids_by_stage.append([row[0] for row in collect_sorted(docs_df)])
    assert ids_by_stage == [
        [1, 1, 4, 5, 6, 7, 8, None],
        [1, 5, 6, 7, 8, None],
        *[[1, 5, 7, 8, None]] * 2,
    ]
    expected_texts = [
        clean_text,
        f"{other_text}|",
        f"{short_text} password=[SECRET]",
        long_text,
        short_text,
    ]
    assert [(row[1], row[4]) for row in collect_sorted(docs_df)] == [
        (text, len(text)) for text in expected_texts
    ]

    packed_df = corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(docs_df, "ids", "length"), data_dir
    )
    assert (
        count_valid_sequences(packed_df, 1024)
        == packing.assemble_sequences(packed_df).count()
    )
    chunks = collect_sorted(packed_df.select("doc_id", "piece", "ids"))
    encoded = collect_sorted(bpe.encode_texts(docs_df).select("doc_id", "ids"))
    assert b"".join(row[2] for row in chunks) == b"".join(
        row[1] + b"\2\0\0\0" for row in encoded
    )


def test_passage_removal_does_not_leak_secrets_or_redact_examples(spark, tmp_path):
    # All credentials here are fake.
    rng = random.Random(1)
    preamble = f"é {random_text(rng, 12)} password="
    manual = random_text(rng, 12)
    key_prefix = "0123abcd" * 3
    texts = [
        f"{preamble}firstOwn1;",
        f"|{preamble}secondOwn2;",
        f"{manual} {key_prefix}aaaa1111",
    ]
    texts += [f"|{manual} {key_prefix}bbbb2222"]
    texts += [
        f"{n}{manual[::-1]} token=fromamanual {manual.upper()}" for n in range(10)
    ]
    docs_df = make_df(
        spark,
        [(n, text, "en", f"owner {n}", 0) for n, text in enumerate(texts)],
        DOCS_SCHEMA,
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[2:4]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
    assert [text for _, text, *_ in collect_sorted(docs_df)] == [
        f"{preamble}[SECRET];",
        "| password=[SECRET];",
        f"{manual} [SECRET]",
        "| [SECRET]",
        texts[4],
        *"123456789",
    ]


def test_pipeline_on_labeled_sample_corpus(spark, sample_dir):
    stage_dfs = [read_table(spark, sample_dir, "documents")]
    with temporary_settings(spark, CODEGEN_ONLY_CONF):
        for _, stage in corpus_pipeline.STAGES:
            stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
        verdicts_df = quality.evaluate_quality(
            stage_dfs[0], read_table(spark, sample_dir, "labels")
        )
    raw, filtered, deduped, trimmed, redacted = (
        dict(collect_sorted(df["doc_id", "text"])) for df in stage_dfs[:-1]
    )
    assert [(doc_id,) for doc_id in filtered] == collect_sorted(
        verdicts_df.where("kept").select("doc_id")
    )
    assert deduped.items() < filtered.items() < raw.items()
    assert len(set(deduped.values())) == len(deduped)
    assert 0.8 < len("".join(trimmed.values())) / len("".join(deduped.values())) < 1
    secrets = re.findall(credentials.BASE_DETECTORS[0].pattern, " ".join(raw.values()))
    assert redacted.keys() == trimmed.keys() and any(
        secret in "".join(trimmed.values()) for secret in secrets
    )
    assert not any(
        len(secret) >= 8 and secret in "".join(redacted.values()) for secret in secrets
    )
    token_counts = collect_sorted(stage_dfs[-1].groupBy("doc_id").sum("length"))
    assert [doc_id for doc_id, _ in token_counts] == list(redacted)
    assert (
        count_valid_sequences(stage_dfs[-1], 1024)
        < 1.03 * sum(n for _, n in token_counts) / 1024
    )


def test_later_stages_pass_through_null_and_empty_texts(spark, data_dir):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (None, None, None, None, None),
    ]
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert (
            collect_sorted(stage(spark, make_df(spark, rows, DOCS_SCHEMA), data_dir))
            == rows
        )
    packed_df = corpus_pipeline.pack_sequences(
        spark, make_df(spark, rows, DOCS_SCHEMA), data_dir
    )
    assert collect_sorted(packed_df.select("offset", "length")) == [
        (0, 1),
        (1, 1),
        (2, 1),
    ]


def test_empty_corpus_produces_no_sequences(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).count() == 0


def test_run_leaves_only_stage_outputs_in_scratch(spark, data_root):
    scratch_root = Folder(spark, new_scratch_path(spark, "any")) / ".."
    names_before = set(scratch_root.names())
    packed_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    new_prefixes = [
        name.partition("-")[0] for name in set(scratch_root.names()) - names_before
    ]
    assert [prefix for prefix in new_prefixes if prefix != "library"] == ["outcome"] * 5
    assert count_valid_sequences(packed_df, 1024) > 100
