"""Queries that run the operators on a directory of tables and return compact summaries.

Texts, ids and spans are reduced to digests so that two runs can be compared cheaply.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sitebook.llm import bpe, credentials, maxscore, packing, warc
from sitebook.llm.chat import format_log
from sitebook.llm.jaccard import JaccardJoin
from sitebook.llm.periodic import collapse_runs
from sitebook.llm.quality import evaluate_quality
from sitebook.llm.ranked_bpe import decode_ranked, encode_ranked
from sitebook.llm.repair import ConversationRepair
from sitebook.llm.repeats import remove_repeats
from sitebook.llm.tables import read_table, materialize
from sitebook.llm.templates import ChatTemplate
from sitebook.llm.urls import apply_url_rules
from sitebook.llm.workers import Chunks, map_partitions
from sitebook.sources.scratch import new_scratch_path

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format a chat log, then parse back and hash each conversation's turns and loss-mask text."""
    formatted = format_log(turns, template)
    serialized_turns = (
        "transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n'))"
    )
    return formatted.selectExpr(
        "conv_id",
        f"{template.read_turns('formatted')} AS turns",
        f"concat_ws('', {template.read_spans('formatted', 'loss_mask')}) AS loss",
        "BIGINT(length(formatted)) AS formatted_chars",
    ).selectExpr(
        "conv_id",
        "BIGINT(size(turns)) AS n_turns",
        f"sha2(concat_ws('', {serialized_turns}), 256) AS turns_sha256",
        "BIGINT(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and return the record metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each page's URL against the crawl policy."""
    values = ", ".join(map(str, URL_RULES))
    rules = spark.sql(f"SELECT * FROM VALUES {values} AS rules(verdict, host, path)")
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    join = JaccardJoin(
        read_table(spark, data_dir, "documents"), words=3, similarity=0.9
    )
    return join.classes().select(
        "doc_id", "n_shingles", "component_id", "representative_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte passages seen in earlier documents and summarize the result per document."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), width=50
    ).selectExpr(
        "doc_id",
        "BIGINT(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed",
        "BIGINT(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality rules calibrated per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(docs, labels).select(
        "doc_id", *count_cols, "base_failed", "kept", "worst_rule", "severity", "cutoff"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, treating sources as owners and documents as repositories."""
    base_kinds = tuple(detector.name for detector in credentials.BASE_DETECTORS)

    def format_spans(condition: str) -> str:
        matches = f"filter(secrets, s -> {condition})"
        return f"concat_ws(',', transform({matches}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    def count_secrets(field: str, value: str) -> str:
        return f"BIGINT(size(filter(secrets, s -> s.{field} = '{value}'))) AS n_{value}"

    return credentials.scan_secrets(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *(count_secrets("kind", kind) for kind in base_kinds),
        f"sha2({format_spans(f's.kind IN {base_kinds}')}, 256) AS base_sha256",
        f"{format_spans('true')} AS spans",
        *(
            count_secrets("verdict", verdict)
            for verdict in ("live", "shared", "example")
        ),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding, by quantized inner product."""
    vectors = maxscore.quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return maxscore.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode every document and decode it again."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, tokenizer_file).selectExpr(
        "*",
        f"length(ids) DIV {bpe.ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
    )
    return bpe.decode_ids(encoded, tokenizer_file).selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(text, 256) AS decoded_sha256"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack their pieces into training sequences."""
    pieces = document_pieces(read_table(spark, data_dir, "documents"), tokenizer_file)
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def document_pieces(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, each with a checksum of its token ids."""
    encoded = bpe.encode_texts(docs.select("doc_id", "text"), tokenizer_file)
    pieces = packing.split_into_pieces(encoded, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pieces.selectExpr("*", "crc32(ids) AS ids_crc32")


def ranked_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode every document using a tiktoken ranks file and decode it again."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # Cast the whole array at once to avoid allocating one string per id for long texts.
    ids_as_string = "replace(replace(replace(STRING(ids), ','), '['), ']')"
    encoded = encode_ranked(docs, ranks_file).selectExpr(
        "*",
        "BIGINT(size(ids)) AS n_tokens",
        f"sha2({ids_as_string}, 256) AS ids_sha256",
    )
    return decode_ranked(encoded, ranks_file).selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and run and collapsed-text hashes."""
    run_lines = "transform(runs, r -> concat(concat_ws(',', r.start, r.length, r.period), '\\n'))"
    longest_run = (
        "get(runs, INT(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    return (
        collapse_runs(docs.select("doc_id", "text"))
        .selectExpr("*", f"{longest_run} AS top")
        .selectExpr(
            "doc_id",
            "BIGINT(size(runs)) AS n_runs",
            "top.*",
            "1000 * top.length DIV top.period AS exponent_milli",
            f"sha2(concat_ws('', {run_lines}), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def repair_digests(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Summarize the faults and repair of each conversation in `conv_ids`, including empty ones."""
    repair = ConversationRepair(turns)
    lines = materialize(repair.repaired()).selectExpr(
        "conv_id", "turn", "concat(role, ':', text) line"
    )
    sorted_lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    digests = map_partitions(
        sorted_lines.selectExpr("conv_id", "BINARY(line)"),
        _hash_lines,
        "conv_id long, repaired_sha256 string",
    )
    report = repair.report()
    return (
        conv_ids.select("conv_id")
        .distinct()
        .join(report, "conv_id", "left")
        .join(digests.hint("merge"), "conv_id", "left")
        .selectExpr(
            "conv_id",
            *(
                f"IF(audit IS NULL, 0, {column}) AS {column}"
                for column in report.columns[1:-1]
            ),
            "coalesce(audit, '') AS audit",
            "coalesce(repaired_sha256, sha2('', 256)) AS repaired_sha256",
        )
    )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Chunks:
    """Hash each conversation's lines incrementally, without buffering the whole conversation."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        (key, _hash_joined_lines(group)) for key, group in groupby(rows, itemgetter(0))
    )
    while chunk := list(islice(digests, 10_000)):
        yield list(zip(*chunk))


def _hash_joined_lines(rows: Iterator[tuple[int, bytes]]) -> str:
    digest = sha256(next(rows)[1])
    for _, line in rows:
        digest.update(b"\n" + line)
    return digest.hexdigest()
