"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return only the `documents` columns. Empty input produces empty output. Handling of nulls,
long texts, ties and duplicate rows is documented on each stage's underlying operator.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sitebook.llm import credentials, jaccard, packing, quality, queries, repeats
from sitebook.llm.tables import read_table, materialize_with_cleanup

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with quality rules calibrated on `labels`, dropping null and empty texts."""
    return quality.drop_rejected(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "labels")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8).

    Duplicate rows are kept once. Rows with no words or no id never match and are retained.
    """
    return jaccard.drop_near_duplicates(docs.select(*COLUMNS), words=5, similarity=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ bytes found in an earlier document, dropping documents this empties.

    Candidate secrets are never split, so the next stage can still detect them. Rows with nothing
    to remove, including null and empty texts, pass through unchanged.
    """
    docs = docs.select(*COLUMNS)
    deduped_df = repeats.remove_repeats(
        docs, width=50, indivisible=credentials.find_secret_byte_spans(docs)
    )
    is_fully_removed = (
        "exists(removed, run -> run.end - run.start = octet_length(text))"
    )
    retained_df = deduped_df.where(f"NOT {is_fully_removed}").withColumnRenamed(
        "text", "before"
    )
    return _edited(
        retained_df.selectExpr("*", "IF(size(removed) > 0, kept_text, before) AS text")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except example values common in `documents`. No rows are dropped."""
    raw_docs = read_table(spark, sf_dir, "documents")
    scanned_df = credentials.scan_secrets(docs.select(*COLUMNS), corpus=raw_docs)
    return _edited(
        credentials.redact_secrets(scanned_df.selectExpr("*", "text AS before"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and its position in a sequence.

    A null text yields only the end token. Use `packing.assemble_sequences` to concatenate the
    chunks of each sequence.
    """
    return packing.pack(queries.document_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _edited(docs: DataFrame) -> DataFrame:
    """Select the `documents` columns, recomputing `n_chars` where `text` differs from `before`."""
    n_chars = "IF(text <=> before, n_chars, BIGINT(length(text))) AS n_chars"
    return docs.selectExpr(*COLUMNS[:-1], n_chars)
