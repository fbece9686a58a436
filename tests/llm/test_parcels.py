"""Tests for single-level and multi-level shuffles of batched records."""

from collections import Counter

import pytest

from sitebook.llm import parcels
from sitebook.llm.arrays import mix64
from tests.comparison import collect_sorted


@pytest.mark.parametrize("fan_out_bits", [2, 11])
def test_finds_and_counts_shared_keys_under_skew(spark, monkeypatch, fan_out_bits):
    monkeypatch.setattr(parcels, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(parcels, "FAN_OUT_BITS", fan_out_bits)
    input_df = spark.range(3000, numPartitions=12).selectExpr(
        "id",
        "id DIV 2 AS doc_id",
        "IF(id % 3 = 0, 0, pmod(xxhash64(id), 2500)) AS word",
    )

    def emit_records(batch):
        tags, doc_ids, words = (column.to_numpy() for column in batch.columns)
        return parcels.make_records(
            parcels.TAGGED_RECORD_DTYPE, key=mix64(words), doc_id=doc_ids, tag=tags
        )

    input_rows = collect_sorted(input_df)
    doc_frequency = Counter(word for _, word in {row[1:] for row in input_rows})
    shared_words = {tag: word for tag, _, word in input_rows if doc_frequency[word] > 1}
    actual = collect_sorted(
        parcels.shared_records(input_df, emit_records, 3000).select(
            "tag", "occurrences"
        )
    )
    assert [tag for tag, _ in actual] == list(shared_words)
    word_counts = sorted((shared_words[tag], count) for tag, count in actual if count)
    assert word_counts == sorted(Counter(shared_words.values()).items())
