"""Tests that the Bloom filter split preserves all rows and has no false negatives."""

import pytest

from sitebook.operators import sieve
from tests.comparison import collect_sorted


@pytest.mark.parametrize("blocks, most", [(sieve.BLOCKS, 660), (1, 3000)])
def test_no_false_negatives_even_when_saturated(
    spark, generated_code, monkeypatch, blocks, most
):
    monkeypatch.setattr(sieve, "BLOCKS", blocks)
    df = spark.range(3000).selectExpr("id", "nullif(id % 100, 0) AS link")
    id_keys_df = spark.range(1200).selectExpr("int(id DIV 2) AS id")
    link_keys_df = spark.sql("VALUES (7L), (NULL) AS links (link)")
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        df, id_keys_df, link_keys_df
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= {*range(600), *range(7, 3000, 100), *range(0, 3000, 100)}
    assert len(candidate_ids) <= most
    assert collect_sorted(candidates_df.unionByName(unmatched_df)) == collect_sorted(df)


def test_empty_bloom_filter_matches_no_rows(spark):
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        spark.range(5), spark.range(0)
    )
    assert (candidates_df.count(), unmatched_df.count()) == (0, 5)
