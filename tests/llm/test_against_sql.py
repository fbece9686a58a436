"""Tests that queries with a reference SQL implementation return the same result as that SQL."""

import pytest

from sitebook.catalog import expected_sql
from sitebook.llm.queries import archived_pages, nearest_vectors, url_verdicts
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("query", [archived_pages, nearest_vectors, url_verdicts])
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), expected_sql(query), sample_dir)
