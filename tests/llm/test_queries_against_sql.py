"""Corpus queries expressible in SQL return the same rows as their reference SQL in DuckDB."""

import duckdb
import pytest

from featuretide.llm.queries import exact_duplicate_groups, repeated_passage_removal
from tests.support.results import multiset, rows_of, get_reference_sql


@pytest.mark.parametrize("query", [exact_duplicate_groups, repeated_passage_removal])
def test_query_matches_reference_sql(spark, corpus, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        expected = connection.sql(get_reference_sql(query))
        result_df = query(spark, corpus)
        assert result_df.columns == expected.columns
        assert rows_of(result_df) == multiset(*expected.fetchall())
