"""Check corpus queries that have a SQL equivalent against running that SQL in DuckDB."""

import duckdb
import pytest

from boxmine.llm import queries, queries_sql
from tests.llm.corpus import sorted_tuples


@pytest.mark.parametrize("name", ["vector_codes", "vector_clusters", "jaccard_groups"])
def test_query_matches_sql_equivalent(spark, large_data, name):
    actual = getattr(queries, name)(spark, large_data.folder)
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{large_data.folder}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(queries_sql, name.upper()))
        assert actual.columns == expected.columns
        assert sorted_tuples(actual.collect()) == sorted_tuples(expected.fetchall())
