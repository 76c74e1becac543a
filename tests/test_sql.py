"""Compare each query that has a plain SQL equivalent with the result of that SQL in DuckDB."""

import duckdb
import pytest

from boxmine.queries import (
    assemblies_sql,
    collection_sql,
    geometry_sql,
    pairs_sql,
    weights_sql,
)
from boxmine.queries.catalog import catalog
from boxmine.sources.datasets import SCHEMAS
from tests.support.compare import assert_same_rows, collect_rows

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (assemblies_sql, collection_sql, geometry_sql, pairs_sql, weights_sql)
    for name in catalog()
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def database(medium_data):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(
                f"{medium_data.folder}/{table}.parquet"
            ).create_view(table)
        yield connection


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_its_sql(spark, medium_data, database, name):
    actual = catalog()[name](spark, medium_data.folder)
    expected = database.sql(STATEMENTS[name])
    assert actual.columns == expected.columns
    assert_same_rows(collect_rows(actual), expected.fetchall())
