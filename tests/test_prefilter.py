"""Tests that prefiltering before a join never drops a row with a matching join key."""

import pytest

from boxmine.operators.joins import Dimension
from boxmine.session import BROADCAST_BYTES


@pytest.mark.parametrize(
    ("broadcast_bytes", "is_small", "most_strays"),
    [(10**6, True, 0), (50_000, False, 100), (5000, False, 2000), (0, False, 19_001)],
)
def test_prefilter_keeps_matches_and_bounds_false_positives_by_broadcast_limit(
    spark, broadcast_bytes, is_small, most_strays
):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, broadcast_bytes)
    key_exprs = "id", "string(id % 7) AS tag"
    dimension = Dimension(
        session.range(0, 20_000, 20).selectExpr(*key_exprs), ["id", "tag"]
    )
    fact_df = (
        session.range(20_000)
        .selectExpr("int(id) AS id")
        .selectExpr(*key_exprs, "-id AS value")
    )
    filtered_df = dimension.prefilter(
        fact_df.union(session.sql("SELECT NULL, NULL, 0"))
    )
    ids = [row.id for row in filtered_df.collect()]
    assert dimension.is_small == is_small and filtered_df.dtypes == fact_df.dtypes
    assert set(ids) >= set(range(0, 20_000, 20))
    assert len(set(ids)) == len(ids) <= 1000 + most_strays
