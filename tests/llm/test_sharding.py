"""Check that shard sizes are exact and the underlying samples follow the expected distribution."""

import math
from collections import Counter

import numpy as np
import pytest

from boxmine.llm import sharding
from boxmine.llm.sharding import shuffle_into_shards
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    sorted_tuples,
    with_conflicting_columns,
)


def expected_shard_positions(n_rows, n_shards):
    return sorted((n % n_shards, n // n_shards) for n in range(n_rows))


def assert_chi_square_fit(observed, expected, degrees_of_freedom):
    """Assert that Pearson's chi-square statistic is within five standard deviations of its mean."""
    statistic = sum((obs - exp) ** 2 / exp for obs, exp in zip(observed, expected))
    assert abs(statistic - degrees_of_freedom) <= 5 * math.sqrt(2 * degrees_of_freedom)


def draws(spark, params, n_samples):
    sample_expr = sharding.hypergeometric(*(f"{n}L" for n in params), "id")
    return [row[0] for row in spark.range(n_samples).selectExpr(sample_expr).collect()]


@pytest.mark.parametrize(
    ("total", "good", "taken"), [(10, 4, 5), (12, 9, 8), (500, 60, 150)]
)
def test_samples_follow_hypergeometric_distribution(spark, total, good, taken):
    observed = Counter(draws(spark, (total, good, taken), 10_000))
    n_combinations = {
        k: math.comb(good, k) * math.comb(total - good, taken - k)
        for k in range(taken + 1)
    }
    assert all(n_combinations[k] for k in observed)
    expected = {
        k: 10_000 * n / math.comb(total, taken) for k, n in n_combinations.items()
    }
    testable_bins = [k for k in expected if expected[k] >= 5]
    assert_chi_square_fit(
        map(observed.get, testable_bins),
        map(expected.get, testable_bins),
        len(testable_bins) - 1,
    )


def test_samples_from_population_of_tens_of_billions(spark):
    samples = np.array(draws(spark, (4 * 10**10, 10**7, 2 * 10**10), 100))
    z_scores = (samples - 5e6) / math.sqrt(10**7 / 4)
    assert abs(z_scores.mean()) < 0.5 and 0.7 < z_scores.std() < 1.3


@pytest.mark.parametrize(("n_rows", "n_shards"), [(0, 3), (1, 1), (5, 40), (1003, 7)])
def test_assigns_each_shard_position_exactly_once(spark, n_rows, n_shards):
    actual = shuffle_into_shards(spark.range(n_rows), n_shards).collect()
    assert sorted(row.id for row in actual) == list(range(n_rows))
    assert sorted((row.shard, row.slot) for row in actual) == expected_shard_positions(
        n_rows, n_shards
    )


def test_shard_positions_are_statistically_independent_of_input_block(spark, capsys):
    df = spark.range(70_000)
    sharded_df = shuffle_into_shards(df, 5)
    positions = sharded_df.selectExpr(
        "pmod(xxhash64(false, id), 64)", "shard", "slot"
    ).toArrow()
    block, shard, slot = (column.to_numpy() for column in positions.columns)
    assert sorted(zip(shard, slot)) == expected_shard_positions(70_000, 5)
    observed = np.zeros((64, 100))
    np.add.at(observed, (block, shard * 20 + slot // 700), 1)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / 70_000
    assert_chi_square_fit(observed.ravel(), expected.ravel(), 63 * 99)
    sharded_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_shuffle_depends_only_on_seed(spark, cramped):
    def collect_shuffled(df, seed):
        return sorted_tuples(shuffle_into_shards(df, 4, seed).collect())

    baseline = collect_shuffled(spark.range(300), 1)
    assert baseline == collect_shuffled(cramped.range(300).repartition(7), 1)
    assert len(set(baseline) & set(collect_shuffled(spark.range(300), 2))) < 10


def test_distributes_edge_case_and_duplicate_rows_across_shards(spark):
    rows = (
        edge_case_rows()
        + [(1, "same", "en", "src1")] * 200
        + [(2, "also", "en", "src1")] * 200
    )
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS shard"
    )
    sharded_df = shuffle_into_shards(docs, 4)
    assert sharded_df.columns == [*docs.columns, "slot"]
    actual = sharded_df.collect()
    assert sorted_tuples(row[:4] for row in actual) == sorted_tuples(rows)
    assert sorted((row.shard, row.slot) for row in actual) == expected_shard_positions(
        len(rows), 4
    )
    assert (
        min(sum(row.doc_id == 1 and row.shard == n for row in actual) for n in range(4))
        > 30
    )


def test_duplicate_rows_do_not_skew_block_sizes(spark):
    blocks = sharding.InputBlocks(
        spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS id")
    )
    sizes = dict(blocks.rows.groupBy("block").count().collect())
    assert sizes == dict(blocks.sizes.groupBy("block").sum("count").collect())
    assert max(sizes.values()) < 2 * 30_000 / blocks.count


def test_shards_are_written_in_order(spark, tmp_path):
    sharding.write_shards(
        shuffle_into_shards(spark.range(50), 3), str(tmp_path / "shards")
    )
    first_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=0"))
    assert [row.slot for row in first_shard_df.collect()] == list(range(17))
