"""Physical plan tests that catch performance regressions too small to notice on test inputs."""

import re

import pytest

from boxmine.operators.feed import filter_accepted_documents
from boxmine.queries import collection, geometry, mining
from boxmine.sources.datasets import read_table

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    ("query", "fields"),
    [
        (collection.model_count, set()),
        (collection.model_sql_view, {"IsSet", "KeyValue"}),
        (geometry.model_volume, {"HighPt", "LowPt"}),
        (geometry.box_volumes, {"HighPt", "LowPt"}),
        (geometry.model_boxes, {"HighPt", "LowPt", "Name"}),
        (geometry.hash_keys, {"Name"}),
        (mining.shape_catalog, {"HighPt", "LowPt", "KeyValue"}),
    ],
)
def test_scans_prune_unused_nested_fields(spark, small_data, explain, query, fields):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", explain(query(spark, small_data.folder))
    )
    assert (
        set(re.findall(r"([A-Z]\w+):", read_schema)) - {"RootNode", "ChildNode"}
        == fields
    )


@pytest.mark.parametrize(
    "query",
    [geometry.model_boxes, geometry.model_net_volume, geometry.component_distances],
)
def test_per_model_queries_shuffle_once(spark, small_data, explain, query):
    assert explain(query(spark, small_data.folder), "simple").count("Exchange") == 1


def test_pair_equi_join_fits_jit_limit_and_feeds_search_without_shuffle(
    spark, small_data, explain
):
    pairs_df = mining.similar_shape_pairs(spark, small_data.folder)
    plan_above_join, _ = explain(pairs_df, "simple").split("SortMergeJoin")
    assert "MapInArrow" in plan_above_join and "Exchange" not in plan_above_join
    pairs_df.collect()
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(pairs_df, "codegen"))
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_top_k_limit_is_applied_before_shuffle(spark, small_data, explain):
    plan = explain(mining.nearest_shapes(spark, small_data.folder), "simple")
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_status_filter_does_not_reparse_messages(spark, small_data, explain):
    plan = explain(
        filter_accepted_documents(read_table(spark, small_data.folder, "model_feed")),
        "simple",
    )
    assert sum("from_json" in line for line in plan.splitlines()) == 1
