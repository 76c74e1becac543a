"""Skewed inputs produce complete results, with the work distributed across tasks."""

import random
from itertools import accumulate, product
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from boxmine.files import Folder
from boxmine.operators import box_join, graphs, keys, kits, pairs, spatial, structures
from boxmine.operators.checkpoints import (
    materialize,
    get_checkpoint_dir,
    stage,
    staging_scope,
)
from boxmine.operators.geometry import model_boxes
from boxmine.operators.joins import Dimension, TiledJoin, grid_join
from boxmine.operators.ranking import add_prefix_sum
from boxmine.operators.weights import ShapeGraph, model_weights
from boxmine.sources.datasets import read_table
from tests.support.builders import frame, root, write_dataset
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import geometry, mining
from tests.support.plain_data import ReferenceDataset, connected_components, group_by


def make_skewed_df(spark, n_rows, id_col):
    """Build a DataFrame with sequential IDs where a third of the rows have key 0."""
    return spark.range(n_rows).selectExpr(
        f"id AS {id_col}", "IF(id % 3 = 0, 0, id DIV 3) AS key"
    )


def largest_partition_fraction(df):
    sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "join",
    [
        lambda left, right: TiledJoin(left, right, ["key"]).rows(),
        lambda left, right: grid_join(left, right, ["key"], (3000, 2400), ("a", "b")),
    ],
    ids=["tiled", "grid"],
)
def test_skewed_join_is_complete_and_spread_across_partitions(spark, join):
    left = make_skewed_df(spark, 3000, "a")
    right = make_skewed_df(spark, 2400, "b")
    joined = join(left, right)
    checksum = ("count(*)", "bit_xor(xxhash64(a, b))")
    expected = left.join(right, "key")
    assert collect_rows(joined.selectExpr(*checksum)) == collect_rows(
        expected.selectExpr(*checksum)
    )
    assert largest_partition_fraction(joined) < 0.35


@pytest.mark.parametrize(
    "hot_key", ["0", "-1", "NULL"], ids=["known", "unknown", "null"]
)
def test_large_dimension_is_not_broadcast_and_hot_key_is_split(cramped, hot_key):
    fact_df = make_skewed_df(cramped, 30000, "a").selectExpr(
        "a", f"IF(key = 0, {hot_key}, key) AS key"
    )
    dim_df = cramped.range(5000).selectExpr("id AS key", "-id AS value")
    dimension = Dimension(dim_df, ["key"])
    joined = dimension.attach(fact_df, "left")
    assert not dimension.is_small
    assert_same_rows(
        collect_rows(joined), collect_rows(fact_df.join(dim_df, "key", "left"))
    )
    assert largest_partition_fraction(joined) < 0.2


def test_requests_are_scanned_at_most_twice_without_broadcast(cramped, awkward_data):
    """One scan finds the referenced models, and the other joins the requests to them."""
    requests, models = (
        read_table(cramped, awkward_data.folder, name)
        for name in ("pair_requests", "models")
    )
    rows_read = cramped.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert collect_rows(
        pairs.pair_similarity(requests.mapInArrow(count_reads, requests.schema), models)
    )
    assert rows_read.value == 2 * requests.count()


def test_prefix_sum_of_skewed_group_is_exact_and_spread_across_partitions(cramped):
    df = make_skewed_df(cramped, 3000, "a")
    totals = add_prefix_sum(df, ["key"], ["a DESC"], "a", "total")
    groups = group_by(
        sorted(collect_rows(df), reverse=True), lambda row: row[1]
    ).values()
    expected = [
        (*row, prefix_sum)
        for group in groups
        for row, prefix_sum in zip(group, accumulate((a for a, _ in group), initial=0))
    ]
    assert_same_rows(collect_rows(totals), expected)
    assert largest_partition_fraction(totals.where("key = 0")) < 0.6


def test_connected_components_of_chain_star_and_random_edges(cramped):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(400)] + [(999, n) for n in range(500, 800)]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(250)]
    actual = graphs.connected_components(
        cramped.createDataFrame(edges, "a long, b long")
    )
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        collect_rows(actual), [(node, nodes[0]) for nodes in expected for node in nodes]
    )


def test_suppressed_node_does_not_suppress_others(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(9)]
    edges += [tuple(sorted(rng.sample(range(20, 80), 2))) for _ in range(120)]
    suppressed = set()
    for earlier, later in sorted(edges):
        if earlier not in suppressed:
            suppressed.add(later)
    actual = graphs.find_suppressed_nodes(
        spark.createDataFrame(edges, "earlier long, later long")
    )
    assert sorted(collect_rows(actual)) == [(node,) for node in sorted(suppressed)]


def test_coincident_duplicates_avoid_pairwise_comparison(spark):
    """Enumerating the pairs would produce billions of rows and hang this test."""
    n_copies = 60_000
    template = frame(spark, "models", [("", root(1, (0, 0, 0, 1000, 1000, 1000)))])
    models = template.selectExpr(f"explode(sequence(1, {n_copies})) AS n", "RootNode")
    models = models.selectExpr("string(n) AS _id", "RootNode")
    shift = ("500L AS dx", "0L AS dy", "0L AS dz")
    moves = models.selectExpr("bigint(_id) AS move_id", "_id AS model_id", *shift)
    n_others = n_copies - 1
    for result, column, value in [
        (model_weights(ShapeGraph(models)), "weight", n_others),
        (structures.connected_structures(models), "n_models", n_copies),
        (spatial.nearest_foreign_component(model_boxes(models)), "distance_mm", 0),
        (
            spatial.move_clash_check(moves, models),
            "overlap_after_mm3",
            n_others * 10**9 // 2,
        ),
    ]:
        assert collect_rows(result.groupBy(column).count()) == [(value, n_copies)]


def test_nearest_components_in_dense_region_are_found_with_smaller_radius(
    spark, tmp_path
):
    rng = random.Random(4)

    def make_point_box(spread):
        corner = [rng.randrange(-spread, spread) for _ in "xyz"]
        return *corner, *corner

    dense = [
        (f"m{n}", root(1, make_point_box(150), make_point_box(150)))
        for n in range(1500)
    ]
    sparse = [(f"o{n}", root(1, make_point_box(9000))) for n in range(40)]
    data = ReferenceDataset(write_dataset(tmp_path, models=dense + sparse))
    actual = spatial.nearest_foreign_component(
        model_boxes(read_table(spark, data.folder, "models"))
    )
    assert_same_rows(collect_rows(actual), geometry.nearest_foreign_component(data))


def test_dense_clusters_are_connected_without_enumerating_contacts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(structures, "HEAPED", 0)
    rng = random.Random(8)

    def make_block(centre, spread):
        corner = [centre + rng.randrange(-spread, spread) for _ in "xyz"]
        return root(1, (*corner, *(low + 700 for low in corner)))

    blocks = [
        make_block(centre, 600) for centre in (0, 1900, 9000) for _ in range(1000)
    ]
    blocks += [make_block(2000, 5000) for _ in range(400)]
    data = ReferenceDataset(
        write_dataset(tmp_path, models=[(f"m{n}", b) for n, b in enumerate(blocks)])
    )
    actual = structures.connected_structures(read_table(spark, data.folder, "models"))
    assert_same_rows(collect_rows(actual), geometry.connected_structures(data))


def test_move_clash_check_scales_to_overlapping_near_duplicates(spark):
    """Each model pairs one of 150 slabs with one of 150 posts: a billion contacts if enumerated."""
    n = 150
    slabs = [(0, 0, 0, 2000 + i, 2000, 100) for i in range(n)]
    posts = [(0, 0, 100, 100, 100, 1000 + i) for i in range(n)]
    model_rows = [
        (str(i), root(1, *parts)) for i, parts in enumerate(product(slabs, posts))
    ]
    models = frame(spark, "models", model_rows)
    shift = ("0L AS dx", "1000L AS dy", "0L AS dz")
    moves = models.selectExpr("bigint(_id) AS move_id", "_id AS model_id", *shift)
    extra_overlaps = [sum(min(i, j) for j in range(n)) * n - i for i in range(n)]
    expected = []
    for move_id, (slab_extra, post_extra) in enumerate(
        product(extra_overlaps, repeat=2)
    ):
        n_others = n * n - 1
        slab_mm3 = (2000 * n_others + slab_extra) * 200_000
        post_mm3 = (900 * n_others + post_extra) * 10_000
        expected.append(
            (
                move_id,
                str(move_id),
                n_others,
                slab_mm3 + post_mm3,
                n_others,
                slab_mm3 // 2,
            )
        )
    assert sorted(collect_rows(spatial.move_clash_check(moves, models))) == expected


def test_large_kits_are_mined_without_enumerating_subsets(spark, tmp_path):
    rng = random.Random(3)
    parts = [(0, 0, 0, 100, 200, 100 + size) for size in range(60)]
    baskets = [parts[10:]] * 5 + [parts[12:]] * 2
    baskets += [rng.sample(parts[:12], rng.randint(1, 8)) for _ in range(120)]
    common_part = (0, 0, 0, 200, 100, 105.5)
    models = [
        (f"m{n}", root(1, common_part, *basket)) for n, basket in enumerate(baskets)
    ]
    data = ReferenceDataset(write_dataset(tmp_path, models=models))
    actual = collect_rows(
        kits.frequent_component_kits(read_table(spark, data.folder, "models"))
    )
    assert max(len(sizes) for sizes, *_ in actual) == 51
    assert_same_rows(actual, geometry.frequent_component_kits(data))


def test_overlap_join_handles_mixed_box_sizes_on_finest_grid(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(box_join, "MOST_COMPARISONS", 0)
    rng = random.Random(9)

    def make_box(spread, max_side):
        corner = [rng.randrange(-spread, spread) for _ in "xyz"]
        return root(1, (*corner, *(low + rng.randint(0, max_side) for low in corner)))

    boxes = [make_box(20, 8) for _ in range(500)]
    boxes += [
        make_box(2**bits, 2 ** (bits + 1)) for bits in range(3, 20) for _ in range(12)
    ]
    data = ReferenceDataset(
        write_dataset(tmp_path, models=[(f"m{n}", b) for n, b in enumerate(boxes)])
    )
    actual = spatial.box_overlap_join(
        model_boxes(read_table(spark, data.folder, "models"))
    )
    assert_same_rows(collect_rows(actual), geometry.box_overlap_join(data))


def test_related_keys_increases_search_depth_as_needed(spark, tmp_path, monkeypatch):
    """Key 500 does not rank first for any single shape, but has the highest total for key 0."""
    monkeypatch.setattr(keys, "SMALL_FAN_OUT", 0)
    monkeypatch.setattr(keys, "DEEPENING", 2)
    blocks = [(0, 0, 0, side, side, side) for side in (400, 1000, 2000)]
    keyed_blocks = [(key, block) for key in (0, 500) for block in blocks]
    for n, block in enumerate(blocks, 1):
        keyed_blocks += [(100 * n + key, block) for key in range(14)] * 2
    models = [
        (f"m{n}", root(*keyed_block)) for n, keyed_block in enumerate(keyed_blocks)
    ]
    data = ReferenceDataset(write_dataset(tmp_path, models=models))
    actual = collect_rows(
        keys.related_keys(ShapeGraph(read_table(spark, data.folder, "models")))
    )
    assert (0, 1, 500, 3) in actual
    assert_same_rows(actual, mining.related_keys(data))


def test_checkpoint_dir_is_required_on_a_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session({}))


def test_staging_scope_removes_only_its_own_tables(spark):
    staged_outside = stage(spark.range(3))
    checkpointed = materialize(spark.range(2))
    folder = Folder(spark, get_checkpoint_dir(spark))
    names_before = folder.names()
    with staging_scope(spark):
        assert stage(spark.range(5)).count() == 5
        assert len(folder.names()) == len(names_before) + 1
    assert folder.names() == names_before
    assert (staged_outside.count(), checkpointed.count()) == (3, 2)
