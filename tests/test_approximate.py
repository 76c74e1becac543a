"""Tests that approximate queries satisfy their documented error bounds and invariants."""

import random
from collections import Counter

import pytest

from boxmine.operators import estimates, matching
from boxmine.operators.weights import ShapeGraph, similar_shape_pairs
from boxmine.queries import geometry, mining, pairs
from boxmine.sources.datasets import read_table
from tests.support import plain_geometry as geo
from tests.support.builders import frame, root, write_dataset
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import geometry as expected_geometry
from tests.support.expected import mining as expected_mining
from tests.support.plain_data import group_by


@pytest.fixture(params=["awkward_data", "small_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_hill_climbing_finds_near_optimal_placement(spark, data):
    actual = {
        row[0]: row[1:]
        for row in collect_rows(pairs.approx_pair_similarity(spark, data.folder))
    }
    solid_pairs = [
        pair for pair in data.pairs("pair_requests") if all(map(geo.volume, pair[1:]))
    ]
    assert len(actual) == len(solid_pairs)
    outcomes = []
    for request, a, b in solid_pairs:
        *placement, score = actual[request["request_id"]]
        assert score == pytest.approx(
            geo.score(geo.overlap(a, geo.place(a, b, *placement)), a, b)
        )
        best_score = geo.score(geo.best_overlap(a, b), a, b)
        outcomes.append((best_score > 0.8, best_score - score <= 0.05))
    assert sum(is_close for _, is_close in outcomes) >= 0.9 * len(outcomes)
    assert sum(map(all, outcomes)) >= 0.95 * sum(
        is_similar for is_similar, _ in outcomes
    )


def assert_pair_recall(actual, exact_scores):
    reported_pairs = {row[:2] for row in actual}
    assert_same_rows(actual, [(*pair, exact_scores[pair]) for pair in reported_pairs])
    high_score_pairs = {pair for pair, score in exact_scores.items() if score > 0.95}
    assert len(reported_pairs) >= 0.9 * len(exact_scores) and len(
        reported_pairs & high_score_pairs
    ) >= 0.95 * len(high_score_pairs)


def test_approximate_pairs_have_high_recall_and_no_false_positives(spark, data):
    similar_pairs = expected_mining.similar_shape_pairs(data)
    exact_scores = {(a, b): score for a, b, _, score, _ in similar_pairs if a != b}
    assert_pair_recall(
        collect_rows(mining.approx_similar_shape_pairs(spark, data.folder)),
        exact_scores,
    )


@pytest.mark.parametrize(
    ("name", "most_searched"), [("medium_data", 1), ("large_data", 0.8)]
)
def test_large_pilot_sample_prunes_candidates_and_preserves_recall(
    request, spark, name, most_searched
):
    models = read_table(spark, request.getfixturevalue(name).folder, "models")
    exact_pairs = collect_rows(similar_shape_pairs(models).where("shape_a != shape_b"))
    approx_pairs = collect_rows(estimates.approx_similar_shape_pairs(models))
    assert_pair_recall(
        approx_pairs, {(a, b): score for a, b, _, score, _ in exact_pairs}
    )
    n_after_pilot = estimates.pilot_search(models)[1].listed().count()
    n_candidates = matching.candidate_pairs(ShapeGraph(models).shapes).count()
    assert (
        n_after_pilot / n_candidates <= most_searched - 0.9 / estimates.PILOT_THINNING
    )


@pytest.mark.parametrize(
    "heights",
    [[2000, 3000, 4500], [int(1000 * 1.005**n) for n in range(600)]],
    ids=["few", "many"],
)
def test_approximate_pairs_preserve_recall_when_borderline_scores_are_common(
    spark, heights
):
    """For pillars with the same footprint, the score is the square root of their height ratio."""
    pillars = frame(
        spark, "models", [(str(h), root(1, (0, 0, 0, 400, 400, h))) for h in heights]
    )
    exact_pairs = collect_rows(similar_shape_pairs(pillars).where("shape_a != shape_b"))
    assert (
        len(exact_pairs)
        >= 0.99 * sum(0.64 < a / b < 1 for a in heights for b in heights) * 2
    )
    approx_pairs = collect_rows(estimates.approx_similar_shape_pairs(pillars))
    assert_pair_recall(
        approx_pairs, {(a, b): score for a, b, _, score, _ in exact_pairs}
    )


def test_weights_below_sampling_threshold_are_exact(spark, data):
    expected = [
        (i, data.stored.key[i], weight) for i, weight in data.stored.weights().items()
    ]
    assert_same_rows(
        collect_rows(mining.approx_model_weights(spark, data.folder)), expected
    )


def test_sampled_weights_of_many_similar_frames_are_within_error_bounds(
    spark, tmp_path
):
    rng = random.Random(7)

    def make_portal_frame():
        span = rng.randrange(3000, 3800, 200)
        height = rng.randrange(2500, 4000, 10)
        posts = [(x, 0, 0, x + 400, 400, height) for x in (0, span)]
        return root(1, *posts, (0, 0, height, span + 400, 400, height + 500))

    portal_frames = [
        model
        for _ in range(400)
        for model in [make_portal_frame()] * rng.choice([1, 1, 2, 3, 40])
    ]
    data_dir = write_dataset(
        tmp_path, models=[(f"m{n}", model) for n, model in enumerate(portal_frames)]
    )
    exact_weights = dict(collect_rows(mining.model_weights(spark, data_dir)))
    approx_weights = dict(
        collect_rows(mining.approx_model_weights(spark, data_dir).drop("key_value"))
    )
    assert (
        sum(approx_weights[i] != exact_weights[i] for i in exact_weights)
        > len(exact_weights) / 2
    ), "most should be estimates"
    n_within_tolerance = sum(
        approx_weights[i] == pytest.approx(exact_weights[i], rel=0.1, abs=2)
        for i in exact_weights
    )
    assert n_within_tolerance >= 0.95 * len(approx_weights)
    assert sum(approx_weights.values()) == pytest.approx(
        sum(exact_weights.values()), rel=0.1
    )


def test_sampled_weights_are_within_ten_percent(spark):
    """Pillars with the same footprint match if their height ratio exceeds 0.64."""
    heights = list(range(3000, 4200))
    heights += random.Random(5).choices(range(3000, 9000, 150), k=12000)
    pillars = [
        (f"m{n}", root(1, (0, 0, 0, 400, 400, height)))
        for n, height in enumerate(heights)
    ]
    graph = ShapeGraph(frame(spark, "models", pillars))
    approx_weights = dict(
        collect_rows(estimates.approx_model_weights(graph).drop("key_value"))
    )
    counts = Counter(heights)
    exact_weights = {
        height: sum(
            n for h, n in counts.items() if 25 * min(height, h) > 16 * max(height, h)
        )
        - 1
        for height in counts
    }
    relative_errors = [
        abs(approx_weights[f"m{n}"] / exact_weights[height] - 1)
        for n, height in enumerate(heights)
    ]
    assert 0 < max(relative_errors) <= 0.1
    assert (
        min(relative_errors) == 0
    ), "shapes with few partners should go on to the exact search"


def test_distinct_shape_counts_are_within_five_percent(spark, data):
    models = data.stored
    ids_by_key = group_by((i for i in models.ids if models.boxes[i]), models.key.get)
    actual = collect_rows(mining.approx_distinct_shapes(spark, data.folder))
    assert sorted(row[0] for row in actual) == sorted(ids_by_key.keys() - {None})
    for key, n_models, estimate in actual:
        assert 1 <= estimate <= n_models == len(ids_by_key[key])
        n_shapes = len({models.shape[i] for i in ids_by_key[key]})
        assert estimate == pytest.approx(n_shapes, rel=0.05, abs=1)


def test_quantile_rank_error_is_within_one_percent(spark, data):
    solid_boxes = (
        row for row in expected_geometry.model_boxes(data) if geo.volume([row[3:]])
    )
    boxes_by_name = group_by(solid_boxes, lambda row: row[2])
    actual = collect_rows(geometry.approx_volume_quantiles(spark, data.folder))
    assert sorted(row[0] for row in actual) == sorted(boxes_by_name.keys() - {None})
    for name, n_boxes, *quantiles in actual:
        volumes = [geo.volume([row[3:]]) for row in boxes_by_name[name]]
        assert n_boxes == len(volumes) and set(quantiles) <= set(volumes)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            assert (
                sum(volume < estimate for volume in volumes)
                <= (probability + 0.01) * n_boxes
            )
            assert (
                sum(volume <= estimate for volume in volumes)
                >= (probability - 0.01) * n_boxes
            )


def test_centres_mutually_match_their_members_but_not_other_centres(spark, data):
    shape_by_id = data.stored.shape
    links = data.stored.links(0.8, geo.ALL_TURNS)

    def get_mutual_score(a, b):
        return geo.score(min(links.get((a, b), 0), links.get((b, a), 0)), a, b)

    actual = collect_rows(mining.assembly_communities(spark, data.folder))
    community_sizes = Counter(row[1] for row in actual)
    assert sorted(row[0] for row in actual) == data.stored.ids
    for model_id, centre, size, score in actual:
        model_shape = shape_by_id[model_id]
        centre_scores = [
            get_mutual_score(model_shape, shape_by_id[other])
            for other in community_sizes
            if shape_by_id[other] != model_shape
        ]
        assert size == community_sizes[centre]
        if model_shape == shape_by_id[centre]:
            assert score is None and not any(centre_scores)
        else:
            assert (
                0.8
                < score
                == pytest.approx(get_mutual_score(model_shape, shape_by_id[centre]))
                == max(centre_scores)
            )
