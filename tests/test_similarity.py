"""Similarity scores and weights: hand-computed cases, match rule options and join pruning bounds."""

import random
from fractions import Fraction
from functools import partial
from itertools import product
from math import isqrt

import pytest
from pyspark.sql import functions as F

from boxmine import MatchRule
from boxmine.functions.scores import exceeds_threshold
from boxmine.functions.sweep import SweepMode
from boxmine.operators import comparisons, matching, pairs
from boxmine.operators.weights import ShapeGraph, model_weights
from boxmine.sources.datasets import read_table
from tests.support import plain_geometry as geo
from tests.support.builders import frame, root
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain_data import ReferenceCollection

CUBE = (0, 0, 0, 1000, 1000, 1000)
MODELS = {
    "cube": root(1, CUBE),
    "near": root(1, (5000, 5000, 0, 6000, 6000, 900)),
    "borderline": root(2, (0, 0, 0, 1000, 1000, 640)),
    "copy": root(-1, (-3000, -3000, -1000, -2000, -2000, 0)),
    "x-beam": root(3, (0, 0, 0, 2000, 200, 400)),
    "y-beam": root(3, (0, 0, 0, 200, 2000, 380)),
    "stub": root(5, (0, 0, 0, 300, 200, 100)),
}
EDGE_CASE_MODELS = {
    "doubled": root(4, CUBE, CUBE),
    "gapped": root(5, (0, 0, 0, 100, 200, 100), (300, 0, 0, 600, 200, 100)),
}

# Scores with all four rotations, with 0 and 180 degrees only, and without rotation.
EXPECTED_SCORES = {
    ("cube", "near"): (0.948683, 0.948683, 0.948683),
    ("cube", "borderline"): (0.8, 0.8, 0.8),
    ("cube", "copy"): (1, 1, 1),
    ("cube", "doubled"): (1.414214, 1.414214, 1.414214),
    ("near", "borderline"): (0.843274, 0.843274, 0.843274),
    ("x-beam", "y-beam"): (0.974679, 0.097468, 0.097468),
    ("gapped", "stub"): (0.866025, 0.866025, 0.866025),
    ("stub", "gapped"): (0.866025, 0.866025, 0.57735),
}


@pytest.fixture(scope="module")
def requests_and_models(spark):
    requests = frame(
        spark, "pair_requests", [(n, *pair) for n, pair in enumerate(EXPECTED_SCORES)]
    )
    return requests, frame(spark, "models", (MODELS | EDGE_CASE_MODELS).items())


@pytest.fixture(scope="module")
def heaps():
    """Small shapes of widely varying size with heavily overlapping boxes, to stress the bounds."""
    rng = random.Random(3)

    def make_shape():
        size = rng.choice([300, 500, 900, 2000])
        boxes = [
            (
                *(rng.randrange(size // 2) for _ in "xyz"),
                *(rng.randrange(size // 3, size) for _ in "xyz"),
            )
            for _ in range(rng.randint(1, 3))
        ]
        return boxes + boxes[:1] * rng.choice([0, 0, 0, 1, 6])

    shapes = [make_shape() for _ in range(50)]
    shapes += [geo.turn(boxes, rng.randrange(1, 4)) for boxes in shapes[:15]]
    return ReferenceCollection(
        {f"{n:02d}": root(1, *boxes) for n, boxes in enumerate(shapes)}
    )


@pytest.mark.parametrize(
    ("column", "turns"), list(enumerate([(0, 1, 2, 3), (0, 2), (0,)]))
)
def test_scores_match_hand_computed_values(requests_and_models, column, turns):
    scored = pairs.pair_similarity(*requests_and_models, MatchRule(turns=turns))
    actual = {
        (a, b): score
        for a, b, score in collect_rows(scored.select("id_a", "id_b", "similarity"))
    }
    assert actual == pytest.approx(
        {pair: row[column] for pair, row in EXPECTED_SCORES.items()}, abs=1e-6
    )


@pytest.mark.parametrize(
    ("rule", "weights"),
    [
        (MatchRule(), (2, 3, 1, 2, 1, 1)),
        (MatchRule(exclude="equal_volume"), (1, 3, 1, 1, 1, 1)),
        (MatchRule(turns=(0, 2)), (2, 3, 1, 2)),
        (MatchRule(threshold=0.7999), (3, 3, 3, 3, 1, 1)),
    ],
)
def test_weights_match_hand_computed_values(spark, rule, weights):
    graph = ShapeGraph(frame(spark, "models", MODELS.items()).repartition(5), rule)
    actual = collect_rows(model_weights(graph).select("model_id", "weight"))
    assert dict(actual) == dict(zip(MODELS, weights))


def test_search_matches_exhaustive_grid_scoring(requests_and_models):
    requests, models = requests_and_models
    rule = MatchRule(steps=(200, 300, 70))
    aligned = pairs.align_pairs(requests, models, rule)
    grid = pairs.placement_grid(aligned, rule.steps)
    exhaustive = (
        pairs.placement_scores(grid, models).groupBy("request_id").max("overlap_mm3")
    )
    actual = pairs.pair_similarity(requests, models, rule).select(
        "request_id", "overlap_mm3"
    )
    assert dict(collect_rows(actual)) == dict(collect_rows(exhaustive))
    sizes = pairs.grid_sizes(aligned, rule.steps)
    assert collect_rows(sizes.groupBy().sum("n_placements")) == [(grid.count(),)]


@pytest.mark.parametrize(
    ("threshold", "turns"),
    [
        *((t, geo.ALL_TURNS) for t in (0, 0.3, 0.8, 0.99, 1.5)),
        (0.6, (0, 2)),
        (0.6, (1,)),
    ],
)
@pytest.mark.parametrize("per_band", [1000, 2], ids=["by volume", "by volume and area"])
def test_similarity_join_finds_all_pairs_at_any_threshold(
    spark, monkeypatch, heaps, threshold, turns, per_band
):
    monkeypatch.setattr(matching, "SHAPES_PER_AREA_BAND", per_band)
    graph = ShapeGraph(
        frame(spark, "models", heaps.roots.items()), MatchRule(threshold, turns)
    )
    actual = collect_rows(graph.links.select("shape_id_a", "shape_id_b", "overlap_mm3"))
    links = heaps.links(threshold, turns)
    assert links
    ids = {shape: model_ids[0] for shape, model_ids in heaps.users.items()}
    assert sorted(actual) == sorted(
        (ids[a], ids[b], overlap) for (a, b), overlap in links.items()
    )


def test_area_join_key_prunes_candidates_without_losing_matches(spark, monkeypatch):
    rng = random.Random(6)

    def make_bracket():
        """Build a randomly proportioned plate and post, which sometimes overlap."""
        x, y = (200 * int(2 ** rng.uniform(0, 6)) for _ in "xy")
        z = int(rng.uniform(1, 8) * 1e9 / (x * y))
        return root(
            1,
            (0, 0, 0, x, y, z),
            (0, 0, z - rng.choice([0, 0, z // 20]), 200, 200, 2 * z),
        )

    models = frame(spark, "models", [(f"m{n}", make_bracket()) for n in range(1500)])
    shapes = matching.Profiles.of(ShapeGraph(models).shapes)

    def get_selectivity_and_matches(per_band):
        monkeypatch.setattr(matching, "SHAPES_PER_AREA_BAND", per_band)
        candidates = matching.generate_candidate_pairs(shapes)
        matches = candidates.hopeful().similar().select("shape_id_a", "shape_id_b")
        return candidates.listed().count() / shapes.count**2, sorted(
            collect_rows(matches)
        )

    (one_key_fraction, expected), (two_key_fraction, actual) = map(
        get_selectivity_and_matches, (10_000, 60)
    )
    assert actual == expected
    assert one_key_fraction > 1 / 3 and two_key_fraction < one_key_fraction / 4


@pytest.mark.parametrize(
    "compare",
    [
        pairs.best_placements,
        partial(pairs.best_placements, goal=SweepMode.GOOD),
        pairs.matching_placements,
        pairs.similar_pairs,
        pairs.pair_similarity_gridless,
    ],
    ids=["best", "good", "all", "both ways", "gridless"],
)
def test_splitting_pairs_across_tasks_preserves_results(
    spark, monkeypatch, awkward_data, compare
):
    inputs = [
        read_table(spark, awkward_data.folder, name)
        for name in ("pair_requests", "models")
    ]
    expected = collect_rows(compare(*inputs))
    monkeypatch.setattr(comparisons, "BOX_PAIRS_PER_TASK", 0.4)
    assert_same_rows(collect_rows(compare(*inputs)), expected)


def test_large_pair_search_is_split_across_tasks(spark):
    """The floor is rotationally symmetric, so the smallest rotation must win the tie-break."""
    corners = product(range(0, 15_000, 1000), repeat=2)
    floor = root(1, *((x, y, 0, x + 400, y + 400, 3000) for x, y in corners))
    inputs = frame(spark, "pair_requests", [(1, "a", "a")]), frame(
        spark, "models", [("a", floor)]
    )
    assert collect_rows(pairs.best_placements(*inputs))[0][3:7] == (
        0,
        14_400,
        14_400,
        3000,
    )
    paired = comparisons.Comparisons.of(*inputs)
    placements = paired.search(
        paired.shape_pairs(), ["id_a"], MatchRule(), SweepMode.ALL, "volume_a * 0.8"
    )
    assert placements.select(F.spark_partition_id()).distinct().count() >= 4


def test_candidate_pairs_are_complete_unique_and_selective(spark, small_data):
    graph = ShapeGraph(frame(spark, "models", small_data.stored.roots.items()))
    candidates = collect_rows(
        matching.candidate_pairs(graph.shapes).select("shape_id_a", "shape_id_b")
    )
    ids_by_shape = small_data.stored.users
    links = small_data.stored.links(0.8, geo.ALL_TURNS)
    assert set(candidates) >= {
        (ids_by_shape[a][0], ids_by_shape[b][0]) for a, b in links
    }
    assert len(candidates) == len(set(candidates)) < len(ids_by_shape) ** 2 / 5


@pytest.mark.parametrize("threshold", [0.8, 0.75, 0.9999])
def test_threshold_comparison_is_exact_up_to_64_bits(spark, threshold):
    volumes = [0, 1, 25, 10**9, 64 * 10**7, 2**53 + 1, 9 * 10**18, 2**63 - 1]
    cases = []
    for a, b in product(volumes, repeat=2):
        limit = isqrt(int(Fraction(str(threshold)) ** 2 * a * b))
        cases += [(limit, a, b, False)] + [(limit + 1, a, b, True)] * (a * b > 0)
    schema = "overlap_mm3 long, volume_a long, volume_b long, ok boolean"
    df = spark.createDataFrame(cases, schema)
    assert (
        collect_rows(df.where(f"{exceeds_threshold(threshold)} IS DISTINCT FROM ok"))
        == []
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"threshold": -0.1},
        {"threshold": 0.80001},
        {"turns": ()},
        {"turns": (0, 4)},
        {"turns": (1, 1)},
        {"steps": (200, 0, 10)},
        {"exclude": "nothing"},
    ],
)
def test_invalid_match_rules_are_rejected(settings):
    with pytest.raises(ValueError):
        MatchRule(**settings)
