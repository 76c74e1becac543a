"""Compare the pruned search with exhaustive grid search on generated shapes, without Spark."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxmine.functions import sweep
from boxmine.functions.sweep import SweepMode, sweep_batch
from tests.support import plain_geometry as geo

hypothesis_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


def shapes(max_coord):
    box = st.tuples(*[st.integers(-max_coord, max_coord)] * 6).map(
        geo.normalize_corners
    )
    return st.lists(box, max_size=4).map(tuple)


batches = st.lists(st.tuples(shapes(12), shapes(12)), min_size=1, max_size=6)
grids = st.tuples(*[st.integers(2, 7)] * 3)
turn_sets = st.sets(st.integers(0, 3), min_size=1).map(sorted).map(tuple)


def search(pairs, goal, turns=geo.ALL_TURNS, steps=geo.GRID_STEPS, target=0):
    fixed, moving = (
        pa.array([np.array(s, ">i8").tobytes() for s in side]) for side in zip(*pairs)
    )
    chunks = sweep_batch(fixed, moving, np.full(len(pairs), target), turns, steps, goal)
    return sorted(tuple(row) for chunk in chunks for row in chunk.T.tolist())


def expected_best_placements(pairs, turns, steps, target=1):
    best = (geo.best_placement(a, b, turns, steps, target) for a, b in pairs)
    return [
        (pair_index, *placement)
        for pair_index, placement in enumerate(best)
        if placement[4]
    ]


@hypothesis_settings
@given(batches, turn_sets, grids, st.integers(1, 400))
def test_best_placement_matches_exhaustive_search(pairs, turns, steps, target):
    expected = expected_best_placements(pairs, turns, steps, target)
    assert search(pairs, SweepMode.BEST, turns, steps, target) == expected


@hypothesis_settings
@given(batches, grids, st.integers(1, 400))
def test_all_placements_match_exhaustive_search(pairs, steps, target):
    assert search(pairs, SweepMode.ALL, steps=steps, target=target) == [
        (pair_index, turn, *placement)
        for (pair_index, (a, b)), turn in product(enumerate(pairs), geo.ALL_TURNS)
        if a and b
        for placement in geo.sweep(a, b, turn, steps, target).tolist()
    ]


@hypothesis_settings
@given(batches, grids)
def test_hill_climbing_reports_the_true_overlap_of_a_grid_placement(pairs, steps):
    for pair_index, turn, *shifts, overlap in search(
        pairs, SweepMode.GOOD, steps=steps
    ):
        a, b = pairs[pair_index]
        assert overlap == geo.overlap(a, geo.place(a, b, turn, *shifts))
        assert all(
            shift >= 0 and shift % step == 0 for shift, step in zip(shifts, steps)
        )


@hypothesis_settings
@given(shapes(2), shapes(2))
def test_unit_step_finds_global_maximum_in_either_order(a, b):
    placements = product(geo.ALL_TURNS, *[range(9)] * 3)
    best = max(geo.overlap(a, geo.place(a, b, *placement)) for placement in placements)
    actual = search([(a, b), (b, a)], SweepMode.BEST, steps=(1, 1, 1))
    assert [row[5] for row in actual] == ([best, best] if best else [])


@pytest.mark.parametrize("limit", ["WORKING_SET", "MANY_BOX_PAIRS"])
@hypothesis_settings
@given(batches, grids)
def test_large_model_code_paths_match_exhaustive_search(limit, pairs, steps):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sweep, limit, 1)
        assert search(pairs, SweepMode.BEST, steps=steps) == expected_best_placements(
            pairs, geo.ALL_TURNS, steps
        )


def test_overlaps_beyond_double_precision_stay_exact():
    side = 2_000_003
    block = ((0, 0, 0, side, side, side),)
    assert float(side**3) != side**3
    assert search([(block, block)], SweepMode.BEST, steps=(1, 1, 1)) == [
        (0, 0, *[side] * 3, side**3)
    ]


@hypothesis_settings
@given(batches, turn_sets, grids, st.integers(1, 400))
def test_early_exit_finds_same_pairs_as_exhaustive_search(pairs, turns, steps, target):
    expected = expected_best_placements(pairs, turns, steps, target)
    actual = search(pairs, SweepMode.ENOUGH, turns, steps, target)
    assert [row[0] for row in actual] == [row[0] for row in expected]
    for (pair_index, turn, *shifts, overlap), best in zip(actual, expected):
        a, b = pairs[pair_index]
        assert turn in turns and overlap == geo.overlap(
            a, geo.place(a, b, turn, *shifts)
        )
        assert all(
            shift >= 0 and shift % step == 0 for shift, step in zip(shifts, steps)
        )
        assert overlap > target + 1 or overlap == best[5]


@pytest.mark.parametrize("goal", [SweepMode.BEST, SweepMode.ENOUGH])
@pytest.mark.parametrize("scale", [1, 1001, 70_001, 200_003])
@hypothesis_settings
@given(shapes(12), shapes(12), grids)
def test_prefilter_keeps_pair_whose_overlap_equals_target(goal, scale, a, b, steps):
    def scale_coords(values):
        return tuple(
            value * factor for value, factor in zip(values, 2 * (scale, scale, 1009))
        )

    pair = [tuple(map(scale_coords, side)) for side in (a, b)]
    for _, turn, *shifts, overlap in expected_best_placements(
        [(a, b)], geo.ALL_TURNS, steps
    ):
        max_overlap = overlap * scale * scale * 1009
        actual = search([pair], goal, steps=scale_coords(steps), target=max_overlap)
        assert actual == [(0, turn, *scale_coords(shifts), max_overlap)]
        assert not search(
            [pair], goal, steps=scale_coords(steps), target=max_overlap + 1
        )


def test_grid_is_not_built_for_clear_mismatch_or_clear_match(monkeypatch):
    def make_posts(spacing):
        return (0, 0, 0, 400, 400, 3000), (spacing, 0, 0, spacing + 400, 400, 3000)

    monkeypatch.setattr(
        sweep, "_distinct", lambda shifts: pytest.fail("a grid was laid out")
    )
    target = 16 * 400 * 400 * 300
    assert not search(
        [(make_posts(2000), make_posts(5000))], SweepMode.BEST, (0, 2), target=target
    )
    assert search(
        [(make_posts(2000), make_posts(2000))], SweepMode.ENOUGH, target=target
    )
