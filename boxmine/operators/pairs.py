"""Comparison of explicit model pairs, identified by the columns ``id_a`` and ``id_b``.

A is fixed. A *placement* rotates B by ``turn`` quarter turns, aligns its bounding box's maximum
corner with A's minimum corner, and translates it by ``dx, dy, dz``. Pairs that reference an unknown
model are dropped; the other columns of a pair are passed through.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from boxmine.functions.boxes import (
    AXES,
    extract_boxes,
    component_boxes,
    edge_length,
    place_boxes,
    intersection_volume,
    translate_box,
    total_overlap,
    rotate_box,
)
from boxmine.functions.scores import exceeds_threshold, similarity
from boxmine.functions.sql import once
from boxmine.functions.sweep import SweepMode
from boxmine.operators.checkpoints import materialize
from boxmine.operators.comparisons import (
    BOTH_SOLID,
    SHAPES,
    Comparisons,
    filter_requested_models,
)
from boxmine.operators.geometry import model_hulls
from boxmine.operators.joins import Dimension, TiledJoin, lookup_join
from boxmine.operators.search import min_required_overlap
from boxmine.operators.shapes import model_shapes, with_shape, with_volume
from boxmine.rules import DEFAULT_RULE, MatchRule

PLACEMENT = ("turn", "dx", "dy", "dz")


def attach_both(pairs: DataFrame, model_attributes: DataFrame) -> DataFrame:
    """Join a table keyed by ``model_id`` to both sides of each pair, as ``*_a`` and ``*_b``."""
    return Dimension(
        model_attributes.withColumnRenamed("model_id", "id"), ["id"]
    ).attach_both(pairs)


def align_pairs(
    pairs: DataFrame, models: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the sweep's start offset and length on each axis, per pair and rotation.

    ``offset_*`` translates B, rotated about its own minimum corner, to shift 0; ``span_*`` is the
    shift at which B has moved past A. ``n_box_pairs`` counts the box comparisons per placement.
    """
    min_corner = [f"hull_b.{axis}0" for axis in AXES]
    hull_at_origin = translate_box("hull_b", *(f"-{coord}" for coord in min_corner))
    return (
        attach_both(pairs, model_hulls(filter_requested_models(pairs, models)))
        .selectExpr(
            "*",
            f"{hull_at_origin} AS own",
            f"explode({_array_expr(rule.turns)}) AS turn",
        )
        .selectExpr("*", f"{rotate_box('own', 'turn')} AS spun")
        .selectExpr(
            *pairs.columns,
            "turn",
            *(f"hull_a.{a}0 - hull_b.{a}0 - spun.{a}1 AS offset_{a}" for a in AXES),
            *(
                f"{edge_length('hull_a', a)} + {edge_length('spun', a)} AS span_{a}"
                for a in AXES
            ),
            "bigint(n_boxes_a) * n_boxes_b AS n_box_pairs",
        )
    )


def placement_grid(
    aligned: DataFrame, steps: tuple[int, ...] = DEFAULT_RULE.steps
) -> DataFrame:
    """Explode each aligned pair and rotation into one row per placement, with ``dx, dy, dz``."""
    for axis, step in zip(AXES, steps):
        aligned = aligned.selectExpr(
            "*", f"explode(sequence(0L, span_{axis}, {step}L)) AS d{axis}"
        )
    return aligned


def grid_sizes(
    aligned: DataFrame, steps: tuple[int, ...] = DEFAULT_RULE.steps
) -> DataFrame:
    """Add the shift counts, last shifts and totals of ``placement_grid`` without generating it."""
    axis_steps = list(zip(AXES, steps))
    return aligned.selectExpr(
        "*",
        *(f"span_{axis} DIV {step} + 1 AS n_{axis}" for axis, step in axis_steps),
        *(
            f"span_{axis} - span_{axis} % {step} AS last_d{axis}"
            for axis, step in axis_steps
        ),
    ).selectExpr(
        "*",
        "n_x * n_y * n_z AS n_placements",
        "n_x * n_y * n_z * n_box_pairs AS n_box_tests",
    )


def placement_scores(placements: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``overlap_mm3`` and ``score`` to pairs with an explicit placement, on or off the grid."""
    overlap = total_overlap("boxes_a", place_boxes("boxes_b", *PLACEMENT))
    shapes = model_shapes(filter_requested_models(placements, models)).select(
        "model_id", "boxes"
    )
    return (
        attach_both(placements.dropna(subset=PLACEMENT), with_volume(shapes))
        .selectExpr("*", once(overlap, "overlap_mm3"))
        .selectExpr(*placements.columns, "overlap_mm3", f"{similarity()} AS score")
    )


def pair_similarity(
    pairs: DataFrame, models: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Add both volumes, the maximum overlap over all grid placements, and ``similarity``."""
    return (
        Comparisons.of(pairs, models)
        .with_best_placement(rule)
        .selectExpr(
            *pairs.columns,
            "volume_a AS volume_a_mm3",
            "volume_b AS volume_b_mm3",
            "overlap_mm3",
            f"{similarity()} AS similarity",
        )
    )


def best_placements(
    pairs: DataFrame,
    models: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    goal: SweepMode = SweepMode.BEST,
) -> DataFrame:
    """Add the best placement, its overlap and its ``score`` to pairs of models with nonzero volume.

    ``SweepMode.GOOD`` uses hill climbing: the score is exact for the placement it finds, but that
    placement may not be the global optimum.
    """
    return (
        Comparisons.of(pairs, models, BOTH_SOLID)
        .with_best_placement(rule, goal)
        .selectExpr(
            *pairs.columns, *PLACEMENT, "overlap_mm3", f"{similarity()} AS score"
        )
    )


def matching_placements(
    pairs: DataFrame, models: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """For each pair, return one row per grid placement whose score passes the threshold."""
    comparisons = Comparisons.of(pairs, models, BOTH_SOLID)
    passthrough_cols = [*SHAPES, "volume_a", "volume_b"]
    matches = materialize(
        comparisons.search(
            comparisons.shape_pairs(),
            passthrough_cols,
            rule,
            SweepMode.ALL,
            min_required_overlap(rule.threshold),
        )
        .where(exceeds_threshold(rule.threshold))
        .selectExpr(*SHAPES, *PLACEMENT, "overlap_mm3", f"{similarity()} AS score")
    )
    requests = comparisons.rows.select(*SHAPES, *pairs.columns)
    return TiledJoin(requests, matches, SHAPES).rows().drop(*SHAPES)


def similar_pairs(
    pairs: DataFrame, models: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return the distinct matching pairs, excluding self-pairs, with forward and reverse scores.

    The grid origin depends on B's extent, so the score is not always symmetric.
    """
    distinct_pairs = pairs.where("id_a != id_b").groupBy("id_a", "id_b").count()
    comparisons = Comparisons.of(distinct_pairs, models)
    passthrough_cols = [*SHAPES, "volume_a", "volume_b"]
    reversed_pairs = (
        comparisons.search(
            comparisons.shape_pairs(),
            [*passthrough_cols, "boxes_a", "boxes_b"],
            rule,
            target=min_required_overlap(rule.threshold),
        )
        .where(exceeds_threshold(rule.threshold))
        .selectExpr(
            *passthrough_cols,
            "overlap_mm3 AS forward",
            "boxes_b AS boxes_a",
            "boxes_a AS boxes_b",
        )
    )
    scores = comparisons.search(
        reversed_pairs, [*passthrough_cols, "forward"], rule
    ).selectExpr(
        *SHAPES,
        f"{similarity('forward')} AS similarity",
        f"{similarity()} AS reverse_similarity",
        f"{exceeds_threshold(rule.threshold)} AS mutual",
    )
    requests = comparisons.rows.selectExpr(
        "id_a", "id_b", "count AS n_requests", *SHAPES
    )
    return lookup_join(requests, scores, SHAPES).drop(*SHAPES)


def pair_similarity_gridless(
    pairs: DataFrame, models: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Score pairs over all whole-millimetre shifts, and flag matches that the grid ``missed``."""
    comparisons = Comparisons.of(pairs, models)
    passthrough_cols = [*SHAPES, "boxes_a", "boxes_b"]
    grid_results = comparisons.search(comparisons.shape_pairs(), passthrough_cols, rule)
    gridless_results = comparisons.search(
        grid_results.selectExpr(*passthrough_cols, "overlap_mm3 AS on_grid"),
        [*SHAPES, "on_grid"],
        replace(rule, steps=(1, 1, 1)),
        target="on_grid",
    )
    return (
        lookup_join(comparisons.rows, gridless_results.drop(*PLACEMENT), SHAPES, "left")
        .fillna(0, ["on_grid", "overlap_mm3"])
        .selectExpr(
            *pairs.columns,
            "overlap_mm3",
            f"{similarity()} AS similarity",
            f"{similarity('on_grid')} AS grid_similarity",
            f"{exceeds_threshold(rule.threshold)} AND NOT {exceeds_threshold(rule.threshold, 'on_grid')} AS missed",
        )
    )


def pair_component_matches(
    pairs: DataFrame, models: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Match each box of A to the box of B with the largest overlap at the best placement."""
    labels = f"""array_compact(zip_with(
        transform({component_boxes("RootNode")}, (box, i) -> IF(box IS NULL, NULL, i)),
        RootNode.ChildNode.Name.name,
        (i, name) -> IF(i IS NULL, NULL, struct(i AS box_no, name AS name))))"""
    labeled_models = with_shape(
        filter_requested_models(pairs, models),
        "_id AS model_id",
        f"{extract_boxes('RootNode')} AS stored",
        f"{labels} AS labels",
    )
    comparisons = Comparisons(
        pairs, labeled_models.dropDuplicates(["model_id"]), BOTH_SOLID
    )
    offsets = (f"array_min(stored_a.{axis}0) + d{axis}" for axis in AXES)
    return (
        comparisons.with_best_placement(rule)
        .selectExpr("*", once(place_boxes("stored_b", "turn", *offsets), "laid"))
        .selectExpr("*", "inline(arrays_zip(stored_a, labels_a)) AS (own, label)")
        .selectExpr(
            "*",
            once(
                f"transform(laid, box -> {intersection_volume('own', 'box')})", "shares"
            ),
        )
        .selectExpr("*", "array_max(shares) AS shared")
        .selectExpr(
            "*", "labels_b[array_position(shares, nullif(shared, 0)) - 1] AS partner"
        )
        .selectExpr(
            *pairs.columns,
            "label.box_no AS box_a",
            "partner.box_no AS box_b",
            "shared AS overlap_mm3",
            "label.name = partner.name AS same_name",
        )
    )


def _array_expr(values: tuple[int, ...]) -> str:
    return f"array({', '.join(map(str, values))})"
