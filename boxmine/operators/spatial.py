"""Clash detection and nearest-neighbour search between models in absolute coordinates.

Both are equi-joins on grid cells. Copies at the same position are deduplicated first unless the
result has to list them, and skewed cells are tiled.
"""

from pyspark.sql import DataFrame

from boxmine.functions.boxes import (
    AXES,
    fingerprint,
    is_solid,
    overlaps,
    intersection_volume,
    translate_box,
    filter_solid_boxes,
    total_overlap,
)
from boxmine.functions.sql import exprs, once, suffix_columns
from boxmine.operators.box_join import CELL, MOST_COMPARISONS, BoxJoin
from boxmine.operators.checkpoints import materialize
from boxmine.operators.geometry import AS_BOX, model_geometry
from boxmine.operators.joins import TiledJoin, lookup_join
from boxmine.operators.ranking import top_per_group

_SHIFT = [f"d{axis}" for axis in AXES]
_TRIAL = ["site", *_SHIFT]


def box_overlap_join(
    boxes: DataFrame, other_boxes: DataFrame | None = None
) -> DataFrame:
    """Return ``id_a, box_a, id_b, box_b, overlap_mm3`` for box pairs with positive overlap.

    Without ``other_boxes``, self-join to list each clash between different models once.
    """

    def select_solids(df: DataFrame) -> DataFrame:
        return df.selectExpr("model_id AS id", "box_no", AS_BOX).where(is_solid("box"))

    if other_boxes is None:
        pairs = BoxJoin(select_solids(boxes)).rows().where("id_a < id_b")
    else:
        pairs = BoxJoin(select_solids(boxes), select_solids(other_boxes)).rows()
    return pairs.where(overlaps("box_a", "box_b")).selectExpr(
        "id_a",
        "box_no_a AS box_a",
        "id_b",
        "box_no_b AS box_b",
        f"{intersection_volume('box_a', 'box_b')} AS overlap_mm3",
    )


def move_clash_check(moves: DataFrame, models: DataFrame) -> DataFrame:
    """Return the number of clashing models and the overlap volume before and after each move.

    Models with the same solid boxes at the same position form a site, tested once per translation.
    """
    model_sites = materialize(
        model_geometry(models)
        .selectExpr("model_id", f"sort_array({filter_solid_boxes('boxes')}) AS boxes")
        .selectExpr("*", f"{fingerprint('boxes')} AS site")
    )
    sites = model_sites.groupBy("site").agg(
        *exprs("count(*) AS n_models", "first(boxes) AS boxes")
    )
    trials = (
        lookup_join(
            moves.select("move_id", "model_id", *_SHIFT), model_sites, ["model_id"]
        )
        .selectExpr("*", "explode(array(false, true)) AS moved")
        .selectExpr(
            f"* EXCEPT ({', '.join(_SHIFT)})",
            *(f"IF(moved, coalesce({offset}, 0), 0) AS {offset}" for offset in _SHIFT),
        )
    )
    return (
        lookup_join(
            trials.drop("boxes"), _count_site_clashes(trials, sites), _TRIAL, "left"
        )
        .groupBy("move_id", "model_id")
        .agg(
            *exprs(
                "max(IF(moved, 0, n_others)) AS models_before",
                "max(IF(moved, 0, shared)) AS overlap_before_mm3",
                "max(IF(moved, n_others, 0)) AS models_after",
                "max(IF(moved, shared, 0)) AS overlap_after_mm3",
            )
        )
    )


def nearest_foreign_component(boxes: DataFrame, radius_mm: int = 5000) -> DataFrame:
    """Find each box's nearest box in another model within a radius, by minimum-corner distance.

    Ties are broken by lowest model ID and box number, so each point has at most two candidates:
    its first box and, for queries from that box's model, the first box of another model. Only the
    first box at a point needs a search. The others either belong to the same model and share its
    result, or have it as their nearest neighbour.
    """
    corners = materialize(
        boxes.selectExpr("model_id", "box_no", *(f"{axis}0 AS {axis}" for axis in AXES))
    )
    model_corners = corners.groupBy(*AXES, "model_id").agg(
        *exprs("min(box_no) AS box_no")
    )
    candidates = materialize(
        top_per_group(model_corners, AXES, ["model_id"], 2, "place")
    )
    queries = candidates.where("place = 1")
    nearest = _find_nearest_within_radius(
        queries.select(*AXES, "model_id"), candidates.drop("place"), radius_mm
    )
    nearest_by_point = queries.join(nearest, list(AXES), "left").selectExpr(
        *AXES, "nearest", "struct(0L AS squared, model_id, box_no) AS leader"
    )
    return (
        lookup_join(corners, nearest_by_point, AXES)
        .selectExpr(
            "model_id",
            "box_no",
            "IF(model_id = leader.model_id, nearest, leader) AS near",
        )
        .selectExpr(
            "model_id",
            "box_no",
            "near.model_id AS near_model_id",
            "near.box_no AS near_box_no",
            "sqrt(near.squared) AS distance_mm",
        )
    )


def _count_site_clashes(trials: DataFrame, sites: DataFrame) -> DataFrame:
    """Count the other models and the volume that one model overlaps, per site and translation.

    Identical boxes are deduplicated across sites before the join, and their overlaps are aggregated
    in the join stage. Trials that overlap the same boxes clash with the same models, so only one
    representative is expanded to count those models. A dense cluster of near-duplicates is
    therefore enumerated once rather than once per move.
    """
    site_boxes = materialize(
        sites.selectExpr("site", "n_models", "explode(boxes) AS box")
    )
    trials = materialize(
        trials.dropDuplicates(_TRIAL).selectExpr(
            *_TRIAL,
            "boxes",
            f"transform(boxes, box -> {translate_box('box', *_SHIFT)}) AS moved",
        )
    )
    moved_boxes = trials.selectExpr(*_TRIAL, "explode(moved) AS box")
    obstacles = site_boxes.groupBy("box").agg(*exprs("sum(n_models) AS n_models"))
    clash_hash = (
        f"struct({', '.join(f'bit_xor(xxhash64({seed}, box_b))' for seed in range(2))})"
    )
    box_overlaps = (
        _join_overlapping_boxes(moved_boxes.select("box").distinct(), obstacles)
        .groupBy(*exprs("box_a AS box"))
        .agg(
            *exprs(
                f"sum(n_models_b * {intersection_volume('box_a', 'box_b')})", clash_hash
            )
        )
        .toDF("box", "shared", "hit_set")
    )
    clash_hashes = "sort_array(collect_set(hit_set))"
    trial_overlaps = materialize(
        lookup_join(moved_boxes, box_overlaps, ["box"])
        .groupBy(*_TRIAL)
        .agg(
            *exprs("sum(shared) AS shared", f"{fingerprint(clash_hashes)} AS hit_sets")
        )
        .join(trials, _TRIAL)
    )
    representatives = trial_overlaps.dropDuplicates(["hit_sets"])
    clash_counts = (
        _join_overlapping_boxes(
            representatives.selectExpr("hit_sets", "explode(moved) AS box"), site_boxes
        )
        .selectExpr("hit_sets_a AS hit_sets", "site_b", "n_models_b")
        .distinct()
        .groupBy("hit_sets")
        .agg(*exprs("sum(n_models_b) AS n_hit"))
    )
    # Subtract each model's overlap with its own original position, which the totals still include.
    return (
        lookup_join(trial_overlaps, clash_counts, ["hit_sets"])
        .selectExpr("*", once(total_overlap("moved", "boxes"), "own"))
        .selectExpr(
            *_TRIAL, "n_hit - int(own > 0) AS n_others", "shared - own AS shared"
        )
    )


def _join_overlapping_boxes(left: DataFrame, right: DataFrame) -> DataFrame:
    return BoxJoin(left, right).rows().where(overlaps("box_a", "box_b"))


def _find_nearest_within_radius(
    queries: DataFrame, points: DataFrame, radius: int
) -> DataFrame:
    """Find each query's nearest point in another model, omitting queries with none in range."""

    def cell_index(position: str) -> str:
        return f"floor(({position}) / {4 * radius + 1})"

    def join_nearby_cells(centres: DataFrame) -> TiledJoin:
        for axis in AXES:
            cell_range = f"sequence({cell_index(f'{axis} - {radius}')}, {cell_index(f'{axis} + {radius}')})"
            centres = centres.selectExpr("*", f"explode({cell_range}) AS _cell_{axis}")
        cell_exprs = (f"{cell_index(axis)} AS _cell_{axis}" for axis in AXES)
        return TiledJoin(
            centres,
            points.selectExpr(*suffix_columns(points.columns, "_b"), *cell_exprs),
            CELL,
        )

    cell_join = join_nearby_cells(queries)
    close_matches = None
    if radius >= 4 and cell_join.fan_out > MOST_COMPARISONS:
        close_matches = materialize(
            _find_nearest_within_radius(queries, points, radius // 4)
        )
        cell_join = join_nearby_cells(queries.join(close_matches, list(AXES), "anti"))
    squared_distance = " + ".join(
        f"({axis} - {axis}_b) * ({axis} - {axis}_b)" for axis in AXES
    )
    candidate = f"struct({squared_distance} AS squared, model_id_b AS model_id, box_no_b AS box_no)"
    matches = (
        cell_join.rows()
        .where(f"{squared_distance} <= {radius**2} AND model_id != model_id_b")
        .groupBy(*AXES)
        .agg(*exprs(f"min({candidate}) AS nearest"))
    )
    return matches if close_matches is None else matches.union(close_matches)
