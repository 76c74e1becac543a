"""Independent DuckDB reference SQL for the pair queries, using an exhaustive grid search."""

from boxmine.queries.geometry_sql import BOXES

# Translate A's minimum corner, and the maximum corner of each rotation of B, to the origin.
_POSES = f"""{BOXES},
fixed AS (
    SELECT model_id, box_no, x0 - min_x AS x0, y0 - min_y AS y0, z0 - min_z AS z0,
           x1 - min_x AS x1, y1 - min_y AS y1, z1 - min_z AS z1
    FROM boxes JOIN bounds USING (model_id)),
turns AS (SELECT unnest([0, 1, 2, 3]) AS turn),
moving AS (
    SELECT model_id, box_no, turn, z0 - max_z AS z0, z1 - max_z AS z1,
           [b.x0 - max_x, min_y - b.y1, min_x - b.x1, b.y0 - max_y][turn + 1] AS x0,
           [b.x1 - max_x, min_y - b.y0, min_x - b.x0, b.y1 - max_y][turn + 1] AS x1,
           [b.y0 - max_y, b.x0 - max_x, min_y - b.y1, min_x - b.x1][turn + 1] AS y0,
           [b.y1 - max_y, b.x1 - max_x, min_y - b.y0, min_x - b.x0][turn + 1] AS y1
    FROM boxes b JOIN bounds USING (model_id), turns)"""

_SCORE = "coalesce(overlap / nullif(sqrt(CAST(va.volume AS DOUBLE) * vb.volume), 0), 0)"
_VOLUMES = "JOIN volumes va ON va.model_id = id_a JOIN volumes vb ON vb.model_id = id_b"


def _overlap_length_expr(axis: str) -> str:
    end = f"least(a.{axis}1, b.{axis}1 + d{axis})"
    return f"greatest({end} - greatest(a.{axis}0, b.{axis}0 + d{axis}), 0)"


def _axis_overlaps_sql(axis: str, step: int) -> str:
    """Build SQL for the overlap lengths of box pairs along one axis.

    The query returns the distinct length lists over all grid offsets, per model pair and rotation.
    """
    return f"""
    SELECT DISTINCT id_a, id_b, turn,
           list(CAST({_overlap_length_expr(axis)} AS DOUBLE) ORDER BY a.box_no, b.box_no) AS {axis}
    FROM (SELECT *, unnest(generate_series(0, span_{axis}, {step})) AS d{axis} FROM aligned)
    JOIN fixed a ON a.model_id = id_a
    JOIN (SELECT * RENAME (model_id AS id_b) FROM moving) b USING (id_b, turn)
    GROUP BY id_a, id_b, turn, d{axis}"""


_ALIGNED = f"""{_POSES},
aligned AS (
    SELECT id_a, id_b, turn,
           a.min_x - b.min_x - [b.extent_x, 0, 0, b.extent_y][turn + 1] AS offset_x,
           a.min_y - b.min_y - [b.extent_y, b.extent_x, 0, 0][turn + 1] AS offset_y,
           a.min_z - b.max_z AS offset_z,
           a.extent_x + [b.extent_x, b.extent_y][turn % 2 + 1] AS span_x,
           a.extent_y + [b.extent_y, b.extent_x][turn % 2 + 1] AS span_y,
           a.extent_z + b.extent_z AS span_z
    FROM (SELECT DISTINCT id_a, id_b FROM pair_requests)
    JOIN bounds a ON a.model_id = id_a JOIN bounds b ON b.model_id = id_b, turns)"""

ALIGN_PAIRS = f"""WITH {_ALIGNED}
SELECT * EXCLUDE (id_a, id_b) FROM pair_requests JOIN aligned USING (id_a, id_b)"""

PLACEMENT_GRID = f"""WITH {_ALIGNED}
SELECT request_id, turn,
       span_x // 200 + 1 AS n_x, span_y // 200 + 1 AS n_y, span_z // 10 + 1 AS n_z,
       200 * (n_x - 1) AS last_dx, 200 * (n_y - 1) AS last_dy, 10 * (n_z - 1) AS last_dz,
       n_x * n_y * n_z AS n_placements, n_placements * va.n_boxes * vb.n_boxes AS n_box_tests
FROM pair_requests JOIN aligned USING (id_a, id_b) {_VOLUMES}"""

PLACEMENT_SCORES = f"""WITH {_POSES},
sums AS (
    SELECT trial_id, sum({_overlap_length_expr("x")} * {_overlap_length_expr("y")} * {_overlap_length_expr("z")}) AS overlap
    FROM placement_trials t
    JOIN fixed a ON a.model_id = id_a JOIN moving b ON b.model_id = id_b AND b.turn = (t.turn & 3)
    GROUP BY trial_id)
SELECT trial_id, CAST(coalesce(overlap, 0) AS BIGINT) AS overlap_mm3, {_SCORE} AS score
FROM placement_trials {_VOLUMES} LEFT JOIN sums USING (trial_id)
WHERE turn + dx + dy + dz IS NOT NULL"""

PAIR_SIMILARITY = f"""WITH {_ALIGNED},
along_x AS ({_axis_overlaps_sql("x", 200)}),
along_y AS ({_axis_overlaps_sql("y", 200)}),
along_z AS ({_axis_overlaps_sql("z", 10)}),
footprints AS (
    SELECT DISTINCT id_a, id_b, turn, list_transform(x, lambda length, i: length * y[i]) AS areas
    FROM along_x JOIN along_y USING (id_a, id_b, turn)),
best AS (
    SELECT id_a, id_b, max(list_dot_product(areas, z)) AS overlap
    FROM footprints JOIN along_z USING (id_a, id_b, turn) GROUP BY id_a, id_b)
SELECT request_id, id_a, id_b, va.volume AS volume_a_mm3, vb.volume AS volume_b_mm3,
       CAST(coalesce(overlap, 0) AS BIGINT) AS overlap_mm3, {_SCORE} AS similarity
FROM pair_requests LEFT JOIN best USING (id_a, id_b) {_VOLUMES}"""
