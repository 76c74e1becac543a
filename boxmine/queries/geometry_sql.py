"""Independent DuckDB reference SQL for the geometry queries, over the same input tables."""

_DOCUMENTS = (
    "documents AS (SELECT DISTINCT ON (_id) _id AS model_id, RootNode FROM models)"
)

_COMPONENTS = """
components AS (
    SELECT model_id, RootNode.KeyValue AS key_value, unnest(RootNode.ChildNode) AS part,
           CAST(generate_subscripts(RootNode.ChildNode, 1) - 1 AS INTEGER) AS box_no
    FROM documents)"""

# CTEs shared with the other reference SQL modules.
BOXES_OF_DOCUMENTS = f"""{_COMPONENTS},
corners AS (
    SELECT model_id, key_value, box_no, part.Name.name AS name,
           [TRY_CAST(trunc(c) AS BIGINT)
            FOR c IN [part.LowPt.x, part.LowPt.y, part.LowPt.z,
                      part.HighPt.x, part.HighPt.y, part.HighPt.z]
            IF abs(c) < 2147483648] AS c
    FROM components),
boxes AS (
    SELECT model_id, key_value, box_no, name,
           least(c[1], c[4]) AS x0, least(c[2], c[5]) AS y0, least(c[3], c[6]) AS z0,
           greatest(c[1], c[4]) AS x1, greatest(c[2], c[5]) AS y1, greatest(c[3], c[6]) AS z1,
           (x1 - x0) * (y1 - y0) * (z1 - z0) AS volume
    FROM corners WHERE len(c) = 6),
volumes AS (
    SELECT model_id, count(box_no) AS n_boxes, CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume
    FROM documents LEFT JOIN boxes USING (model_id) GROUP BY model_id),
bounds AS (
    SELECT model_id, min(x0) AS min_x, min(y0) AS min_y, min(z0) AS min_z,
           max(x1) AS max_x, max(y1) AS max_y, max(z1) AS max_z,
           max_x - min_x AS extent_x, max_y - min_y AS extent_y, max_z - min_z AS extent_z
    FROM boxes GROUP BY model_id)"""

BOXES = f"{_DOCUMENTS}, {BOXES_OF_DOCUMENTS}"

# Box coordinates relative to the model's minimum corner; a shape is the sorted list of boxes.
SHAPES = """
places AS (
    SELECT model_id, box_no, name, volume,
           [x0 - min_x, y0 - min_y, z0 - min_z, x1 - min_x, y1 - min_y, z1 - min_z] AS place
    FROM boxes JOIN bounds USING (model_id)),
shaped AS (SELECT model_id, list(place ORDER BY place) AS shape FROM places GROUP BY model_id),
members AS (SELECT *, min(model_id) OVER (PARTITION BY shape) AS shape_id FROM shaped),
turned AS (
    SELECT model_id AS shape_id, box_no, volume, turn,
           [place,
            [extent_y - place[5], place[1], place[3], extent_y - place[2], place[4], place[6]],
            [extent_x - place[4], extent_y - place[5], place[3],
             extent_x - place[1], extent_y - place[2], place[6]],
            [place[2], extent_x - place[4], place[3], place[5], extent_x - place[1], place[6]]
           ][turn + 1] AS box
    FROM places JOIN bounds USING (model_id), range(4) AS turns(turn)
    WHERE model_id IN (SELECT shape_id FROM members))"""

MODEL_BOXES = f"""WITH {BOXES}
SELECT model_id, box_no, name, x0, y0, z0, x1, y1, z1 FROM boxes"""

BOX_VOLUMES = f"""WITH {BOXES}
SELECT model_id, box_no, volume AS volume_mm3, volume / 1e9 AS volume_m3 FROM boxes"""

MODEL_VOLUME = f"""WITH {BOXES}
SELECT model_id, CAST(n_boxes AS INTEGER) AS n_boxes, volume AS volume_mm3,
       volume / 1e9 AS total_volume
FROM volumes"""

MODEL_BOUNDS = f"WITH {BOXES} SELECT * FROM bounds"

COMPONENT_DISTANCES = f"""WITH {BOXES}
SELECT a.model_id, a.box_no AS box_a, b.box_no AS box_b,
       sqrt(pow(a.x0 - b.x0, 2) + pow(a.y0 - b.y0, 2) + pow(a.z0 - b.z0, 2)) AS distance_mm
FROM boxes a JOIN boxes b ON a.model_id = b.model_id AND a.box_no < b.box_no"""

TRANSLATE_MODELS = f"""WITH {BOXES},
shifts AS (
    SELECT move_id, model_id, coalesce(dx, 0) AS x, coalesce(dy, 0) AS y, coalesce(dz, 0) AS z
    FROM model_moves)
SELECT move_id, box_no, model_id,
       x0 + x AS x0, y0 + y AS y0, z0 + z AS z0, x1 + x AS x1, y1 + y AS y1, z1 + z AS z1
FROM shifts JOIN boxes USING (model_id)"""

ROTATE_MODELS = f"""WITH {BOXES},
turning AS (
    SELECT move_id, boxes.*, coalesce(pivot_x, min_x) AS px, coalesce(pivot_y, min_y) AS py,
           cos(radians(angle_deg % 360)) AS c, sin(radians(angle_deg % 360)) AS s
    FROM model_moves JOIN boxes USING (model_id) JOIN bounds USING (model_id)
    WHERE isfinite(angle_deg)),
turned AS (
    SELECT *, [CAST(trunc(d + sign(d) * 1e-6) AS BIGINT)
               FOR d IN [(x0 - px) * c - (y0 - py) * s, (y0 - py) * c + (x0 - px) * s,
                         (x1 - px) * c - (y1 - py) * s, (y1 - py) * c + (x1 - px) * s]] AS d
    FROM turning)
SELECT move_id, box_no, model_id,
       px + least(d[1], d[3]) AS x0, py + least(d[2], d[4]) AS y0, z0,
       px + greatest(d[1], d[3]) AS x1, py + greatest(d[2], d[4]) AS y1, z1
FROM turned"""

HASH_KEYS = f"""WITH {_DOCUMENTS}, {_COMPONENTS},
spelled AS (
    SELECT model_id, box_no, part.Name.name AS name,
           [(CAST('0x' || digits AS BIGINT) + 128) % 256 - 128
            FOR digits IN regexp_extract_all(hex(encode(part.Name.name)), '..')] AS bytes
    FROM components)
SELECT model_id, box_no AS component_no, name,
       CASE WHEN name IS NOT NULL THEN
           list_reduce(list_prepend(0, bytes), lambda total, byte: (5 * total + byte) % 2353639)
       END AS hash_key
FROM spelled"""

QUANTITY_TAKEOFF = f"""WITH {BOXES}
SELECT ['key_name', 'key', 'name', 'all'][grouping(key_value, name) + 1] AS grain, key_value, name,
       count(*) AS n_boxes, count(DISTINCT model_id) AS n_models,
       CAST(sum(volume) AS BIGINT) AS volume_mm3
FROM boxes GROUP BY CUBE (key_value, name) HAVING count(*) > 0"""

BOX_OVERLAP_JOIN = f"""WITH {BOXES}
SELECT a.model_id AS id_a, a.box_no AS box_a, b.model_id AS id_b, b.box_no AS box_b,
       (least(a.x1, b.x1) - greatest(a.x0, b.x0)) * (least(a.y1, b.y1) - greatest(a.y0, b.y0))
           * (least(a.z1, b.z1) - greatest(a.z0, b.z0)) AS overlap_mm3
FROM boxes a JOIN boxes b
  ON a.x0 < b.x1 AND b.x0 < a.x1 AND a.y0 < b.y1 AND b.y0 < a.y1 AND a.z0 < b.z1 AND b.z0 < a.z1
WHERE a.model_id < b.model_id AND a.volume > 0 AND b.volume > 0"""
