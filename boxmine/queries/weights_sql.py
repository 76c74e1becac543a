"""DuckDB reference SQL for the weight queries, fully recomputing weights for each collection."""

from boxmine.queries.geometry_sql import BOXES, BOXES_OF_DOCUMENTS, SHAPES

_POINT = '{"x": "DOUBLE", "y": "DOUBLE", "z": "DOUBLE"}'
_GEOMETRY = (
    f'{{"ChildNode": [{{"HighPt": {_POINT}, "LowPt": {_POINT}, "Name": {{"name": "VARCHAR"}}}}], '
    '"KeyValue": "INTEGER"}'
)

# Union the stored models with the latest accepted message per id; model_id encodes the source.
_VERSIONS = rf"""
objects AS (
    SELECT DISTINCT message_id, sent_at, body FROM model_feed
    WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.RootNode') = 'OBJECT' END),
leaves AS (
    SELECT message_id, type, atom ->> '$' AS text,
           regexp_replace(fullkey, '^\$\.RootNode\.ChildNode\[\d+\]', 'part') AS place
    FROM objects, json_tree(body) WHERE type != 'NULL'),
misfits AS (
    SELECT message_id FROM leaves WHERE NOT CASE
        WHEN place = '$.RootNode.KeyValue'
            THEN type LIKE '%BIGINT' AND TRY_CAST(text AS INTEGER) IS NOT NULL
        WHEN place = '$.RootNode.ChildNode' THEN type = 'ARRAY'
        WHEN place ~ '^part(\.(HighPt|IsSet|LowPt|Name|Origin|YPRangle))?$' THEN type = 'OBJECT'
        WHEN place = 'part.IsSet.set' THEN type = 'BOOLEAN'
        WHEN place = 'part.Name.name' THEN type = 'VARCHAR'
        WHEN place ~ '^part\.((HighPt|LowPt|Origin)\.[xyz]|YPRangle\.(pitch|roll|yaw))$'
            THEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 OR coalesce(text, '') IN ('NaN', 'Infinity', '-Infinity') END),
accepted AS (
    SELECT *, CASE WHEN json_type(body, '/_id/$oid') = 'VARCHAR' THEN body ->> '/_id/$oid'
                   WHEN json_type(body, '/_id') = 'VARCHAR' THEN body ->> '/_id'
                   WHEN (body ->> '/_id') IS NULL THEN sha256(body) END AS _id
    FROM objects ANTI JOIN misfits USING (message_id)),
versions AS (
    SELECT DISTINCT ON (_id) _id, false AS in_feed, to_json(RootNode) AS root FROM models
    UNION ALL
    SELECT _id, true, arg_max(body, (sent_at, message_id)) -> 'RootNode'
    FROM accepted WHERE _id IS NOT NULL GROUP BY _id),
documents AS (
    SELECT _id, in_feed, in_feed || _id AS model_id, from_json(root, '{_GEOMETRY}') AS RootNode,
           in_feed = max(in_feed) OVER (PARTITION BY _id) AS is_current
    FROM versions)"""


def _axis_overlaps_sql(axis: int, step: int) -> str:
    """Build SQL for the overlap lengths of box pairs along one axis, per shape pair and rotation.

    Only offsets that could produce a match are included. The optimal grid offset is always
    adjacent to an offset at which two faces align.
    """
    low, high = axis + 1, axis + 4
    end = f"least(a[{high}], b[{high}] + shift)"
    length = f"greatest({end} - greatest(a[{low}], b[{low}] + shift), 0)"
    max_cross_section = " * ".join(
        f"common[{other + 1}]" for other in range(3) if other != axis
    )
    return f"""
    WITH faces AS (
        SELECT trial, max(b[{high}]) OVER (PARTITION BY trial) AS extent,
               unnest([a[{low}] - b[{low}], a[{high}] - b[{high}]]) AS lined_up
        FROM box_pairs),
    shifts AS (
        SELECT DISTINCT trial, ((lined_up + extent) // {step} + up) * {step} - extent AS shift
        FROM faces, range(2) AS roundings(up))
    SELECT DISTINCT trial, list(CAST({length} AS DOUBLE) ORDER BY no_a, no_b) AS lengths
    FROM shifts JOIN box_pairs USING (trial)
    GROUP BY trial, shift, needed HAVING sum({length} * {max_cross_section}) >= needed"""


_LINKS = f"""{SHAPES},
solids AS (
    SELECT shape_id, box_no, turn, box, [box[k + 3] - box[k] FOR k IN [1, 2, 3]] AS edges,
           sum(volume) OVER (PARTITION BY shape_id, turn) AS total
    FROM turned),
trials AS MATERIALIZED (
    SELECT a.shape_id AS shape_a, b.shape_id AS shape_b, b.turn, a.total * b.total AS product,
           floor(0.8 * sqrt(product)) AS needed, row_number() OVER () AS trial
    FROM solids a, solids b WHERE a.turn = 0 AND a.total > 0 AND b.total > 0
    GROUP BY shape_a, shape_b, b.turn, product
    HAVING sum(least(a.edges[1], b.edges[1]) * least(a.edges[2], b.edges[2])
               * least(a.edges[3], b.edges[3])) >= needed),
box_pairs AS (
    SELECT trial, needed, a.box_no AS no_a, b.box_no AS no_b, a.box AS a, b.box AS b,
           [least(a.edges[k], b.edges[k]) FOR k IN [1, 2, 3]] AS common
    FROM trials t
    JOIN solids a ON a.shape_id = shape_a AND a.turn = 0
    JOIN solids b ON b.shape_id = shape_b AND b.turn = t.turn),
footprints AS (
    SELECT trial, list_transform(x.lengths, lambda length, i: length * y.lengths[i]) AS areas
    FROM ({_axis_overlaps_sql(0, 200)}) x JOIN ({_axis_overlaps_sql(1, 200)}) y USING (trial)),
best AS (
    SELECT trial, CAST(max(list_dot_product(areas, lengths)) AS HUGEINT) AS overlap
    FROM footprints JOIN ({_axis_overlaps_sql(2, 10)}) USING (trial) GROUP BY trial),
links AS (
    SELECT DISTINCT shape_a, shape_b FROM best JOIN trials USING (trial)
    WHERE 25 * overlap * overlap > 16 * product),
partners AS (
    SELECT a.model_id, b.model_id AS partner
    FROM links JOIN members a ON a.shape_id = shape_a JOIN members b ON b.shape_id = shape_b
    WHERE a.model_id != b.model_id)"""

# Count each version's matches in the collection before and after the feed is merged.
_BOTH_WEIGHTS = f"""{_VERSIONS}, {BOXES_OF_DOCUMENTS}, {_LINKS},
weights AS (
    SELECT own._id AS model_id, own.RootNode.KeyValue AS key_value, own.in_feed, own.is_current,
           count(*) FILTER (NOT other.in_feed) AS among_stored,
           count(*) FILTER (other.is_current) AS among_current
    FROM documents own
    LEFT JOIN partners USING (model_id) LEFT JOIN documents other ON other.model_id = partner
    GROUP BY ALL)"""

MODEL_WEIGHTS = f"""WITH {BOXES}, {_LINKS}
SELECT model_id, count(*) AS weight FROM partners GROUP BY model_id"""

STREAM_MODEL_WEIGHTS = f"""WITH {_BOTH_WEIGHTS}
SELECT model_id, key_value, among_current AS weight FROM weights WHERE is_current AND weight > 0"""

REFRESH_WEIGHTS_INCREMENTAL = f"""WITH {_BOTH_WEIGHTS},
earlier AS (SELECT model_id, among_stored AS old_weight FROM weights WHERE NOT in_feed)
SELECT model_id, key_value, in_feed, old_weight, among_current AS new_weight
FROM weights LEFT JOIN earlier USING (model_id)
WHERE is_current AND old_weight IS DISTINCT FROM new_weight"""

ROLL_BACK_FEED = f"""WITH {_BOTH_WEIGHTS},
restored AS (SELECT model_id, key_value, among_stored AS new_weight FROM weights WHERE NOT in_feed)
SELECT model_id, IF(new_weight IS NULL, weights.key_value, restored.key_value) AS key_value,
       among_current AS old_weight, new_weight
FROM weights LEFT JOIN restored USING (model_id)
WHERE is_current AND new_weight IS DISTINCT FROM old_weight"""
