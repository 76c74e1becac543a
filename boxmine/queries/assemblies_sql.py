"""Independent DuckDB reference queries for name harmonisation and the where-used table."""

from boxmine.queries.geometry_sql import BOXES, SHAPES

HARMONISE_COMPONENT_NAMES = f"""WITH {BOXES}, {SHAPES},
votes AS (
    SELECT *, count(nullif(name, '')) OVER (PARTITION BY shape_id, place) AS n_votes,
           count(nullif(name, '')) OVER (PARTITION BY shape_id, place, name) AS n_own
    FROM places JOIN members USING (model_id)),
named AS (
    SELECT model_id, box_no, name,
           coalesce(max(name) FILTER (2 * n_own > n_votes) OVER (PARTITION BY shape_id, place),
                    name) AS new_name, n_votes
    FROM votes)
SELECT *, CASE WHEN new_name IS NOT DISTINCT FROM name THEN 'kept'
               WHEN coalesce(name, '') = '' THEN 'filled' ELSE 'renamed' END AS action
FROM named"""

SUBASSEMBLY_USAGE = f"""WITH {BOXES}, {SHAPES},
poses AS (SELECT shape_id, list(box ORDER BY box) AS pose FROM turned GROUP BY shape_id, turn),
congruent AS (
    SELECT min(model_id) AS group_id, count(*) AS n_models
    FROM members JOIN (SELECT shape_id, min(pose) AS pose FROM poses GROUP BY ALL) USING (shape_id)
    GROUP BY pose),
solids AS (
    SELECT group_id, n_models, turn, box, [box[k + 3] - box[k] FOR k IN [1, 2, 3]] AS edges,
           count(*) OVER (PARTITION BY group_id, turn) AS n_boxes
    FROM congruent JOIN turned ON shape_id = group_id
    WHERE volume > 0 GROUP BY group_id, n_models, turn, box),
fits AS (
    SELECT p.group_id AS part_id, w.group_id AS whole_id, p.n_models AS n_part_models,
           w.n_models AS n_whole_models, list(w.box ORDER BY w.box) AS covered
    FROM solids p JOIN solids w USING (edges)
    WHERE w.turn = 0 AND p.n_boxes BETWEEN 2 AND w.n_boxes - 1
    GROUP BY 1, 2, 3, 4, p.turn, p.n_boxes,
             w.box[1] - p.box[1], w.box[2] - p.box[2], w.box[3] - p.box[3]
    HAVING count(*) = p.n_boxes),
uses AS (
    SELECT * EXCLUDE (covered), count(DISTINCT covered) AS n_occurrences FROM fits GROUP BY ALL)
SELECT *, NOT EXISTS (
    FROM uses lower JOIN uses upper ON lower.whole_id = upper.part_id
    WHERE lower.part_id = uses.part_id AND upper.whole_id = uses.whole_id) AS direct
FROM uses"""
