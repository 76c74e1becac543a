"""Build the where-used table: assemblies (parts) fully contained in larger ones (wholes).

An assembly is a model's set of solid boxes, up to translation and quarter turns. To avoid a cross
join, the join key is a joint: two boxes in a fixed relative position. Each part looks up only its
most selective joint, and each match determines the single translation that has to be verified.
The cost is quadratic in the number of boxes per model, not in the size of the collection.
"""

from pyspark.sql import DataFrame

from boxmine.functions.boxes import (
    AXES,
    edge_length,
    fingerprint,
    poses,
    translate_box,
    filter_solid_boxes,
)
from boxmine.functions.sql import exprs, once
from boxmine.operators.checkpoints import materialize
from boxmine.operators.joins import TiledJoin, lookup_join
from boxmine.operators.shapes import collection_shapes


def subassembly_usage(models: DataFrame) -> DataFrame:
    """Return one row per pair of congruent model groups where one is contained in the other.

    A part has at least two distinct solid boxes and its whole has more. After quarter turns and a
    translation, every box of the part equals a box of the whole; the boxes need not be adjacent.
    ``part_id`` and ``whole_id`` are each group's lowest model ID, and ``n_part_models`` and
    ``n_whole_models`` are the group sizes. ``n_occurrences`` counts the distinct, possibly
    overlapping, sets of boxes that the part matches. A usage is ``direct`` unless it also occurs
    transitively through a third group.
    """
    groups = materialize(_congruent_groups(models))
    assemblies = materialize(
        groups.groupBy("assembly").agg(*exprs("first(poses) AS poses"))
    )
    usages = materialize(_count_occurrences(assemblies))
    first_hop = usages.selectExpr("part", "whole AS via")
    second_hop = usages.selectExpr("part AS via", "whole")
    indirect_usages = (
        TiledJoin(first_hop, second_hop, ["via"])
        .rows()
        .groupBy("part", "whole")
        .count()
    )
    enriched = usages.join(indirect_usages, ["part", "whole"], "left")
    for role in ("part", "whole"):
        group_lookup = groups.select("assembly", "group_id", "n_models")
        group_lookup = group_lookup.toDF(role, f"{role}_id", f"n_{role}_models")
        enriched = TiledJoin(materialize(enriched), group_lookup, [role]).rows()
    return enriched.selectExpr(
        "part_id",
        "whole_id",
        "n_part_models",
        "n_whole_models",
        "n_occurrences",
        "count IS NULL AS direct",
    )


def _congruent_groups(models: DataFrame) -> DataFrame:
    """Return ``group_id, n_models, assembly, poses``. Flat boxes affect groups, not assemblies."""
    groups = (
        collection_shapes(models)
        .groupBy(*exprs(f"array_min({poses('boxes')}) AS boxes"))
        .agg(*exprs("min(shape_id) AS group_id", "sum(n_models) AS n_models"))
    )
    keep_cols = "group_id", "n_models"
    return (
        groups.selectExpr(
            *keep_cols, once(f"array_distinct({filter_solid_boxes('boxes')})", "boxes")
        )
        .where("size(boxes) >= 2")
        .selectExpr(
            *keep_cols, once(f"sort_array(array_distinct({poses('boxes')}))", "poses")
        )
        .selectExpr("*", f"{fingerprint('poses[0]')} AS assembly")
    )


def _count_occurrences(assemblies: DataFrame) -> DataFrame:
    """Return ``part, whole, n_occurrences``. Each pose and translation gives a distinct box set."""
    eligible_wholes = assemblies.where("size(poses[0]) > 2")
    wholes = eligible_wholes.selectExpr("assembly AS whole", "poses[0] AS boxes")
    # Boxes are sorted, so a part's first box always matches at a lower index than its other boxes.
    joints = (
        wholes.selectExpr("*", "posexplode(boxes) AS (anchor, base)")
        .selectExpr("*", "explode(slice(boxes, anchor + 2, size(boxes))) AS mate")
        .selectExpr(
            _joint_hash("base", "mate"), "whole", "anchor", "size(boxes) AS n_boxes"
        )
    )
    candidates = TiledJoin(
        materialize(_rarest_joints(assemblies, joints)), joints, ["joint"]
    ).rows()
    translated_box = translate_box(
        "box", *(f"boxes[anchor].{axis}0 - pose[0].{axis}0" for axis in AXES)
    )
    return (
        lookup_join(candidates.where("n_boxes > size(pose)"), wholes, ["whole"])
        .where(f"forall(pose, box -> array_contains(boxes, {translated_box}))")
        .groupBy("part", "whole")
        .agg(*exprs("count(*) AS n_occurrences"))
    )


def _rarest_joints(assemblies: DataFrame, joints: DataFrame) -> DataFrame:
    """Return ``part, pose, joint`` with the most selective joint of each pose's first box.

    A pose is dropped if any of those joints does not occur in a larger whole.
    """
    joint_stats = joints.groupBy("joint").agg(
        *exprs("count(*) AS n_hits", "max(n_boxes) AS most_boxes")
    )
    parts = assemblies.selectExpr(
        "assembly AS part", "posexplode(poses) AS (pose_no, pose)"
    )
    part_joints = parts.selectExpr(
        "*", "explode(slice(pose, 2, size(pose))) AS mate"
    ).selectExpr(
        "part", "pose_no", "size(pose) AS n_boxes", _joint_hash("pose[0]", "mate")
    )
    rarest = (
        lookup_join(part_joints, joint_stats, ["joint"], "left")
        .selectExpr(
            "part", "pose_no", "joint", "IF(most_boxes > n_boxes, n_hits, 0) AS n_hits"
        )
        .groupBy("part", "pose_no")
        .agg(*exprs("min(n_hits) AS n_hits", "min_by(joint, n_hits) AS joint"))
        .where("n_hits > 0")
    )
    return parts.join(rarest, ["part", "pose_no"]).select("part", "pose", "joint")


def _joint_hash(base_box: str, other_box: str) -> str:
    relative_box = translate_box(other_box, *(f"-{base_box}.{axis}0" for axis in AXES))
    return f"xxhash64({', '.join(edge_length(base_box, axis) for axis in AXES)}, {relative_box}) AS joint"
