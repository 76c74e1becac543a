"""Next-component suggestions for drafts, based on component co-occurrence in the collection."""

from pyspark.sql import DataFrame

from boxmine.functions.boxes import (
    AXES,
    CORNERS,
    edge_length,
    intersection_volume,
    filter_solid_boxes,
    rotate_box,
    volume,
)
from boxmine.functions.sql import exprs, once, struct_of
from boxmine.operators.checkpoints import materialize
from boxmine.operators.joins import TiledJoin, lookup_join
from boxmine.operators.ranking import top_per_group
from boxmine.operators.shapes import collection_shapes

# Components are similar if their edge lengths fall in the same log-scale buckets. Maps resolution
# (buckets per doubling of length) to vote weight; coarse resolutions cover unseen sizes.
RESOLUTION_WEIGHTS = {64: 1.0, 8: 0.2, 1: 0.04}


def next_component_suggestions(
    drafts: DataFrame, models: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return the boxes most likely to be added to each draft, in the draft's coordinates.

    ``drafts`` has ``probe_id, boxes``. Each draft component votes for the boxes that co-occur with
    components of its size in the collection, in any rotation, weighted by frequency. Positions
    already occupied in the draft are excluded. Returns ``probe_id, suggestion_rank``, the corners,
    ``confidence`` (the mean vote) and ``support`` (the highest occurrence count behind any vote).
    """
    anchors = materialize(
        drafts.selectExpr("probe_id", once(filter_solid_boxes("boxes"), "parts"))
        .selectExpr("*", "explode(parts) AS anchor")
        .selectExpr("*", _explode_kinds("anchor"))
    )
    rules = materialize(companion_rules(models, anchors.select("kind").distinct()))
    box = struct_of(
        {corner: f"anchor.{corner} + offset.{corner}" for corner in CORNERS}
    )
    is_occupied = f"exists(parts, part -> {intersection_volume('part', 'box')} > {volume('box')} / 2)"
    mean_vote = (
        f"sum(trust * share / size(parts)) / {sum(RESOLUTION_WEIGHTS.values())}D"
    )
    candidates = (
        TiledJoin(anchors, rules, ["kind"])
        .rows()
        .selectExpr("*", once(box, "box"))
        .where(
            f"least({', '.join(edge_length('box', axis) for axis in AXES)}) > 0 AND NOT {is_occupied}"
        )
        .groupBy("probe_id", "box")
        .agg(*exprs(f"round({mean_vote}, 9) AS confidence", "max(n_seen) AS support"))
    )
    order_by = ["confidence DESC", "support DESC", "box"]
    return top_per_group(
        candidates, ["probe_id"], order_by, top_k, "suggestion_rank"
    ).select("probe_id", "suggestion_rank", "box.*", "confidence", "support")


def companion_rules(models: DataFrame, kinds: DataFrame) -> DataFrame:
    """Mine co-occurrence rules from an anchor's ``kind`` to another component's face ``offset``.

    Only components of the given kinds are anchors, and each is paired with every other component
    of its model. ``n_seen`` is the occurrence count, and ``share`` is that count divided by the
    number of anchors of that kind.
    """
    rotated_parts = f"transform(array_distinct({filter_solid_boxes('boxes')}), box -> {rotate_box('box', 'turn')})"
    rotated_shapes = materialize(
        collection_shapes(models)
        .selectExpr("*", "explode(sequence(0, 3)) AS turn")
        .selectExpr("shape", "turn", "n_models", f"{rotated_parts} AS parts")
    )
    components = rotated_shapes.selectExpr(
        "* EXCEPT (parts)", "explode(parts) AS anchor"
    )
    anchors = materialize(
        lookup_join(
            components.selectExpr("*", _explode_kinds("anchor")), kinds, ["kind"]
        )
    )
    anchor_counts = anchors.groupBy("kind").agg(*exprs("sum(n_models) AS n_anchors"))
    offset = struct_of(
        {corner: f"box.{corner} - anchor.{corner}" for corner in CORNERS}
    )
    cooccurrences = (
        anchors.join(rotated_shapes.drop("n_models"), ["shape", "turn"])
        .selectExpr(
            "kind", "n_models", "anchor", "explode(array_remove(parts, anchor)) AS box"
        )
        .groupBy("kind", *exprs(f"{offset} AS offset"))
        .agg(*exprs("sum(n_models) AS n_seen"))
    )
    rules = lookup_join(cooccurrences, anchor_counts, ["kind"])
    return rules.selectExpr("kind", "offset", "n_seen", "n_seen / n_anchors AS share")


def _explode_kinds(box: str) -> str:
    """Build a select expression that generates one ``kind, trust`` row per resolution."""

    def build_bucket_key(resolution: int) -> str:
        buckets = ", ".join(
            f"int(rint({resolution} * log2({edge_length(box, axis)})))" for axis in AXES
        )
        return f"array({resolution}, {buckets})"

    rows = ", ".join(
        f"{build_bucket_key(resolution)}, {weight}D"
        for resolution, weight in RESOLUTION_WEIGHTS.items()
    )
    return f"stack({len(RESOLUTION_WEIGHTS)}, {rows}) AS (kind, trust)"
