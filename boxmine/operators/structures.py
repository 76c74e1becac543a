"""Group models into connected structures based on box contacts in absolute coordinates."""

from pyspark.sql import DataFrame

from boxmine.functions.boxes import AXES, total_volume
from boxmine.functions.sql import exprs, struct_of
from boxmine.operators.box_join import BoxJoin
from boxmine.operators.checkpoints import materialize
from boxmine.operators.geometry import model_geometry
from boxmine.operators.graphs import connected_components
from boxmine.operators.joins import Dimension, lookup_join

# Join fan-out (comparisons per box) above which dense regions have too many contacts to enumerate.
HEAPED = 1000

# Approximate comparisons per box in the sampling pass that pre-clusters dense regions.
FIRST_LOOK = 4


def connected_structures(models: DataFrame) -> DataFrame:
    """Group models whose boxes touch, directly or transitively, and add per-structure totals.

    Identical boxes are deduplicated before the spatial join, keeping the lowest model ID.
    """
    geometry = materialize(model_geometry(models).drop("key_value"))
    boxes = geometry.selectExpr("model_id", "explode(boxes) AS box")
    distinct_boxes = materialize(
        boxes.groupBy("box").agg(
            *exprs("min(model_id) AS node", "count(*) > 1 AS is_shared")
        )
    )
    shared_box_edges = lookup_join(
        boxes, distinct_boxes.where("is_shared"), ["box"]
    ).select("model_id", "node")
    labels = connected_components(
        _build_connectivity_edges(distinct_boxes.drop("is_shared")).union(
            shared_box_edges
        )
    )
    members = geometry.join(
        labels.toDF("model_id", "component"), "model_id", "left"
    ).selectExpr(
        "model_id",
        "coalesce(component, model_id) AS structure_id",
        f"{total_volume('boxes')} AS volume",
    )
    totals = members.groupBy("structure_id").agg(
        *exprs("count(*) AS n_models", "sum(volume) AS structure_mm3")
    )
    return lookup_join(members.drop("volume"), totals, ["structure_id"]).select(
        "model_id", "structure_id", "n_models", "structure_mm3"
    )


def _build_connectivity_edges(boxes: DataFrame) -> DataFrame:
    """Build edges from ``box, node`` rows with the same connectivity as the full contact graph.

    Dense regions are first clustered by joining against a small sample of the boxes. Any remaining
    contact that affects connectivity links two clusters, so its box in the smaller cluster touches
    the bounding box of the larger. Only those boxes are then compared with all others.
    """
    self_join = BoxJoin(boxes)
    if self_join.fan_out <= HEAPED:
        return self_join.rows().where("node_a < node_b").select("node_a", "node_b")

    sample = boxes.where(
        f"pmod(hash(box), {int(self_join.fan_out / FIRST_LOOK) + 1}) = 0"
    )
    sample_edges = (
        BoxJoin(boxes, sample)
        .rows()
        .groupBy("node_a", "box_a")
        .agg(*exprs("min(node_b)"))
    )
    initial_labels = connected_components(sample_edges.drop("box_a"))
    clustered = boxes.join(initial_labels, "node", "left").selectExpr(
        "coalesce(component, node) AS node", "box"
    )
    bound_aggs = enumerate(("min", "max"))
    bbox = struct_of(
        {
            f"{axis}{bound}": f"{agg}(box.{axis}{bound})"
            for bound, agg in bound_aggs
            for axis in AXES
        }
    )
    clusters = Dimension(
        clustered.groupBy("node").agg(*exprs("count(*) AS size", f"{bbox} AS hull")),
        ["node"],
    )
    candidates = (
        BoxJoin(
            clusters.attach(clustered).drop("hull"),
            clusters.table.toDF("node", "size", "box"),
        )
        .rows()
        .where("size_a < size_b OR size_a = size_b AND node_a < node_b")
        .selectExpr("node_a AS node", "box_a AS box")
    )
    cross_cluster_edges = (
        BoxJoin(candidates.distinct(), clustered).rows().where("node_a != node_b")
    )
    return initial_labels.union(
        cross_cluster_edges.select("node_a", "node_b").distinct()
    )
