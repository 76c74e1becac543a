"""Similarity graph analysis: families, communities, model centrality and standard shapes.

Models with the same shape have the same neighbours, so every algorithm here runs on shapes and
joins the result back to models at the end.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxmine.functions.sql import exprs
from boxmine.operators.checkpoints import materialize, observe_metrics, stage
from boxmine.operators.graphs import (
    connected_components,
    contract_local_components,
    find_suppressed_nodes,
)
from boxmine.operators.joins import Dimension, fits_broadcast, lookup_join
from boxmine.operators.weights import ShapeGraph, shape_weights

# Number of PageRank iterations between checkpoints.
ITERATIONS_PER_PLAN = 5

# Sentinel node for PageRank's base score. It cannot collide, as no shape has an empty digest.
_BASE_SCORE_KEY = "X''"


def assembly_families(graph: ShapeGraph) -> DataFrame:
    """Group models into families (connected components), labelled by their minimum model id."""
    forest = materialize(
        contract_local_components(graph.links.select("shape_id_a", "shape_id_b"))
    )
    labels = (
        graph.shapes.selectExpr("shape", "shape_id AS node")
        .join(forest, "node", "semi")
        .join(connected_components(forest), "node", "left")
        .selectExpr("shape", "coalesce(component, node) AS family_id")
    )
    return _assign_labels_to_models(graph, labels, "family_id", "family_size")


def assembly_communities(graph: ShapeGraph) -> DataFrame:
    """Cluster models into communities whose members all match one centre shape in both directions.

    Unlike a family, a community cannot drift through transitive matches. Shapes become centres in
    descending weight order unless they match an earlier centre; every other shape is assigned to
    its most similar centre. Returns ``model_id, community_id, community_size`` and
    ``centre_similarity``, the lower score of the two directions, which is null for a centre's own
    models. Exact duplicates share a community, and a model without volume is a singleton.
    """
    links = materialize(
        graph.links.select("shape_a", "shape_b", "n_models_b", "similarity")
    )
    solid_shapes = graph.shapes.where("volume > 0").join(
        shape_weights(links), "shape", "left"
    )
    shape_ranks = Dimension(
        solid_shapes.selectExpr(
            "shape", "struct(-coalesce(weight, 0) AS lightness, shape_id) AS rank"
        ),
        ["shape"],
    )
    mutual_links = (
        links.groupBy(*exprs("least(shape_a, shape_b)", "greatest(shape_a, shape_b)"))
        .agg(*exprs("count(*)", "min(similarity)"))
        .toDF("shape_a", "shape_b", "n_directions", "similarity")
        .where("n_directions = 2")
    )
    ranked_links = materialize(
        shape_ranks.attach(
            shape_ranks.attach(mutual_links, suffix="_a"), suffix="_b"
        ).selectExpr(
            "least(rank_a, rank_b).shape_id AS earlier",
            "greatest(rank_a, rank_b).shape_id AS later",
            "similarity",
        )
    )
    both_directions = "stack(2, earlier, later, later, earlier) AS (centre, shape_id)"
    assignments = (
        ranked_links.selectExpr(both_directions, "similarity")
        .join(find_suppressed_nodes(ranked_links).toDF("centre"), "centre", "anti")
        .groupBy("shape_id")
        .agg(
            *exprs(
                "min_by(centre, struct(-similarity, centre)) AS centre",
                "max(similarity) AS centre_similarity",
            )
        )
    )
    labels = (
        shape_ranks.table.selectExpr("shape", "rank.shape_id")
        .join(assignments, "shape_id", "left")
        .selectExpr(
            "shape", "coalesce(centre, shape_id) AS community_id", "centre_similarity"
        )
    )
    return _assign_labels_to_models(graph, labels, "community_id", "community_size")


def model_centrality(
    graph: ShapeGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the edges from each model to its partners, scaled to a mean of 1.

    Each score is a shared base score plus the contributions of incoming edges. Dangling nodes
    (models without partners) distribute their score uniformly, so the base is 1 minus the mean
    incoming contribution. That is linear in the previous scores, so the base is stored as an extra
    node and no iteration needs a global aggregation.
    """
    links = materialize(
        graph.links.select("shape_a", "shape_b", "n_models_a", "n_models_b")
    )
    degrees = Dimension(shape_weights(links).toDF("shape", "out_degree"), ["shape"])
    transitions, can_broadcast = _build_transition_matrix(
        degrees.attach(links, suffix="_a"), graph.n_models, damping
    )
    target_shape = F.expr("target AS shape")
    updated_score = F.expr(
        f"sum(factor * value) + int(target = {_BASE_SCORE_KEY}) AS value"
    )
    scores = links.sparkSession.sql(f"SELECT {_BASE_SCORE_KEY} AS shape, 1D AS value")
    for iteration in range(1, iterations + 1):
        contributions = transitions.join(
            F.broadcast(scores) if can_broadcast else scores, "shape"
        )
        scores = contributions.groupBy(target_shape).agg(updated_score)
        if iteration % ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            scores = materialize(scores)
    base_score = scores.where(f"shape = {_BASE_SCORE_KEY}").first().value
    shape_scores = degrees.table.join(scores, "shape", "full")
    return lookup_join(graph.members, shape_scores, ["shape"], "left").selectExpr(
        "model_id",
        "coalesce(out_degree, 0) AS out_degree",
        f"{base_score!r}D + coalesce(value, 0) AS centrality",
    )


def standard_shape_cover(graph: ShapeGraph, max_shapes: int = 20) -> DataFrame:
    """Select up to ``max_shapes`` shapes by greedy maximum coverage and report their model counts.

    Marginal gains never increase, so a candidate that ranks first for every shape it covers will
    be selected with exactly its current gain. Each iteration can therefore select many shapes at
    once, and sorting them by gain restores the greedy order.
    """
    self_coverage = graph.shapes.where("volume > 0").selectExpr(
        "shape_id", "shape AS covered", "n_models"
    )
    partner_coverage = graph.links.where("shape_a != shape_b").select(
        "shape_id_a", "shape_b", "n_models_b"
    )
    coverage = stage(self_coverage.union(partner_coverage))
    selected: list[tuple[int, str]] = []
    while True:
        covered = coverage.where(
            F.col("shape_id").isin([shape_id for _, shape_id in selected])
        )
        dominant = _select_dominant_shapes(
            coverage.join(covered.select("covered"), "covered", "anti")
        )
        newly_selected = [
            tuple(row) for row in dominant.orderBy("loss", "shape_id").take(max_shapes)
        ]
        previous, selected = selected, sorted(selected + newly_selected)[:max_shapes]
        if selected == previous:
            break
    gains = [-loss for loss, _ in selected]
    report = {
        "pick_no": pa.array(range(1, len(selected) + 1), pa.int32()),
        "shape_id": pa.array([shape_id for _, shape_id in selected], pa.string()),
        "n_added": pa.array(gains, pa.int64()),
        "n_covered": pa.array(accumulate(gains), pa.int64()),
    }
    return coverage.sparkSession.createDataFrame(pa.table(report))


def _build_transition_matrix(
    links: DataFrame, n_models: int, damping: float
) -> tuple[DataFrame, bool]:
    """Return the PageRank matrix as ``shape, target, factor`` and whether scores can be broadcast."""
    edge_weight = f"{damping}D * (n_models_a - int(shape_a = shape_b)) / out_degree_a"
    base_adjustment = f"-share * n_models_b / {max(n_models, 1)}"
    transitions, observation = observe_metrics(
        links.selectExpr("*", f"{edge_weight} AS share")
        .selectExpr("*", f"explode(array(shape_a, {_BASE_SCORE_KEY})) AS shape")
        .selectExpr(
            "shape",
            f"stack(2, shape_b, share, {_BASE_SCORE_KEY}, {base_adjustment}) AS (target, factor)",
        )
        .union(
            links.sparkSession.sql(f"SELECT {_BASE_SCORE_KEY}, {_BASE_SCORE_KEY}, 0D")
        )
        .groupBy("shape", "target")
        .agg(*exprs("sum(factor) AS factor")),
        f"count_if(shape = {_BASE_SCORE_KEY}) AS n_rows",
        f"sum(IF(shape = {_BASE_SCORE_KEY}, length(target), 0)) AS n_bytes",
    )
    return stage(transitions), fits_broadcast(links.sparkSession, **observation.get)


def _select_dominant_shapes(coverage: DataFrame) -> DataFrame:
    """Return ``loss`` (negated gain) and id of shapes that rank first for every shape they cover."""
    candidates = coverage.groupBy("shape_id").agg(
        *exprs("-sum(n_models) AS loss", "count(*) AS n_wanted")
    )
    return (
        coverage.join(candidates, "shape_id")
        .groupBy("covered")
        .agg(*exprs("min(struct(loss, shape_id, n_wanted)) AS bid"))
        .groupBy("bid")
        .count()
        .where("count = bid.n_wanted")
        .select("bid.loss", "bid.shape_id")
    )


def _assign_labels_to_models(
    graph: ShapeGraph, labels: DataFrame, group_col: str, size_col: str
) -> DataFrame:
    """Join shape labels and group sizes to models; unlabelled models become singleton groups."""
    labels = materialize(labels.join(graph.members.groupBy("shape").count(), "shape"))
    group_sizes = labels.groupBy(group_col).agg(*exprs(f"sum(count) AS {size_col}"))
    labels_with_size = lookup_join(labels.drop("count"), group_sizes, [group_col])
    return lookup_join(
        graph.members.drop("key_value"), labels_with_size, ["shape"], "left"
    ).selectExpr(
        "model_id",
        f"coalesce({group_col}, model_id) AS {group_col}",
        f"coalesce({size_col}, 1) AS {size_col}",
        *(name for name in labels.columns if name not in ("shape", group_col, "count")),
    )
