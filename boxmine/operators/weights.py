"""Build the similarity graph of a collection and compute model weights from it."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame

from boxmine.functions.scores import as_fraction, exceeds_threshold, similarity
from boxmine.functions.sql import exprs
from boxmine.operators.checkpoints import store_and_count, materialize
from boxmine.operators.collection import VOLUME_MM3, select_per_model
from boxmine.operators.joins import lookup_join
from boxmine.operators.matching import find_similar_shapes
from boxmine.operators.ranking import top_per_group, add_prefix_sum
from boxmine.operators.search import search_placements
from boxmine.operators.shapes import (
    collection_shapes,
    distinct_shapes,
    model_shapes,
    with_volume,
)
from boxmine.rules import DEFAULT_RULE, MatchRule
from boxmine.session import task_count

# Matches that a link adds to each model of shape A: all models of shape B, excluding self-matches.
PARTNER_COUNT = "(n_models_b - int(shape_a = shape_b))"

# Round to nine decimals so that floating-point error does not break ties.
BY_SIMILARITY = "round(similarity, 9) DESC"


class ShapeGraph:
    """A graph of a collection's distinct shapes, with links between similar shapes.

    The number of similar model pairs grows quadratically with the collection, so they are never
    materialized: a link between two shapes represents all pairs of their models.

    Attributes:
        members: ``model_id, key_value, shape`` for every model.
        shapes: ``shape, shape_id, n_models, boxes, volume`` for every shape.
        n_models: The number of distinct models.
    """

    def __init__(self, models: DataFrame, rule: MatchRule = DEFAULT_RULE):
        members, self.n_models = store_and_count(model_shapes(models))
        self.rule = rule
        self.members = members.drop("boxes")
        self.shapes = distinct_shapes(members)

    @cached_property
    def links(self) -> DataFrame:
        """The similar pairs of ``shapes``. Each action on this DataFrame reruns the search."""
        return find_similar_shapes(self.shapes, rule=self.rule)

    def key_counts(self) -> DataFrame:
        """Return ``key_value, shape, count`` for models with a non-null key."""
        return (
            self.members.where("key_value IS NOT NULL")
            .groupBy("key_value", "shape")
            .count()
        )


def shape_weights(links: DataFrame) -> DataFrame:
    """Return ``shape, weight`` for shapes whose models match at least one other model."""
    weights = links.groupBy("shape_a").agg(*exprs(f"sum({PARTNER_COUNT}) AS weight"))
    return weights.where("weight > 0").toDF("shape", "weight")


def model_weights(graph: ShapeGraph) -> DataFrame:
    """Return the models that match other models, with the match count as ``weight``."""
    return lookup_join(graph.members, shape_weights(graph.links), ["shape"])


def similar_shape_pairs(models: DataFrame, rule: MatchRule = DEFAULT_RULE) -> DataFrame:
    """Return similar shape pairs by id, with the number of model pairs each represents."""
    return find_similar_shapes(collection_shapes(models), rule=rule).selectExpr(
        "shape_id_a AS shape_a",
        "shape_id_b AS shape_b",
        "overlap_mm3",
        "similarity",
        f"n_models_a * {PARTNER_COUNT} AS n_model_pairs",
    )


def nearest_shapes(
    models: DataFrame, rule: MatchRule = DEFAULT_RULE, top_k: int = 5
) -> DataFrame:
    """Return each shape's ``top_k`` nearest neighbours among those that satisfy the rule."""
    links = find_similar_shapes(collection_shapes(models).drop("shape"), rule=rule)
    neighbours = links.where("shape_id_a != shape_id_b")
    order = [BY_SIMILARITY, "shape_id_b"]
    return top_per_group(
        neighbours, ["shape_id_a"], order, top_k, "neighbour_rank"
    ).selectExpr(
        "shape_id_a AS shape_id",
        "neighbour_rank",
        "shape_id_b AS neighbour_id",
        "similarity",
        "n_models_b AS n_models",
    )


def weights_within_key(models: DataFrame, rule: MatchRule = DEFAULT_RULE) -> DataFrame:
    """For each keyed model, count the other models with its key and how many of them it matches."""
    members = materialize(model_shapes(models).where("key_value IS NOT NULL"))
    shapes = members.groupBy("key_value", "shape").agg(
        *exprs("count(*) AS n_models", "first(boxes) AS boxes")
    )
    weights = (
        find_similar_shapes(with_volume(shapes), rule=rule, within=["key_value"])
        .groupBy("key_value", "shape_a")
        .agg(*exprs(f"sum({PARTNER_COUNT}) AS weight"))
        .withColumnRenamed("shape_a", "shape")
    )
    peer_counts = members.groupBy("key_value").agg(*exprs("count(*) - 1 AS n_peers"))
    weighted = lookup_join(
        members.drop("boxes"), weights, ["key_value", "shape"], "left"
    )
    return lookup_join(weighted, peer_counts, ["key_value"]).selectExpr(
        "model_id", "key_value", "n_peers", "coalesce(weight, 0) AS weight"
    )


def threshold_sweep(
    models: DataFrame,
    percents: tuple[int, ...] = (70, 75, 80, 85, 90, 95),
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """Summarise the mining output at each threshold, using a single search at the lowest one."""
    graph = ShapeGraph(models, replace(rule, threshold=min(percents) / 100))
    sums = ", ".join(
        f"sum(IF({exceeds_threshold(percent / 100)}, {PARTNER_COUNT}, 0))"
        for percent in percents
    )
    weights = (
        graph.links.groupBy("shape_a")
        .agg(*exprs(f"array({sums})"))
        .toDF("shape", "weights")
    )
    thresholds = f"array({', '.join(map(str, percents))})"
    weighted = (
        lookup_join(
            graph.members.groupBy("key_value", "shape").count(), weights, ["shape"]
        )
        .selectExpr(
            "key_value",
            "count",
            f"inline(arrays_zip({thresholds}, weights)) AS (threshold_pct, weight)",
        )
        .where("weight > 0")
    )
    default_rows = models.sparkSession.sql(f"SELECT NULL, 0, explode({thresholds}), 0")
    return (
        weighted.union(default_rows)
        .groupBy("threshold_pct")
        .agg(
            *exprs(
                "sum(count * weight) AS n_pairs",
                "max(weight) AS max_weight",
                "sum(IF(key_value IS NULL, 0, count)) AS n_recommended",
                "count(DISTINCT key_value) AS n_lists",
            )
        )
    )


def self_mismatched_shapes(
    models: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Find shapes that fail to match themselves in the grid search, leaving copies uncounted."""
    passthrough_cols = ["shape_id", "n_models", "volume"]
    self_pairs = (
        collection_shapes(models)
        .where("volume > 0")
        .repartition(task_count(models.sparkSession), "shape_id")
        .selectExpr(*passthrough_cols, "boxes AS boxes_a", "boxes AS boxes_b")
    )
    score_cols = ("overlap_mm3", "volume", "volume")
    return (
        search_placements(self_pairs, passthrough_cols, rule)
        .where(f"NOT {exceeds_threshold(rule.threshold, *score_cols)}")
        .selectExpr(
            "shape_id",
            f"{similarity(*score_cols)} AS self_similarity",
            "n_models",
            "n_models * (n_models - 1) AS n_lost_pairs",
        )
    )


def candidate_pair_counts(
    models: DataFrame, threshold: float = DEFAULT_RULE.threshold
) -> DataFrame:
    """Count each model's candidate pairs under three rules, without an all-pairs comparison.

    ``n_partners`` counts all other models and ``n_other_volume`` those with a different volume.
    ``n_near_volume`` counts those whose volume ratio exceeds the squared threshold, a necessary
    condition for a match between models without internal overlaps. It is computed as the difference
    between the prefix sums over the sorted volumes at the two bounds of that range.
    """
    volumes, n_models = store_and_count(select_per_model(models, VOLUME_MM3))
    numerator, denominator = (as_fraction(threshold) ** 2).as_integer_ratio()
    # Positions are scaled to integers. On ties the upper bound sorts first and the lower bound
    # last, which makes both bounds exclusive.
    events_expr = f"""stack(3,
        1, {denominator * denominator} * exact, 0L,
        0, {denominator * numerator} * exact, count,
        -1, {numerator * numerator} * exact, 0L) AS (side, position, n_equal)"""
    sweep_events, n_events = store_and_count(
        volumes.groupBy("volume_mm3")
        .count()
        .selectExpr("*", "CAST(volume_mm3 AS DECIMAL(38, 0)) AS exact")
        .selectExpr("0 AS everything", "volume_mm3", events_expr)
    )
    order = ["position", "side DESC"]
    counts = (
        add_prefix_sum(
            sweep_events, ["everything"], order, "n_equal", "n_below", n_events
        )
        .groupBy("volume_mm3")
        .agg(*exprs("sum(n_equal) AS n_equal", "sum(side * n_below) AS n_in_range"))
    )
    return lookup_join(volumes, counts, ["volume_mm3"]).selectExpr(
        "model_id",
        "volume_mm3",
        f"{n_models - 1}L AS n_partners",
        f"{n_models} - n_equal AS n_other_volume",
        "greatest(n_in_range - 1, 0) AS n_near_volume",
    )
