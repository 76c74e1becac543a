"""Backtest recommendation lists against models that designers created later."""

from pyspark.sql import DataFrame

from boxmine.functions.sql import exprs
from boxmine.operators.checkpoints import materialize
from boxmine.operators.joins import lookup_join
from boxmine.operators.matching import find_similar_shapes
from boxmine.operators.ranking import add_row_index
from boxmine.operators.recommendations import LIST_ORDER
from boxmine.operators.shapes import model_shapes, with_volume
from boxmine.operators.weights import ShapeGraph, model_weights

_LISTED_SHAPE_KEY = ["key_value", "shape"]


def recommendation_backtest(graph: ShapeGraph, new_models: DataFrame) -> DataFrame:
    """Compute hit metrics for each new model against the recommendation list for its key.

    An entry is a hit if its model matches the new model. Returns ``model_id, key_value,
    list_length, n_hits``, plus ``hit_rank`` (1-based), ``hit_model_id`` and ``hit_similarity`` for
    the first hit, if any. Within a list, each pair of shapes is compared once.
    """
    weights = model_weights(graph).where("key_value IS NOT NULL")
    list_entries = materialize(
        add_row_index(weights, ["key_value"], LIST_ORDER, "list_index", graph.n_models)
        .groupBy(_LISTED_SHAPE_KEY)
        .agg(
            *exprs(
                "count(*) AS n_entries", "min(struct(list_index, model_id)) AS first"
            )
        )
    )
    new_shapes = materialize(model_shapes(new_models))
    queries = (
        new_shapes.where("key_value IS NOT NULL")
        .drop("model_id")
        .dropDuplicates(_LISTED_SHAPE_KEY)
    )
    candidates = lookup_join(
        list_entries, graph.shapes.select("shape", "boxes", "volume"), ["shape"]
    )
    hits = (
        find_similar_shapes(
            candidates, with_volume(queries), graph.rule, within=["key_value"]
        )
        .groupBy("key_value", *exprs("shape_b AS shape"))
        .agg(
            *exprs(
                "sum(n_entries_a) AS n_hits",
                "min(struct(first_a.*, similarity)) AS hit",
            )
        )
    )
    list_lengths = list_entries.groupBy("key_value").agg(
        *exprs("sum(n_entries) AS list_length")
    )
    scored = lookup_join(new_shapes.drop("boxes"), hits, _LISTED_SHAPE_KEY, "left")
    return lookup_join(scored, list_lengths, ["key_value"], "left").selectExpr(
        "model_id",
        "key_value",
        "coalesce(list_length, 0) AS list_length",
        "coalesce(n_hits, 0) AS n_hits",
        "hit.list_index + 1 AS hit_rank",
        "hit.model_id AS hit_model_id",
        "hit.similarity AS hit_similarity",
    )
