"""Build client-facing recommendation lists: one list per key, sorted by descending model weight."""

from math import inf

from pyspark.sql import DataFrame

from boxmine.functions.documents import payload_json
from boxmine.functions.sql import exprs, suffix_columns
from boxmine.operators.checkpoints import materialize
from boxmine.operators.collection import select_per_model
from boxmine.operators.graphs import find_suppressed_nodes
from boxmine.operators.joins import Dimension, TiledJoin, lookup_join
from boxmine.operators.ranking import add_row_index, top_per_group
from boxmine.operators.weights import ShapeGraph, model_weights, shape_weights
from boxmine.rules import DEFAULT_RULE, MatchRule

LIST_ORDER = ["weight DESC", "model_id"]


def recommend_models(models: DataFrame, rule: MatchRule = DEFAULT_RULE) -> DataFrame:
    """Return ``model_id, list_key, weight, payload`` for each keyed model similar to others."""
    return recommendation_payloads(
        build_list_entries(model_weights(ShapeGraph(models, rule))), models
    )


def build_list_entries(weights: DataFrame) -> DataFrame:
    """Return ``model_id, list_key, weight`` for models with a key and a positive weight."""
    publishable = weights.where("weight > 0 AND key_value IS NOT NULL")
    return publishable.selectExpr("model_id", "string(key_value) AS list_key", "weight")


def recommendation_payloads(entries: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``payload``, the model's components and weight as JSON. Expects one row per model."""
    documents = select_per_model(models, "RootNode").hint("merge")
    return entries.join(documents, "model_id").selectExpr(
        *entries.columns, f"{payload_json('RootNode', 'weight')} AS payload"
    )


def build_recommendation_lists(
    weights: DataFrame, models: DataFrame, max_rows: float = inf
) -> DataFrame:
    """Build entries with ``list_index`` and ``payload``, ready to write to a list store.

    Entries are indexed before payloads are joined, so documents are shuffled only once.
    ``max_rows`` is an upper bound on the row count of ``weights``, if known.
    """
    indexed = add_row_index(
        build_list_entries(weights), ["list_key"], LIST_ORDER, "list_index", max_rows
    )
    return recommendation_payloads(indexed, models)


def top_recommendations_per_key(graph: ShapeGraph, top_n: int = 10) -> DataFrame:
    """Return the top distinct shapes per list by weight, each with its lowest model ID."""
    entries = _deduplicate_entries_by_shape(graph.members, graph.links)
    return top_per_group(entries, ["list_key"], LIST_ORDER, top_n, "list_rank").select(
        "list_key", "list_rank", "model_id", "weight", "n_copies"
    )


def diverse_recommendations(graph: ShapeGraph) -> DataFrame:
    """Diversify each list in rank order, dropping models similar to one already retained.

    Models are similar if they have the same shape or match in either direction. ``n_absorbed``
    counts the dropped models whose highest-ranked retained match is this model.
    """
    links = materialize(graph.links.select("shape_a", "shape_b", "n_models_b"))
    entries = Dimension(
        _deduplicate_entries_by_shape(graph.members, links), ["list_key", "shape"]
    )
    similar_pairs = links.where("shape_a != shape_b").selectExpr(
        "least(shape_a, shape_b) AS shape_a", "greatest(shape_a, shape_b) AS shape_b"
    )
    entries_a = entries.table.selectExpr(*suffix_columns(entries.table.columns, "_a"))
    candidates = TiledJoin(
        entries_a, materialize(similar_pairs.distinct()), ["shape_a"]
    ).rows()
    sort_keys = ", ".join(
        f"struct(-weight{suffix} AS lightness, model_id{suffix} AS id, n_copies{suffix} AS n_copies)"
        for suffix in ("_a", "_b")
    )
    conflict_edges = materialize(
        entries.attach(
            candidates.selectExpr("*", "list_key_a AS list_key_b"), suffix="_b"
        )
        .selectExpr(f"least({sort_keys}) AS ahead", f"greatest({sort_keys}) AS behind")
        .selectExpr(
            "ahead", "ahead.id AS earlier", "behind.id AS later", "behind.n_copies"
        )
    )
    suppressed = find_suppressed_nodes(conflict_edges)
    suppressed_counts = (
        conflict_edges.join(suppressed.toDF("earlier"), "earlier", "anti")
        .groupBy("later", "n_copies")
        .agg(*exprs("min(ahead).id AS model_id"))
        .groupBy("model_id")
        .agg(*exprs("sum(n_copies) AS n_others"))
    )
    retained = entries.table.join(suppressed.toDF("model_id"), "model_id", "anti")
    indexed = add_row_index(
        retained, ["list_key"], LIST_ORDER, "list_index", graph.n_models
    )
    return indexed.join(suppressed_counts, "model_id", "left").selectExpr(
        "list_key",
        "list_index",
        "model_id",
        "weight",
        "n_copies - 1 + coalesce(n_others, 0) AS n_absorbed",
    )


def _deduplicate_entries_by_shape(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return one entry per list and shape, keeping the lowest model ID."""
    deduplicated = (
        members.where("key_value IS NOT NULL")
        .groupBy(*exprs("string(key_value) AS list_key", "shape"))
        .agg(*exprs("min(model_id) AS model_id", "count(*) AS n_copies"))
    )
    return lookup_join(deduplicated, shape_weights(links), ["shape"])
