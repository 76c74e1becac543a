"""Query-by-example search. Each probe (``probe_id``, ``RootNode``) is side A of the match."""

from dataclasses import replace

from pyspark.sql import DataFrame

from boxmine.functions.boxes import filter_solid_boxes
from boxmine.functions.sql import exprs
from boxmine.operators.checkpoints import materialize
from boxmine.operators.joins import TiledJoin, lookup_join
from boxmine.operators.matching import (
    Profiles,
    find_covering_shapes,
    find_similar_shapes,
)
from boxmine.operators.ranking import top_per_group
from boxmine.operators.shapes import collection_shapes, with_shape, with_volume
from boxmine.operators.weights import BY_SIMILARITY, ShapeGraph
from boxmine.rules import DEFAULT_RULE, MatchRule

# Similarity threshold for the first pass of ``probe_search``, which resolves most probes cheaply.
INITIAL_THRESHOLD = 0.5

_N_SOLIDS = f"size({filter_solid_boxes('boxes')}) AS n_solids"


def probe_shapes(probes: DataFrame) -> DataFrame:
    """Return ``probe_id, boxes, volume`` for each probe."""
    return with_volume(with_shape(probes, "probe_id").drop("shape"))


def probe_search(
    probes: DataFrame,
    models: DataFrame,
    top_n: int = 10,
    rule: MatchRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the ``top_n`` most similar shapes per probe. Any positive similarity qualifies."""
    shape_profiles = Profiles.of(collection_shapes(models).drop("shape"))
    probe_profiles = Profiles.of(probe_shapes(probes))

    def find_top_matches(threshold: float, queries: Profiles) -> DataFrame:
        matches = find_similar_shapes(
            queries, shape_profiles, replace(rule, threshold=threshold)
        ).selectExpr(
            "probe_id_a AS probe_id",
            "shape_id_b AS shape_id",
            "similarity",
            "n_models_b AS n_models",
        )
        order_by = [BY_SIMILARITY, "shape_id"]
        return top_per_group(matches, ["probe_id"], order_by, top_n, "match_rank")

    top_matches = materialize(find_top_matches(INITIAL_THRESHOLD, probe_profiles))
    # If the last match ties with the threshold, a shape just below it could still rank higher.
    resolved = top_matches.where(
        f"match_rank = {top_n} AND round(similarity, 9) > {INITIAL_THRESHOLD}"
    )
    resolved = resolved.select("probe_id")
    unresolved = probe_profiles.subset(lambda df: df.join(resolved, "probe_id", "anti"))
    if unresolved.count:
        top_matches = top_matches.join(resolved, "probe_id", "semi").unionByName(
            find_top_matches(0, unresolved)
        )
    return top_matches.select(
        "probe_id", "match_rank", "shape_id", "similarity", "n_models"
    )


def probe_assignment(
    probes: DataFrame, models: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Return the number of matching probes and the best-matching probe for each model."""
    graph = ShapeGraph(models, rule)
    sort_key = "struct(-round(similarity, 9), probe_id_a)"
    best_matches = (
        find_similar_shapes(
            probe_shapes(probes), graph.shapes.drop("shape_id", "n_models"), rule
        )
        .groupBy(*exprs("shape_b AS shape"))
        .agg(
            *exprs(
                "int(count(*)) AS n_probes",
                f"min_by(probe_id_a, {sort_key}) AS probe_id",
                f"min_by(similarity, {sort_key}) AS similarity",
            )
        )
    )
    return lookup_join(graph.members, best_matches, ["shape"], "left").selectExpr(
        "model_id", "coalesce(n_probes, 0) AS n_probes", "probe_id", "similarity"
    )


def probe_completions(
    probes: DataFrame, models: DataFrame, top_n: int = 5, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Suggest completions: the most used shapes that cover a draft and have more components."""
    drafts = probe_shapes(probes).selectExpr("*", _N_SOLIDS)
    shapes = collection_shapes(models).selectExpr("* EXCEPT (shape)", _N_SOLIDS)
    larger_matches = find_covering_shapes(drafts, shapes, rule).where(
        "n_solids_b > n_solids_a"
    )
    completions = larger_matches.selectExpr(
        "probe_id_a AS probe_id",
        "shape_id_b AS shape_id",
        "coverage",
        "n_models_b AS n_models",
    )
    order_by = ["n_models DESC", "shape_id"]
    return top_per_group(
        completions, ["probe_id"], order_by, top_n, "suggestion_rank"
    ).select("probe_id", "suggestion_rank", "shape_id", "coverage", "n_models")


def match_probes(
    probes: DataFrame, df: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Join rows to matching probes, replacing ``shape, boxes`` with ``probe_id, similarity``."""
    shapes = with_volume(df.select("shape", "boxes").dropDuplicates(["shape"]))
    matches = find_similar_shapes(probe_shapes(probes), shapes, rule).selectExpr(
        "shape_b AS shape", "probe_id_a AS probe_id", "similarity"
    )
    return (
        TiledJoin(df.drop("boxes"), materialize(matches), ["shape"])
        .rows()
        .drop("shape")
    )
