"""Key analysis on the similarity graph: find related keys and infer missing ones."""

import itertools
from functools import reduce

from pyspark.sql import DataFrame

from boxmine.functions.sql import exprs
from boxmine.operators.checkpoints import materialize, stage, stage_and_count
from boxmine.operators.joins import Dimension, TiledJoin, lookup_join
from boxmine.operators.matching import Profiles, find_similar_shapes
from boxmine.operators.ranking import top_per_group
from boxmine.operators.weights import ShapeGraph

# ``related_keys`` first reads the top ``count * DEEPENING`` keys per shape, then multiplies the
# depth by the same factor on each iteration for the keys that are still unresolved.
DEEPENING = 8

# Maximum join fan-out (output rows per input row) at which reading the full rankings is cheaper.
SMALL_FAN_OUT = 20


def related_keys(graph: ShapeGraph, count: int = 5) -> DataFrame:
    """For each key, return the top ``count`` other keys by number of similar model pairs.

    A common shape appears under many keys, so enumerating all key pairs would be quadratic.
    Instead, the keys of matching models are ranked per shape, and each key aggregates only the top
    entries of its shapes' rankings. The depth grows only while an unseen key could still enter the
    result (the threshold algorithm of Fagin, Lotem and Naor), so the result is exact.
    """
    key_counts, n_unresolved = stage_and_count(graph.key_counts())
    neighbor_keys = key_counts.toDF("related_key", "shape_b", "count")
    neighbor_counts = Dimension(
        TiledJoin(
            materialize(graph.links.select("shape_a", "shape_b")),
            neighbor_keys,
            ["shape_b"],
        )
        .rows()
        .groupBy(*exprs("shape_a AS shape", "related_key"))
        .agg(*exprs("sum(count) AS n_partners")),
        ["shape", "related_key"],
    )
    unpruned_join = TiledJoin(key_counts, neighbor_counts.table, ["shape"])
    if unpruned_join.fan_out <= SMALL_FAN_OUT:
        return _rank_by_total(unpruned_join.rows(), count)
    resolved_dfs, depth = [], count
    while n_unresolved:
        depth *= DEEPENING
        order = ["n_partners DESC", "related_key"]
        top_keys = materialize(
            top_per_group(neighbor_counts.table, ["shape"], order, depth + 1, "place")
        )
        scanned = top_keys.where(f"place <= {depth}")
        first_unread = top_keys.where(f"place > {depth}")
        top_candidates = materialize(
            _rank_candidate_keys(key_counts, scanned, neighbor_counts, count)
        )
        unresolved = stage(
            _find_unresolved_keys(key_counts, first_unread, top_candidates, count)
        )
        resolved_dfs.append(top_candidates.join(unresolved, "key_value", "anti"))
        key_counts, n_unresolved = stage_and_count(
            key_counts.join(unresolved, "key_value", "semi")
        )
    return reduce(DataFrame.union, resolved_dfs)


def infer_missing_keys(graph: ShapeGraph) -> DataFrame:
    """Infer missing keys by label propagation, using the most common key among similar models.

    Keys inferred in one round vote in the next. Keyless models with the same shape have the same
    neighbors and are resolved together, and an unresolved shape can only receive votes from the
    previous round. The similarity search runs only for these shapes, not the whole collection.
    """
    keyless = graph.members.where("key_value IS NULL").drop("key_value")
    shapes = Profiles.of(graph.shapes.select("shape", "boxes", "volume"))
    keyless_shapes = shapes.subset(
        lambda df: df.join(keyless.groupBy("shape").count(), "shape")
    )
    links = find_similar_shapes(keyless_shapes, shapes, graph.rule)
    links = stage(links.selectExpr("shape_a", "shape_b", "count_a AS n_keyless"))
    votes = materialize(graph.key_counts().toDF("inferred_key", "shape_b", "votes"))
    round_results = []
    for round_no in itertools.count(1):
        vote_counts = (
            TiledJoin(links, votes, ["shape_b"])
            .rows()
            .groupBy("shape_a", "n_keyless", "inferred_key")
            .agg(*exprs("sum(votes) AS votes", f"{round_no} AS round_no"))
        )
        resolved, n_resolved = stage_and_count(
            top_per_group(
                vote_counts, ["shape_a"], ["votes DESC", "inferred_key"], 1, "place"
            )
        )
        round_results.append(
            resolved.selectExpr("shape_a AS shape", "inferred_key", "round_no", "votes")
        )
        links, n_links = stage_and_count(links.join(resolved, "shape_a", "anti"))
        if not n_resolved or not n_links:
            break
        votes = resolved.selectExpr(
            "inferred_key", "shape_a AS shape_b", "n_keyless AS votes"
        )
    return lookup_join(
        keyless, reduce(DataFrame.union, round_results), ["shape"], "left"
    ).drop("shape")


def _rank_candidate_keys(
    key_counts: DataFrame, top_keys: DataFrame, neighbor_counts: Dimension, count: int
) -> DataFrame:
    """For each key, rank the top keys of its shapes by their exact totals over all its shapes."""
    candidates = (
        TiledJoin(
            key_counts.drop("count"), top_keys.select("shape", "related_key"), ["shape"]
        )
        .rows()
        .select("key_value", "related_key")
    )
    candidate_shapes = TiledJoin(
        materialize(candidates.distinct()), key_counts, ["key_value"]
    ).rows()
    return _rank_by_total(neighbor_counts.attach(candidate_shapes), count)


def _rank_by_total(shape_counts: DataFrame, count: int) -> DataFrame:
    totals = (
        shape_counts.where("key_value != related_key")
        .groupBy("key_value", "related_key")
        .agg(*exprs("sum(count * n_partners) AS n_pairs"))
    )
    order = ["n_pairs DESC", "related_key"]
    return top_per_group(totals, ["key_value"], order, count, "key_rank").select(
        "key_value", "key_rank", "related_key", "n_pairs"
    )


def _find_unresolved_keys(
    key_counts: DataFrame,
    first_unread: DataFrame,
    top_candidates: DataFrame,
    count: int,
) -> DataFrame:
    """Return the keys whose lowest-ranked candidate could still be outranked by an unseen key.

    In each ranking, the first unread count is an upper bound for an unseen key. To reach that bound
    in every ranking, the unseen key must not sort before any of the first unread keys.
    """
    unseen_bounds = (
        lookup_join(key_counts, first_unread, ["shape"])
        .groupBy("key_value")
        .agg(
            *exprs(
                "sum(count * n_partners) AS most_pairs", "max(related_key) AS least_key"
            )
        )
    )
    is_resolved = (
        "n_pairs > most_pairs OR n_pairs = most_pairs AND related_key < least_key"
    )
    return (
        unseen_bounds.join(
            top_candidates.where(f"key_rank = {count}"), "key_value", "left"
        )
        .where(f"({is_resolved}) IS NOT TRUE")
        .select("key_value")
    )
