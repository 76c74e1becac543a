"""Queries that compare the whole collection with itself, or with probe assemblies."""

from pyspark.sql import DataFrame, SparkSession

from boxmine.operators import (
    estimates,
    families,
    keys,
    matching,
    probes,
    recommendations,
    shapes,
    subassemblies,
    weights,
)
from boxmine.operators.weights import ShapeGraph
from boxmine.rules import MatchRule
from boxmine.sources.datasets import read_table

# Suggested alternatives use a lower similarity threshold than the default match rule.
ALTERNATIVES_RULE = MatchRule(threshold=0.7)


def shape_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct shapes and their occurrence counts."""
    return shapes.shape_catalog(read_table(spark, data_dir, "models"))


def congruent_model_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one representative to models identical up to translation and 90-degree rotation."""
    return shapes.congruent_model_groups(read_table(spark, data_dir, "models"))


def subassembly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete occurrences of assemblies in larger ones, and flag direct containment."""
    return subassemblies.subassembly_usage(read_table(spark, data_dir, "models"))


def approx_distinct_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct shapes per key."""
    return shapes.approx_distinct_shapes(read_table(spark, data_dir, "models"))


def candidate_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates each model would have in an all-pairs comparison."""
    return weights.candidate_pair_counts(read_table(spark, data_dir, "models"))


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered candidate shape pairs left after pruning those that cannot match."""
    distinct_shapes = shapes.collection_shapes(read_table(spark, data_dir, "models"))
    return matching.candidate_pairs(distinct_shapes).selectExpr(
        "shape_id_a AS shape_a",
        "shape_id_b AS shape_b",
        "volume_a AS volume_a_mm3",
        "volume_b AS volume_b_mm3",
        f"n_models_a * {weights.PARTNER_COUNT} AS n_model_pairs",
    )


def model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other models that match each model, omitting models with no matches."""
    return weights.model_weights(_load_shape_graph(spark, data_dir)).select(
        "model_id", "weight"
    )


def approx_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's weight, sampling its candidates when there are very many."""
    return estimates.approx_model_weights(_load_shape_graph(spark, data_dir))


def weights_within_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weight, counting only matches with the same key."""
    return weights.weights_within_key(read_table(spark, data_dir, "models"))


def similar_shape_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all ordered pairs of similar shapes."""
    return weights.similar_shape_pairs(read_table(spark, data_dir, "models"))


def approx_similar_shape_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ordered pairs of distinct similar shapes; the approximate search may miss a few."""
    return estimates.approx_similar_shape_pairs(read_table(spark, data_dir, "models"))


def nearest_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each shape."""
    return weights.nearest_shapes(
        read_table(spark, data_dir, "models"), ALTERNATIVES_RULE
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how matches, recommendations and lists vary with the similarity threshold."""
    return weights.threshold_sweep(read_table(spark, data_dir, "models"))


def self_mismatched_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shapes whose exact duplicates fail to match each other in the grid search."""
    return weights.self_mismatched_shapes(read_table(spark, data_dir, "models"))


def top_recommendations_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten distinct shapes by weight in each recommendation list."""
    return recommendations.top_recommendations_per_key(
        _load_shape_graph(spark, data_dir)
    )


def diverse_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates from each recommendation list."""
    return recommendations.diverse_recommendations(_load_shape_graph(spark, data_dir))


def related_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each key, return the five keys whose models most often match its models."""
    return keys.related_keys(_load_shape_graph(spark, data_dir))


def infer_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing keys by label propagation from similar models."""
    return keys.infer_missing_keys(_load_shape_graph(spark, data_dir))


def assembly_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group models into families, the connected components of the similarity graph."""
    return families.assembly_families(_load_shape_graph(spark, data_dir))


def assembly_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of closely related models around central shapes."""
    return families.assembly_communities(_load_shape_graph(spark, data_dir))


def model_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's PageRank in the similarity graph."""
    return families.model_centrality(_load_shape_graph(spark, data_dir))


def standard_shape_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select twenty shapes to cover as many models as possible."""
    return families.standard_shape_cover(_load_shape_graph(spark, data_dir))


def probe_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten shapes that best match each probe assembly."""
    return probes.probe_search(*_load_probes_and_models(spark, data_dir))


def probe_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each model to its most similar probe assembly."""
    return probes.probe_assignment(*_load_probes_and_models(spark, data_dir))


def probe_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent larger shapes that contain each probe assembly."""
    return probes.probe_completions(*_load_probes_and_models(spark, data_dir))


def _load_shape_graph(spark: SparkSession, data_dir: str) -> ShapeGraph:
    return ShapeGraph(read_table(spark, data_dir, "models"))


def _load_probes_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "probe_models"), read_table(
        spark, data_dir, "models"
    )
