"""Machine learning queries over the model collection."""

from pyspark.sql import DataFrame, SparkSession

from boxmine.functions.boxes import extract_boxes
from boxmine.learning import anomalies, classifiers, clusters, embeddings, suggestions
from boxmine.sources.datasets import read_table


def model_size_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assemblies into eight clusters by size."""
    return clusters.model_size_clusters(read_table(spark, data_dir, "models"))


def component_name_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict names for unlabelled and held-out components from their geometry."""
    return classifiers.component_name_classifier(read_table(spark, data_dir, "models"))


def model_key_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict keys for unlabelled and held-out models from their geometry."""
    return classifiers.model_key_classifier(read_table(spark, data_dir, "models"))


def similar_pair_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether held-out requested pairs match, using a lightweight classifier."""
    return classifiers.similar_pair_classifier(
        read_table(spark, data_dir, "pair_requests"),
        read_table(spark, data_dir, "models"),
    )


def shape_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-dimensional shape embeddings whose distances reflect similarity."""
    return embeddings.shape_embeddings(read_table(spark, data_dir, "models"))


def unusual_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all models by how anomalous they are, with the reason for each."""
    return anomalies.rank_anomalous_models(read_table(spark, data_dir, "models"))


def next_component_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the five most likely next components for each probe assembly."""
    probes = read_table(spark, data_dir, "probe_models")
    probe_boxes = probes.selectExpr("probe_id", f"{extract_boxes('RootNode')} AS boxes")
    return suggestions.next_component_suggestions(
        probe_boxes, read_table(spark, data_dir, "models")
    )
