"""Document-level queries."""

from pyspark.sql import DataFrame, SparkSession

from boxmine.operators import collection
from boxmine.operators.checkpoints import scratch_path
from boxmine.operators.collection import KEY_VALUE, N_COMPONENTS, VOLUME_MM3
from boxmine.plans import maintenance
from boxmine.sources import documents
from boxmine.sources.datasets import read_table

KEY_PROFILE = """
    SELECT key_value,
           count(*) AS n_models,
           sum(size(flags)) AS n_components,
           max(size(flags)) AS max_components,
           sum(size(filter(flags, flag -> flag))) AS n_set
    FROM (
        SELECT RootNode.KeyValue AS key_value,
               coalesce(RootNode.ChildNode.IsSet.set, array()) AS flags
        FROM model_collection
    )
    GROUP BY key_value
"""


def model_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored row, including duplicates, with its key and component count."""
    models = documents.model_scan(spark, "parquet", f"{data_dir}/models.parquet")
    return models.selectExpr("_id AS model_id", KEY_VALUE, N_COMPONENTS)


def model_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count models and components per key, using SQL on a view of the nested collection."""
    models = read_table(spark, data_dir, "models")
    return collection.model_sql(models, KEY_PROFILE, view="model_collection")


def model_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the deduplicated documents, and return the number of copies of each."""
    models = read_table(spark, data_dir, "models")
    deduplicated = maintenance.deduplicate(models, scratch_path(spark, "distinct"))
    return deduplicated.selectExpr(
        "_id AS model_id", KEY_VALUE, N_COMPONENTS, "n_copies"
    )


def model_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and the distinct models."""
    return collection.model_count(read_table(spark, data_dir, "models"))


def model_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's two lists of corners, as stored."""
    return collection.model_corners(read_table(spark, data_dir, "models"))


def model_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's root node as JSON."""
    return collection.model_json(read_table(spark, data_dir, "models"))


def validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's defects, and quarantine models that can never be recommended."""
    models = read_table(spark, data_dir, "models")
    return maintenance.quarantine_unusable(models, scratch_path(spark, "quarantine"))


def harmonise_component_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name each component by majority vote across copies of its assembly; report the changes."""
    models = read_table(spark, data_dir, "models")
    return maintenance.harmonise_names(models, scratch_path(spark, "harmonised"))


def export_models_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collection to JSON files, and summarise the documents read back from them."""
    path = scratch_path(spark, "export")
    documents.write_model_files(read_table(spark, data_dir, "models"), path)
    return documents.model_scan(spark, "json", path).selectExpr(
        "_id AS model_id",
        KEY_VALUE,
        N_COMPONENTS,
        VOLUME_MM3,
        "to_json(RootNode) AS total_json",
    )
