"""Batch queries over the feed of collector messages."""

from pyspark.sql import DataFrame, SparkSession

from boxmine.operators import backtest, feed
from boxmine.operators.checkpoints import scratch_path
from boxmine.operators.collection import KEY_VALUE, N_COMPONENTS, VOLUME_MM3
from boxmine.operators.weights import ShapeGraph
from boxmine.plans.ingest import Collection, import_documents, merge_feed
from boxmine.plans.refresh import Recommender, SourceSync
from boxmine.queries.publishing import publish_and_read_back
from boxmine.sources.datasets import read_table
from boxmine.sources.documents import read_message_files, write_message_files


def import_model_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid documents, quarantine invalid ones, and return the status of each message."""
    messages = read_table(spark, data_dir, "model_feed")
    documents, quarantine = import_documents(messages, scratch_path(spark, "import"))
    accepted = documents.read().selectExpr(
        "message_id",
        "'accepted' AS status",
        "_id AS model_id",
        KEY_VALUE,
        N_COMPONENTS,
        VOLUME_MM3,
    )
    rejected = quarantine.read().select("message_id", "status")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def merge_feed_into_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each incoming document and return the updated collection."""
    collection = Collection(spark, scratch_path(spark, "collection"))
    collection.load(read_table(spark, data_dir, "models"))
    merge_feed(read_table(spark, data_dir, "model_feed"), collection)
    return collection.documents.read().selectExpr(
        "_id AS model_id", "action", "message_id", KEY_VALUE, N_COMPONENTS, VOLUME_MM3
    )


def recommend_from_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mining job end to end from a spool directory of raw JSON messages."""
    path = scratch_path(spark, "spool")
    write_message_files(read_table(spark, data_dir, "model_feed"), f"{path}/messages")
    collection = Collection(spark, f"{path}/collection")
    merge_feed(read_message_files(spark, f"{path}/messages"), collection)
    models = collection.documents.read()
    lineage = models.selectExpr("_id AS model_id", "message_id")
    return lineage.join(publish_and_read_back(models), "model_id")


def refresh_weights_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine stored models, refresh weights and lists from the feed, and return weight changes."""
    recommender = Recommender(spark, scratch_path(spark, "recommender"))
    recommender.load(read_table(spark, data_dir, "models"))
    return recommender.refresh(read_table(spark, data_dir, "model_feed"))


def roll_back_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish with the feed merged, roll back to the stored models, and return weight changes."""
    path = scratch_path(spark, "rollback")
    models = read_table(spark, data_dir, "models")
    collection = Collection(spark, f"{path}/source")
    collection.load(models)
    merge_feed(read_table(spark, data_dir, "model_feed"), collection)
    source_sync = SourceSync(spark, f"{path}/state")
    source_sync.sync(collection.documents.read())
    return source_sync.sync(models)


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rank of each new model's first match in its key's recommendation list."""
    models = read_table(spark, data_dir, "models")
    accepted = feed.filter_accepted_documents(read_table(spark, data_dir, "model_feed"))
    latest = feed.get_latest_versions(accepted.withColumnRenamed("model_id", "_id"))
    return backtest.recommendation_backtest(
        ShapeGraph(models), latest.join(models, "_id", "anti")
    )


def model_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's version history, with the changes between consecutive versions."""
    accepted = feed.filter_accepted_documents(read_table(spark, data_dir, "model_feed"))
    return feed.model_revision_history(accepted)
