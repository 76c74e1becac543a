"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from boxmine.operators.checkpoints import scratch_path
from boxmine.operators.collection import KEY_VALUE, VOLUME_MM3
from boxmine.plans.ingest import Collection
from boxmine.plans.refresh import Recommender
from boxmine.plans.weight_index import WeightIndex
from boxmine.sources.datasets import read_table, stream_table
from boxmine.sources.list_store import ListStore
from boxmine.sources.topics import topic_stream
from boxmine.streaming import documents, triggers


def stream_order_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trigger topic's messages, deduplicated and decoded as text."""
    records = stream_table(spark, data_dir, "topic_messages")
    path = scratch_path(spark, "topic")
    triggers.write_topic_to_parquet(
        records, path, _checkpoint_path(spark)
    ).awaitTermination()
    return spark.read.schema(topic_stream(records).schema).parquet(path)


def stream_triggered_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the mining job for each micro-batch of triggers and return the final lists."""
    store = ListStore(spark, scratch_path(spark, "lists"))
    triggers.triggered_refresh(
        stream_table(spark, data_dir, "topic_messages"),
        lambda: read_table(spark, data_dir, "models"),
        store,
        _checkpoint_path(spark),
    ).awaitTermination()
    return store.read().drop("entry_no")


def stream_trigger_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sender's closely spaced triggers into sessions (bursts)."""
    burst_store = triggers.BurstStore(spark, scratch_path(spark, "bursts"))
    records = stream_table(spark, data_dir, "topic_messages")
    triggers.track_bursts(
        records, burst_store, _checkpoint_path(spark)
    ).awaitTermination()
    return burst_store.read()


def stream_untriggered_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads with no refresh trigger from the same sender within ten minutes."""
    untriggered_table = triggers.untriggered_table(
        spark, scratch_path(spark, "untriggered")
    )
    triggers.track_untriggered(
        stream_table(spark, data_dir, "model_feed"),
        stream_table(spark, data_dir, "topic_messages"),
        untriggered_table,
        _checkpoint_path(spark),
    ).awaitTermination()
    return untriggered_table.read().drop("day")


def stream_model_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed documents into a new collection and return models with version counts."""
    collection = Collection(spark, scratch_path(spark, "collection"))
    versions = documents.version_log_table(spark, scratch_path(spark, "versions"))
    feed = stream_table(spark, data_dir, "model_feed")
    documents.upsert_models(
        feed, collection, versions, _checkpoint_path(spark)
    ).awaitTermination()
    current_models = collection.documents.read().selectExpr(
        "_id AS model_id", "message_id", "sent_at", KEY_VALUE, VOLUME_MM3
    )
    version_counts = (
        versions.read().groupBy("_id").count().toDF("model_id", "n_versions")
    )
    return current_models.join(version_counts, "model_id").select(
        "model_id", "message_id", "sent_at", "n_versions", "key_value", "volume_mm3"
    )


def stream_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new and updated models into the collection and return the positive weights."""
    index = WeightIndex(spark, scratch_path(spark, "weights"))
    documents.track_weights(
        stream_table(spark, data_dir, "model_feed"),
        read_table(spark, data_dir, "models"),
        index,
        _checkpoint_path(spark),
    ).awaitTermination()
    positive_weights = index.weights().where("weight > 0")
    return positive_weights.selectExpr("_id AS model_id", "key_value", "weight")


def stream_published_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new and updated models into the collection and return the published lists."""
    recommender = Recommender(spark, scratch_path(spark, "recommender"))
    documents.track_lists(
        stream_table(spark, data_dir, "model_feed"),
        read_table(spark, data_dir, "models"),
        recommender,
        _checkpoint_path(spark),
    ).awaitTermination()
    return recommender.lists.read().drop("entry_no")


def stream_probe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming documents that match a probe assembly."""
    alert_table = documents.alert_table(spark, scratch_path(spark, "alerts"))
    documents.raise_alerts(
        stream_table(spark, data_dir, "model_feed"),
        read_table(spark, data_dir, "probe_models"),
        alert_table,
        _checkpoint_path(spark),
    ).awaitTermination()
    return alert_table.read()


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly ingestion metrics: geometry received and rejected or late message counts."""
    intake_table = documents.intake_table(spark, scratch_path(spark, "intake"))
    feed = stream_table(spark, data_dir, "model_feed")
    documents.track_intake(
        feed, intake_table, _checkpoint_path(spark)
    ).awaitTermination()
    return intake_table.read()


def _checkpoint_path(spark: SparkSession) -> str:
    return scratch_path(spark, "stream")
