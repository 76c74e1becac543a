"""Queries that publish and maintain recommendation lists."""

from pyspark.sql import DataFrame, SparkSession

from boxmine.operators import lists, recommendations
from boxmine.operators.checkpoints import scratch_path
from boxmine.plans.maintenance import compact_lists
from boxmine.plans.mining import mine
from boxmine.rules import DEFAULT_RULE, LEGACY_RULE, MatchRule
from boxmine.sources.datasets import read_table
from boxmine.sources.list_store import ListStore


def recommend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mining job end to end and return the published recommendations."""
    return publish_and_read_back(read_table(spark, data_dir, "models"))


def recommend_models_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mining job with only 0 and 180 degree rotations, excluding equal-volume matches."""
    return publish_and_read_back(read_table(spark, data_dir, "models"), LEGACY_RULE)


def recommendation_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the mining job, returning its entries without publishing them."""
    return recommendations.recommend_models(read_table(spark, data_dir, "models"))


def publish_lists_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append recommendations to the existing lists and return the store's contents."""
    store = _load_existing_store(spark, data_dir)
    mine(read_table(spark, data_dir, "models"), store, mode="append")
    return store.read()


def publish_lists_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the job's own lists with recommendations and return the store's contents."""
    store = _load_existing_store(spark, data_dir)
    mine(read_table(spark, data_dir, "models"), store, mode="replace")
    return store.read()


def read_published_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the published entries into a table, flagging malformed ones."""
    return lists.read_published_lists(read_table(spark, data_dir, "store_entries"))


def compact_published_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and malformed entries and return the compacted lists."""
    compacted = compact_lists(
        _load_existing_store(spark, data_dir), scratch_path(spark, "quarantine")
    )
    return compacted.select(
        "entry_no", "list_key", "list_index", "weight", "n_merged", "payload"
    )


def audit_published_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published entries with the current collection."""
    return lists.audit_published_lists(
        read_table(spark, data_dir, "store_entries"),
        read_table(spark, data_dir, "models"),
    )


def publish_and_read_back(
    models: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Publish recommendations to a new store and return ``model_id, list_key, weight, payload``."""
    store = ListStore(models.sparkSession, scratch_path(models.sparkSession, "lists"))
    mine(models, store, rule)
    return store.read().select("model_id", "list_key", "weight", "payload")


def _load_existing_store(spark: SparkSession, data_dir: str) -> ListStore:
    store = ListStore(spark, scratch_path(spark, "lists"))
    store.take_over(read_table(spark, data_dir, "store_entries"))
    return store
