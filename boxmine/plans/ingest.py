"""Ingest collector messages into a model collection and quarantine the invalid ones."""

from pyspark.sql import DataFrame, SparkSession

from boxmine import schema
from boxmine.operators.checkpoints import stage
from boxmine.operators.feed import (
    IS_ACCEPTED,
    get_latest_versions,
    filter_newer_versions,
    parse_messages,
)
from boxmine.sources.lookups import LookupTable
from boxmine.sources.tables import Table

QUARANTINE_SCHEMA = f"{schema.FEED}, status string"
VERSIONS_SCHEMA = f"{schema.MODELS}, message_id bigint, sent_at timestamp"


def validate_feed(feed: DataFrame) -> DataFrame:
    """Parse messages, renaming ``model_id`` to ``_id``. Only rejected messages keep their body."""
    return parse_messages(feed).selectExpr(
        "* EXCEPT (model_id, body)",
        "model_id AS _id",
        f"IF({IS_ACCEPTED}, NULL, body) AS body",
    )


def as_initial_versions(models: DataFrame) -> DataFrame:
    """Add null version columns to stored models, so that any message supersedes them."""
    return models.selectExpr(
        "_id", "RootNode", "bigint(NULL) AS message_id", "timestamp(NULL) AS sent_at"
    )


def import_documents(feed: DataFrame, path: str) -> tuple[Table, Table]:
    """Store accepted versions as nested documents; return the document and quarantine tables."""
    documents = Table(feed.sparkSession, f"{path}/documents", VERSIONS_SCHEMA)
    quarantine = Table(feed.sparkSession, f"{path}/quarantine", QUARANTINE_SCHEMA)
    messages = stage(validate_feed(feed.dropDuplicates(["message_id"])))
    quarantine.replace(messages.where(f"NOT {IS_ACCEPTED}"))
    documents.replace(messages.where(IS_ACCEPTED))
    return documents, quarantine


class Collection:
    """The current version of every model.

    Attributes:
        documents: ``_id`` and ``RootNode``, the ``message_id`` and ``sent_at`` of that version, and
            ``action``: whether the model was ``kept`` as loaded, ``replaced`` or ``inserted``.
        quarantine: The rejected messages with their ``status``.
    """

    def __init__(self, spark: SparkSession, path: str):
        columns = f"{VERSIONS_SCHEMA}, action string"
        self.documents = LookupTable(spark, f"{path}/documents", columns, ["_id"])
        self.quarantine = Table(
            spark, f"{path}/quarantine", QUARANTINE_SCHEMA, ["message_id"]
        )

    def load(self, models: DataFrame) -> None:
        """Run the initial load from stored models, unless the collection already exists."""
        if not self.documents.exists():
            initial_versions = as_initial_versions(models.dropDuplicates(["_id"]))
            self.documents.upsert(initial_versions.selectExpr("*", "'kept' AS action"))

    def find(self, ids: DataFrame) -> DataFrame:
        """Look up documents by a single column of ids. Very large lookups may return a superset."""
        return self.documents.read(self.documents.owners(ids))

    def merge(self, messages: DataFrame) -> None:
        """Idempotently upsert staged ``validate_feed`` output. Order and batching do not matter."""
        self.quarantine.upsert(
            messages.where(f"NOT {IS_ACCEPTED}").dropDuplicates(["message_id"])
        )
        accepted = messages.where(IS_ACCEPTED).select(
            "_id", "RootNode", "message_id", "sent_at"
        )
        action_expr = "IF(stored.action IN ('kept', 'replaced'), 'replaced', 'inserted') AS action"
        stored = self.find(accepted.select("_id")).drop("RootNode")
        changed = filter_newer_versions(get_latest_versions(accepted), stored)
        self.documents.upsert(changed.selectExpr("* EXCEPT (stored)", action_expr))


def merge_feed(feed: DataFrame, collection: Collection) -> DataFrame:
    """Merge raw messages into the collection, and return the accepted ones."""
    messages = stage(validate_feed(feed))
    collection.merge(messages)
    return messages.where(IS_ACCEPTED)
