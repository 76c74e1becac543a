"""Streaming jobs driven by the trigger topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boxmine.operators.checkpoints import stage
from boxmine.operators.feed import filter_accepted_documents
from boxmine.operators.timelines import (
    epoch_day,
    days_between,
    flag_followed_within,
    merge_bursts_across_days,
    merge_bursts,
    aggregate_time_slots,
)
from boxmine.plans.ingest import validate_feed
from boxmine.plans.mining import mine
from boxmine.plans.refresh import Recommender, SourceSync
from boxmine.rules import DEFAULT_RULE, MatchRule
from boxmine.sources.list_store import ListSink
from boxmine.sources.tables import Table
from boxmine.sources.topics import TRIGGER_TOPIC, decode_messages, topic_stream
from boxmine.streaming.batches import for_each_batch, start

_SPANS_SCHEMA = (
    "key_text string, day int, first_at timestamp, last_at timestamp, n_messages bigint"
)


def write_topic_to_parquet(
    records: DataFrame,
    path: str,
    checkpoint: str,
    topic: str = TRIGGER_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Decode the topic's messages and append them to a Parquet directory exactly once."""
    writer = (
        topic_stream(records, topic)
        .writeStream.format("parquet")
        .option("path", str(path))
    )
    return start(writer, checkpoint, interval)


def triggered_refresh(
    records: DataFrame,
    load_models: Callable[[], DataFrame],
    destination: ListSink,
    checkpoint: str,
    topic: str = TRIGGER_TOPIC,
    rule: MatchRule = DEFAULT_RULE,
    interval: str | None = None,
) -> StreamingQuery:
    """Mine the current models and overwrite the lists once per micro-batch containing a trigger."""

    def refresh(_triggers: DataFrame, _batch_label: str) -> None:
        mine(load_models(), destination, rule)

    return for_each_batch(
        _select_triggers(records, topic), refresh, checkpoint, interval
    )


def triggered_sync(
    records: DataFrame,
    load_models: Callable[[], DataFrame],
    follower: SourceSync,
    checkpoint: str,
    topic: str = TRIGGER_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Like ``triggered_refresh``, but score and republish only the changes since the last sync."""

    def sync(_triggers: DataFrame, _batch_label: str) -> None:
        follower.sync(load_models())

    return for_each_batch(_select_triggers(records, topic), sync, checkpoint, interval)


def publish_on_trigger(
    feed: DataFrame,
    models: DataFrame,
    recommender: Recommender,
    checkpoint: str,
    records: DataFrame,
    topic: str = TRIGGER_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Score documents on arrival, but defer republishing stale lists until a trigger arrives.

    A trigger applies to the documents in its own micro-batch and all earlier ones.
    """

    def process_batch(batch: DataFrame, _batch_label: str) -> None:
        messages = batch.where("status IS NOT NULL")
        if not messages.isEmpty():
            recommender.merge(messages, defer=True)
        if not batch.where("status IS NULL").isEmpty():
            recommender.publish()

    recommender.load(models)
    events = validate_feed(feed).unionByName(
        _select_triggers(records, topic), allowMissingColumns=True
    )
    return for_each_batch(events, process_batch, checkpoint, interval)


def _select_triggers(records: DataFrame, topic: str) -> DataFrame:
    return decode_messages(records, topic).select("topic_partition")


class BurstStore:
    """Stores each sender's message bursts (sessions split by an inactivity gap), open or closed.

    Bursts are split at midnight and partitioned by day, so a micro-batch reads and writes only
    the (sender, day) keys it contains.
    """

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 300):
        self._daily = Table(
            spark, path, _SPANS_SCHEMA, ["key_text", "day"], partition="day"
        )
        self._gap = gap_seconds

    def read(self) -> DataFrame:
        """Return ``key_text, first_at, last_at, n_messages`` per burst, merged across days."""
        return merge_bursts_across_days(self._daily.read(), self._gap)

    def extend(self, messages: DataFrame, batch_label: str = "") -> None:
        """Merge in new ``key_text, sent_at`` messages. A late message can bridge two bursts."""
        key_columns = self._daily.key
        slots = aggregate_time_slots(messages, self._gap)
        spans = self._daily.read_keys(slots.select(key_columns).distinct()).unionByName(
            slots
        )
        self._daily.upsert(
            merge_bursts(spans, self._gap, key_columns), label=batch_label
        )


def track_bursts(
    records: DataFrame,
    burst_store: BurstStore,
    checkpoint: str,
    topic: str = TRIGGER_TOPIC,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each sender's triggers into bursts and upsert them into the store."""
    keyed_messages = (
        topic_stream(records, topic)
        .where("key_text IS NOT NULL")
        .select("key_text", "sent_at")
    )
    return for_each_batch(keyed_messages, burst_store.extend, checkpoint, interval)


def untriggered_table(spark: SparkSession, path: str) -> Table:
    """Return the table maintained by ``track_untriggered``, partitioned by the ``day`` sent."""
    schema = (
        "message_id bigint, model_id string, sender string, sent_at timestamp, day int"
    )
    return Table(spark, path, schema, ["message_id", "day"], partition="day")


def track_untriggered(
    feed: DataFrame,
    records: DataFrame,
    pending_table: Table,
    checkpoint: str,
    topic: str = TRIGGER_TOPIC,
    window_seconds: int = 600,
    interval: str | None = None,
) -> StreamingQuery:
    """Track accepted uploads not followed by a trigger from the same sender within the window.

    A stream-stream outer join would need watermarks and drop late rows. Instead, an upload is
    inserted immediately and deleted when its trigger arrives, however late. New uploads are matched
    to stored triggers, and new triggers to pending uploads, in the relevant day partitions only.
    """
    trigger_table = Table(
        pending_table.spark, f"{checkpoint}/triggers", _SPANS_SCHEMA, partition="day"
    )
    window = f"INTERVAL {window_seconds} SECONDS"

    def reconcile(batch: DataFrame, batch_label: str) -> None:
        new_slots = stage(
            aggregate_time_slots(batch.where("message_id IS NULL"), window_seconds)
        )
        trigger_table.append(new_slots, batch_label)

        new_uploads = batch.where("message_id IS NOT NULL").distinct()
        stored_slots = trigger_table.read_keys(
            days_between(new_uploads, "sent_at", f"sent_at + {window}")
        )
        unmatched = (
            flag_followed_within(
                new_uploads, stored_slots, window_seconds, "is_covered"
            )
            .where("NOT is_covered")
            .selectExpr("*", "key_text AS sender", f"{epoch_day('sent_at')} AS day")
        )

        days = days_between(new_slots, f"first_at - {window}", "last_at")
        pending = pending_table.read_keys(days).withColumnRenamed("sender", "key_text")
        matched = flag_followed_within(
            pending, new_slots, window_seconds, "is_covered"
        ).where("is_covered")
        pending_table.upsert(unmatched, removed=matched, label=batch_label)

    uploads = filter_accepted_documents(feed).selectExpr(
        "message_id", "model_id", "sender AS key_text", "sent_at"
    )
    triggers = decode_messages(records, topic).select("key_text", "sent_at").dropna()
    events = uploads.unionByName(triggers, allowMissingColumns=True)
    return for_each_batch(events, reconcile, checkpoint, interval)
