"""Streaming jobs that consume the collector message feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boxmine.functions.sql import exprs
from boxmine.operators.collection import N_COMPONENTS, VOLUME_MM3
from boxmine.operators.feed import (
    IS_ACCEPTED,
    filter_accepted_documents,
    parse_messages,
)
from boxmine.operators.probes import match_probes
from boxmine.operators.shapes import with_shape
from boxmine.plans.ingest import Collection, as_initial_versions, validate_feed
from boxmine.plans.refresh import Recommender
from boxmine.plans.weight_index import WeightIndex, to_shape_versions
from boxmine.rules import DEFAULT_RULE, MatchRule
from boxmine.sources.tables import Table
from boxmine.streaming.batches import for_each_batch


def version_log_table(spark: SparkSession, path: str) -> Table:
    """Return the table in which ``upsert_models`` logs every accepted version."""
    return Table(
        spark, path, "_id string, message_id bigint, sent_at timestamp", ["message_id"]
    )


def upsert_models(
    feed: DataFrame,
    collection: Collection,
    version_log: Table,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each model's latest version into a collection, and quarantine rejected messages."""

    def upsert_batch(messages: DataFrame, _label: str) -> None:
        collection.merge(messages)
        version_log.upsert(messages.where(IS_ACCEPTED).dropDuplicates(["message_id"]))

    return for_each_batch(validate_feed(feed), upsert_batch, checkpoint, interval)


def track_weights(
    feed: DataFrame,
    models: DataFrame,
    index: WeightIndex,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Initialize the weight index from ``models`` if needed, then update it per micro-batch."""

    def update_weights(versions: DataFrame, _label: str) -> None:
        index.apply(versions)

    if not index.exists():
        index.apply(to_shape_versions(as_initial_versions(models)))
    accepted = validate_feed(feed).where(IS_ACCEPTED)
    return for_each_batch(
        to_shape_versions(accepted), update_weights, checkpoint, interval
    )


def track_lists(
    feed: DataFrame,
    models: DataFrame,
    recommender: Recommender,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Initialize the lists from ``models``, then republish those changed by each micro-batch."""

    def update_lists(messages: DataFrame, _label: str) -> None:
        recommender.merge(messages)

    recommender.load(models)
    return for_each_batch(validate_feed(feed), update_lists, checkpoint, interval)


def alert_table(spark: SparkSession, path: str) -> Table:
    """Return the table that ``raise_alerts`` appends to."""
    schema = "message_id bigint, probe_id bigint, model_id string, sender string, similarity double"
    return Table(spark, path, schema)


def raise_alerts(
    feed: DataFrame,
    probes: DataFrame,
    alerts: Table,
    checkpoint: str,
    rule: MatchRule = DEFAULT_RULE,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert for each match between an incoming model version and a probe assembly."""

    def append_alerts(documents: DataFrame, label: str) -> None:
        alerts.append(match_probes(probes, documents, rule), label)

    shapes = with_shape(
        filter_accepted_documents(feed), "message_id", "model_id", "sender"
    )
    return for_each_batch(
        shapes.dropDuplicates(["message_id"]), append_alerts, checkpoint, interval
    )


def intake_table(spark: SparkSession, path: str) -> Table:
    """Return the hourly metrics table that ``track_intake`` maintains."""
    metrics = ("n_messages", "n_rejected", "n_late", "n_components", "volume_mm3")
    schema = ", ".join(
        ["hour_start timestamp", *(f"{name} bigint" for name in metrics)]
    )
    return Table(spark, path, schema, key=["hour_start"])


def track_intake(
    feed: DataFrame,
    hourly_metrics: Table,
    checkpoint: str,
    late_seconds: int = 600,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate counts and volume by UTC hour of ``sent_at``. Late messages update their window."""
    delay = "unix_micros(received_at) - unix_micros(sent_at)"
    totals = (
        parse_messages(feed)
        .selectExpr(
            "message_id",
            "sent_at",
            "status",
            f"{delay} > {late_seconds * 1_000_000} AS is_late",
            N_COMPONENTS,
            VOLUME_MM3,
        )
        .dropDuplicates(["message_id"])
        .groupBy(*exprs("window(sent_at, '1 hour').start AS hour_start"))
        .agg(
            *exprs(
                "count(*) AS n_messages",
                f"count_if(NOT {IS_ACCEPTED}) AS n_rejected",
                "count_if(is_late) AS n_late",
                "sum(n_components) AS n_components",
                "sum(volume_mm3) AS volume_mm3",
            )
        )
    )

    def upsert_totals(updated_totals: DataFrame, label: str) -> None:
        hourly_metrics.upsert(updated_totals, label=label)

    return for_each_batch(
        totals, upsert_totals, checkpoint, interval, output_mode="update"
    )
