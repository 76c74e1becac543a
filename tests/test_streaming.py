"""Streaming results match a single batch run, even after a mid-batch failure and restart."""

import pytest

from boxmine.plans.ingest import Collection
from boxmine.plans.weight_index import WeightIndex
from boxmine.sources.datasets import read_table, stream_table
from boxmine.sources.list_store import ListStore
from boxmine.streaming import documents, triggers
from tests.support import awkward
from tests.support.builders import add_file, make_topic_record, root
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import streams
from tests.support.stops import fail_before_commit


class MessageReplay:
    """Replay the edge-case messages in two interleaved halves, many of them late or duplicated."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.checkpoint = str(folder / "checkpoint")
        self.output = str(folder / "output")

    def stream(self, name):
        return stream_table(self.spark, self.folder, name, files_per_batch=1)

    def run(self, start_query, stop_at_commit=1):
        self.arrive(0)
        start_query().awaitTermination()
        self.arrive(1)
        if stop_at_commit:
            with fail_before_commit(stop_at_commit):
                start_query().awaitTermination()
        start_query().awaitTermination()

    def arrive(self, batch_index):
        for name in ("model_feed", "topic_messages"):
            rows = awkward.generate_tables()[name]
            add_file(self.folder, name, rows[batch_index::2] + rows[::7])


@pytest.fixture
def replay(spark, tmp_path):
    return MessageReplay(spark, tmp_path)


def test_topic_messages_are_delivered_exactly_once(spark, replay, awkward_data):
    def start_query():
        records = replay.stream("topic_messages")
        return triggers.write_topic_to_parquet(
            records, replay.output, replay.checkpoint
        )

    replay.run(start_query, stop_at_commit=None)
    delivered = spark.read.parquet(replay.output)
    assert_same_rows(collect_rows(delivered), streams.stream_order_topic(awkward_data))


def test_late_messages_are_merged_into_bursts(spark, replay, awkward_data):
    bursts = triggers.BurstStore(spark, replay.output)

    def start_query():
        return triggers.track_bursts(
            replay.stream("topic_messages"), bursts, replay.checkpoint
        )

    replay.run(start_query)
    assert_same_rows(
        collect_rows(bursts.read()), streams.stream_trigger_bursts(awkward_data)
    )


def test_triggers_match_uploads_from_earlier_and_later_batches(
    spark, replay, awkward_data
):
    untriggered = triggers.untriggered_table(spark, replay.output)

    def start_query():
        inputs = replay.stream("model_feed"), replay.stream("topic_messages")
        return triggers.track_untriggered(*inputs, untriggered, replay.checkpoint)

    replay.run(start_query, stop_at_commit=2)
    actual = collect_rows(untriggered.read().drop("day"))
    assert_same_rows(actual, streams.stream_untriggered_uploads(awkward_data))


def test_late_messages_update_their_hourly_window(spark, replay, awkward_data):
    hourly_intake = documents.intake_table(spark, replay.output)

    def start_query():
        return documents.track_intake(
            replay.stream("model_feed"), hourly_intake, replay.checkpoint
        )

    replay.run(start_query)
    assert_same_rows(
        collect_rows(hourly_intake.read()), streams.stream_hourly_intake(awkward_data)
    )


def test_running_stream_with_rocksdb_state_ingests_new_files(
    spark, replay, awkward_data
):
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    hourly_intake = documents.intake_table(spark, replay.output)
    replay.arrive(0)
    feed = replay.stream("model_feed")
    query = documents.track_intake(
        feed, hourly_intake, replay.checkpoint, interval="1 second"
    )
    try:
        query.processAllAvailable()
        replay.arrive(1)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(
        collect_rows(hourly_intake.read()), streams.stream_hourly_intake(awkward_data)
    )


def test_older_versions_never_overwrite_newer_ones(spark, replay, awkward_data):
    collection = Collection(spark, replay.output)
    versions = documents.version_log_table(spark, f"{replay.output}/versions")

    def start_query():
        feed = replay.stream("model_feed")
        return documents.upsert_models(feed, collection, versions, replay.checkpoint)

    replay.run(start_query, stop_at_commit=3)
    stored = collection.documents.read().select("_id", "RootNode")
    assert_same_rows(collect_rows(stored), awkward_data.fed.roots.items())
    n_accepted = len(awkward_data.accepted)
    assert versions.read().count() == n_accepted
    assert (
        collection.quarantine.read().count() == len(awkward_data.messages) - n_accepted
    )


def test_revisions_retract_weight_from_previous_versions(spark, replay, awkward_data):
    index = WeightIndex(spark, replay.output)
    models = read_table(spark, awkward_data.folder, "models")

    def start_query():
        feed = replay.stream("model_feed")
        return documents.track_weights(feed, models, index, replay.checkpoint)

    replay.run(start_query)
    weights = index.weights().select("_id", "weight")
    assert_same_rows(collect_rows(weights), awkward_data.merged.weights().items())


def test_alerts_are_raised_exactly_once(spark, replay, awkward_data):
    alerts = documents.alert_table(spark, replay.output)
    probes = read_table(spark, awkward_data.folder, "probe_models")

    def start_query():
        feed = replay.stream("model_feed")
        return documents.raise_alerts(feed, probes, alerts, replay.checkpoint)

    replay.run(start_query)
    assert_same_rows(
        collect_rows(alerts.read()), streams.stream_probe_alerts(awkward_data)
    )


def test_refresh_runs_only_on_new_triggers_and_reads_current_collection(spark, replay):
    store = ListStore(spark, replay.output)
    cube = root(1, awkward.CUBE)

    def run_and_get_weights():
        triggers.triggered_refresh(
            replay.stream("topic_messages"),
            lambda: read_table(spark, replay.folder, "models"),
            store,
            replay.checkpoint,
        ).awaitTermination()
        return sorted(collect_rows(store.read().select("model_id", "weight")))

    add_file(replay.folder, "models", [("a", cube), ("b", cube)])
    add_file(replay.folder, "topic_messages", [make_topic_record(0, 0, topic="Order")])
    assert run_and_get_weights() == []
    add_file(
        replay.folder, "topic_messages", [make_topic_record(1, 0, key=None, value=None)]
    )
    assert run_and_get_weights() == [("a", 1), ("b", 1)]
    add_file(replay.folder, "models", [("c", cube)])
    assert run_and_get_weights() == [("a", 1), ("b", 1)]
    add_file(
        replay.folder,
        "topic_messages",
        [make_topic_record(2, 0), make_topic_record(3, 0)],
    )
    assert run_and_get_weights() == [("a", 2), ("b", 2), ("c", 2)]
