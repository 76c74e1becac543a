"""Tests that long streams handle late data and a restart without rewriting old partitions."""

import random

import pytest

from boxmine.plans.ingest import Collection
from boxmine.sources.datasets import stream_table
from boxmine.streaming import documents, triggers
from tests.support.builders import (
    START,
    add_file,
    body,
    make_message,
    make_topic_record,
    root,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import streams
from tests.support.files import track_written_files
from tests.support.plain_data import ReferenceDataset
from tests.support.stops import fail_before_commit

DAY = 86_400
FIRST_DAY = int(START.timestamp()) // DAY
N_BATCHES = 14


@pytest.fixture
def follow(spark, tmp_path):
    """Provide a job runner that streams events around two midnights, then one from a later day.

    The runner returns the reference dataset and the partitions written by the last batch.
    """
    rng = random.Random(11)
    input_dir = tmp_path / "input"

    def write_events(events):
        uploads = [
            make_message(n, body(f"m{n % 9}", root(n)), event_time - 200, sender=sender)
            for n, event_time, sender in events
        ]
        add_file(input_dir, "model_feed", uploads)
        trigger_records = [
            make_topic_record(n, event_time + n % 4 * 300, sender.encode())
            for n, event_time, sender in events
        ]
        add_file(input_dir, "topic_messages", trigger_records)

    def run_job(start_query):
        def read_stream(name):
            return stream_table(spark, input_dir, name, files_per_batch=1)

        events = [
            (
                n,
                DAY * (n % 2) + rng.randrange(-3000, 3000, 100),
                rng.choice(["a", "a", "b"]),
            )
            for n in range(6 * N_BATCHES)
        ]
        for batch in range(N_BATCHES):
            write_events(events[batch::N_BATCHES] + rng.sample(events, 1))
        with fail_before_commit(8):
            start_query(read_stream, f"{tmp_path}/output/checkpoint").awaitTermination()
        start_query(read_stream, f"{tmp_path}/output/checkpoint").awaitTermination()
        write_events([(999, 5.5 * DAY, "a")])
        with track_written_files(tmp_path / "output") as files:
            start_query(read_stream, f"{tmp_path}/output/checkpoint").awaitTermination()
        return ReferenceDataset(input_dir), {file.parent for file in files}

    return run_job


def test_bursts(spark, tmp_path, follow):
    bursts = triggers.BurstStore(spark, tmp_path / "output")
    data, written_partitions = follow(
        lambda read_stream, checkpoint_dir: triggers.track_bursts(
            read_stream("topic_messages"), bursts, checkpoint_dir
        )
    )
    expected = list(streams.stream_trigger_bursts(data))
    assert any(first.day != last.day for _, first, last, _ in expected)
    assert_same_rows(collect_rows(bursts.read()), expected)
    assert {partition.name for partition in written_partitions} == {
        f"_part={FIRST_DAY + 5}"
    }


def test_untriggered_uploads(spark, tmp_path, follow):
    untriggered = triggers.untriggered_table(spark, tmp_path / "output")

    def start_query(read_stream, checkpoint_dir):
        inputs = read_stream("model_feed"), read_stream("topic_messages")
        return triggers.track_untriggered(*inputs, untriggered, checkpoint_dir)

    data, written_partitions = follow(start_query)
    assert_same_rows(
        collect_rows(untriggered.read().drop("day")),
        streams.stream_untriggered_uploads(data),
    )
    assert {partition.name for partition in written_partitions} == {
        f"_part={FIRST_DAY + 5}"
    }


def test_upserts(spark, tmp_path, follow):
    collection = Collection(spark, tmp_path / "output")
    versions = documents.version_log_table(spark, tmp_path / "versions")

    def start_query(read_stream, checkpoint_dir):
        return documents.upsert_models(
            read_stream("model_feed"), collection, versions, checkpoint_dir
        )

    data, written_partitions = follow(start_query)
    stored_df = collection.documents.read().select("_id", "RootNode")
    assert_same_rows(collect_rows(stored_df), data.fed.roots.items())
    assert versions.read().count() == len(data.accepted) and versions.log.superseded()
    assert sum("documents" in partition.parts for partition in written_partitions) == 1
