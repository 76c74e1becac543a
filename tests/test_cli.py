"""Tests for the CLI, run in-process with the test Spark session."""

import pytest

from boxmine import cli, schema
from boxmine.cli import main
from boxmine.sources.documents import write_message_files
from boxmine.sources.list_store import ListStore
from tests.support.awkward import CUBE
from tests.support.builders import (
    add_file,
    body,
    frame,
    make_message,
    make_topic_record,
    root,
    write_dataset,
)
from tests.support.compare import collect_rows
from tests.support.stops import fail_before_commit

MODELS = [
    ("a", root(1, CUBE)),
    ("b", root(1, CUBE)),
    ("c", root(2, (0, 0, 0, 1000, 1000, 900))),
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``~`` to the directory of a small test dataset."""
    write_dataset(
        tmp_path,
        models=MODELS,
        topic_messages=[make_topic_record(0, 0, topic="rebuild")],
    )

    def run_command(command, *extra_args):
        main(
            [*(arg.replace("~", str(tmp_path)) for arg in command.split()), *extra_args]
        )
        return capsys.readouterr().out

    return run_command


def read_weights(spark, path):
    return sorted(
        collect_rows(ListStore(spark, path).read().select("model_id", "weight"))
    )


def test_mine_with_match_rule_then_compact(spark, tmp_path, run):
    output = run(
        "mine --source ~/models.parquet --destination ~/lists --exclude equal_volume"
    )
    assert output == "mined 3 models\n"
    assert read_weights(spark, tmp_path / "lists") == [("a", 1), ("b", 1), ("c", 2)]
    assert (
        run("compact --store ~/lists --quarantine ~/unreadable") == "kept 2 entries\n"
    )
    (superseded_path,) = run("superseded ~/lists").split()
    assert spark.read.parquet(superseded_path).count() == 3


def test_invalid_match_rule_is_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("mine --source ~/models.parquet --destination ~/lists --turns 5")
    assert "turns must be" in capsys.readouterr().err


def test_watch_reads_records_from_directory(spark, tmp_path, run):
    run(
        "watch --source ~/models.parquet --destination ~/lists --checkpoint ~/progress"
        " --records ~/topic_messages.parquet --topic rebuild --threshold 0.99"
    )
    assert read_weights(spark, tmp_path / "lists") == [("a", 1), ("b", 1)]


def test_sync_is_incremental_after_stateful_watch(spark, tmp_path, run):
    common_args = "--source ~/models.parquet --destination ~/lists --state ~/state --threshold 0.99"
    run(
        f"watch {common_args} --checkpoint ~/at --records ~/topic_messages.parquet --topic rebuild"
    )
    assert read_weights(spark, tmp_path / "lists") == [("a", 1), ("b", 1)]
    add_file(tmp_path, "models", [("d", MODELS[2][1])])
    run(f"sync {common_args} --output ~/report")
    assert read_weights(spark, tmp_path / "lists") == [(i, 1) for i in "abcd"]
    report = spark.read.parquet(str(tmp_path / "report"))
    assert sorted(collect_rows(report)) == [("c", 2, 0, 1), ("d", 2, None, 1)]


def test_follow_resumes_after_failure_and_ingests_new_files(spark, tmp_path, run):
    def write_message(message_id, *body_args):
        feed = frame(spark, "model_feed", [make_message(message_id, body(*body_args))])
        write_message_files(feed, str(tmp_path / "spool" / str(message_id)))

    command = "follow --source ~/models.parquet --messages ~/spool/* --state ~/state --checkpoint ~/at"
    write_message(1, "c", root(2))
    run(command)
    assert read_weights(spark, tmp_path / "state" / "lists") == [("a", 1), ("b", 1)]
    write_message(2, "d", root(3, CUBE))
    with fail_before_commit(4):
        run(command)
    run(command)
    assert read_weights(spark, tmp_path / "state" / "lists") == [(i, 2) for i in "abd"]


def test_follow_with_triggers_publishes_only_on_trigger(spark, tmp_path, run):
    feed = [make_message(1, body("d", root(3, CUBE))), make_message(2, None)]
    write_message_files(frame(spark, "model_feed", feed), str(tmp_path / "spool"))
    command = (
        "follow --source ~/models.parquet --messages ~/spool --state ~/state --checkpoint ~/at"
        " --records ~/topic_messages.parquet"
    )
    run(command)
    assert read_weights(spark, tmp_path / "state" / "lists") == [(i, 2) for i in "abc"]
    add_file(tmp_path, "topic_messages", [make_topic_record(1, 0)])
    run(command)
    assert read_weights(spark, tmp_path / "state" / "lists") == [(i, 3) for i in "abcd"]
    assert run("publish --state ~/state") == "rewrote 0 lists\n"


def test_watch_passes_options_to_kafka(spark, tmp_path, run, monkeypatch):
    def fake_kafka_records(_spark, *subscription, **options):
        calls.append((*subscription, options))
        reader = spark.readStream.schema(schema.TOPIC_RECORDS)
        return reader.parquet(str(tmp_path / "topic_messages.parquet"))

    calls = []
    monkeypatch.setattr(cli, "kafka_records", fake_kafka_records)
    run(
        "watch --source ~/models.parquet --destination ~/lists --checkpoint ~/progress"
        " --kafka broker:9092 --kafka-option kafka.group.id=a=b"
    )
    assert calls == [("broker:9092", "order", {"kafka.group.id": "a=b"})]


def test_refresh_reports_changed_weights(spark, tmp_path, run):
    feed = frame(spark, "model_feed", [make_message(1, body("c", root(2)))])
    write_message_files(feed, str(tmp_path / "spool"))
    run(
        "refresh --source ~/models.parquet --messages ~/spool --state ~/state --output ~/report"
        " --destination ~/lists"
    )
    assert read_weights(spark, tmp_path / "lists") == [("a", 1), ("b", 1)]
    assert sorted(collect_rows(spark.read.parquet(str(tmp_path / "report")))) == [
        ("a", 1, False, 2, 1),
        ("b", 1, False, 2, 1),
        ("c", 2, True, 2, 0),
    ]
    for filter_args, expected in {
        "": "abc",
        "--key 1": "ab",
        "--model c b": "bc",
    }.items():
        run(f"weights --index ~/state/index --output ~/{expected} {filter_args}")
        actual = sorted(collect_rows(spark.read.parquet(str(tmp_path / expected))))
        assert actual == [(i, 2, 0) if i == "c" else (i, 1, 1) for i in expected]


def test_harmonise_writes_collection_to_destination(spark, tmp_path, run):
    assert (
        run("harmonise --source ~/models.parquet --destination ~/clean").count("kept")
        == 3
    )
    assert spark.read.parquet(str(tmp_path / "clean")).count() == 3


def test_sql_query_and_list_commands(run):
    sql = "SELECT concat('keys: ', sum(RootNode.KeyValue)) FROM site"
    assert "keys: 4" in run("sql --source ~/models.parquet --view site", sql)
    assert "900000000" in run("query model_volume --data ~")
    assert "recommend_models" in run("list")
