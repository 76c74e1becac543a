"""Reading documents and Kafka records, and the write guarantees of mutable tables."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from boxmine.operators.feed import parse_messages
from boxmine.sources import tables
from boxmine.sources.documents import model_scan, write_model_files
from boxmine.sources.tables import Table
from boxmine.sources.topics import decode_messages, from_kafka_columns
from tests.support.awkward import INVALID_BODIES
from tests.support.builders import at, frame, make_message, root
from tests.support.compare import collect_rows
from tests.support.files import track_written_files, count_parquet_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path, "name string, size bigint", key=["name"])


@pytest.fixture
def rows(spark):
    def make_df(*pairs):
        return spark.sql(f"VALUES {', '.join(map(str, pairs))}").toDF("name", "size")

    return make_df


def test_invalid_messages_get_the_expected_status(spark):
    expected = {
        body: status for status, bodies in INVALID_BODIES.items() for body in bodies
    }
    feed = frame(
        spark, "model_feed", [make_message(n, body) for n, body in enumerate(expected)]
    )
    assert dict(collect_rows(parse_messages(feed).select("body", "status"))) == expected


def test_export_writes_one_line_per_model_with_oid_wrapper(spark, tmp_path):
    document = root(7, (0, 0, 0, 1, 2, 3.5))
    write_model_files(
        frame(spark, "models", [("a", document)] * 2), str(tmp_path / "export")
    )
    lines = "".join(
        file.read_text() for file in tmp_path.glob("export/*.json")
    ).splitlines()
    assert [json.loads(line) for line in lines] == [
        {"_id": {"$oid": "a"}, "RootNode": document}
    ]


def test_json_scan_accepts_plain_wrapped_and_missing_ids_but_rejects_malformed_json(
    spark, tmp_path
):
    id_fields = [{"_id": "plain"}, {"_id": {"$oid": "wrapped"}}, {"_id": None}, {}]
    lines = [
        json.dumps(id_field | {"RootNode": root(key)})
        for key, id_field in enumerate(id_fields)
    ]
    (tmp_path / "models.json").write_text("\n".join(lines))
    models = model_scan(spark, "json", str(tmp_path))
    actual = dict(collect_rows(models.select("RootNode.KeyValue", "_id")))
    assert (actual[0], actual[1]) == ("plain", "wrapped")
    assert len(actual[2]) == len(actual[3]) == 64 and actual[2] != actual[3]

    # Simulate a corrupt record by truncating a line.
    (tmp_path / "damaged.json").write_text(lines[0][:20])
    with pytest.raises((PySparkException, Py4JJavaError), match="damaged.json"):
        model_scan(spark, "json", str(tmp_path)).collect()


def test_kafka_records_are_filtered_by_topic_and_decoded(spark):
    records = spark.createDataFrame(
        [(b"k", b"caf\xc3", topic, 3, 2**40, at(5)) for topic in ("order", "rebuild")],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    decoded = decode_messages(from_kafka_columns(records), "rebuild")
    assert collect_rows(decoded) == [(3, 2**40, at(5), "k", "caf\ufffd")]


def test_upsert_replaces_all_rows_for_a_key(table, rows):
    assert collect_rows(table.read()) == []
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    snapshot = table.read()
    table.upsert(rows(("a", 5), ("d", 6)), removed=rows(("a", 0), ("b", 0)))
    assert sorted(collect_rows(table.read())) == [("a", 5), ("c", 4), ("d", 6)]
    table.upsert(rows(("b", 7), ("b", 8)), removed=rows(("d", 0)))
    assert sorted(collect_rows(table.read())) == [
        ("a", 5),
        ("b", 7),
        ("b", 8),
        ("c", 4),
    ]
    assert sorted(collect_rows(snapshot)) == [("a", 1), ("a", 2), ("b", 3), ("c", 4)]


def test_upserts_are_compacted_into_one_version(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MOST_PIECES", 2)
    for size in range(3):
        table.upsert(rows(("shared", size), (f"own-{size}", size)))
    assert dict(collect_rows(table.read())) == {
        "shared": 2,
        "own-0": 0,
        "own-1": 1,
        "own-2": 2,
    }
    assert len(table.log.superseded()) == 3


def test_appends_are_compacted(spark, tmp_path, rows):
    append_table = Table(spark, tmp_path, "name string, size bigint")
    for size in range(15):
        append_table.append(rows(("same", size)))
    assert sorted(collect_rows(append_table.read())) == [
        ("same", size) for size in range(15)
    ]
    assert len(append_table.log.live()[0]) == 3


def test_compaction_skips_large_segments_and_unaffected_partitions(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_PIECES", 3)
    table = Table(
        spark, tmp_path, "name string, size bigint", ["name"], "int(name) % 2"
    )
    table.replace(spark.range(20_000).selectExpr("string(id) AS name", "id AS size"))
    with track_written_files(tmp_path) as files:
        for n in range(0, 12, 2):
            table.upsert(rows((str(n), -1)), removed=rows((str(100 + n), 0)))
    assert {file.parent.name for file in files} == {"_part=0"} and count_parquet_rows(
        files
    ) < 50
    assert len(table.log.live()[0]) <= 3
    expected = {str(n): n for n in range(20_000) if n not in range(100, 112, 2)}
    assert dict(collect_rows(table.read())) == expected | {
        str(n): -1 for n in range(0, 12, 2)
    }

    odd_keys_df = table.read_keys(rows(("7", 0), ("9", 0)).select("name"))
    assert sorted(collect_rows(odd_keys_df)) == [("7", 7), ("9", 9)]
    assert all("_part=1" in file for file in odd_keys_df.inputFiles())
    with pytest.raises(ValueError, match="partitions"):
        Table(spark, tmp_path, "name string, size bigint", ["name"], "int(name) % 3")


def test_labelled_append_is_idempotent(spark, tmp_path, rows):
    append_table = Table(spark, tmp_path, "name string, size bigint")
    for label in ("batch_1", "batch_1", "batch_2"):
        append_table.append(rows((label, 1)), label)
    assert sorted(collect_rows(append_table.read())) == [("batch_1", 1), ("batch_2", 1)]


def test_conflicting_concurrent_write_is_rejected(table, rows, monkeypatch):
    original_write = DataFrameWriter.parquet

    def write_with_concurrent_commit(writer, path):
        monkeypatch.undo()
        original_write(writer, path)
        table.replace(rows(("faster", 1)))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_commit)
    with pytest.raises(RuntimeError, match="another job"):
        table.replace(rows(("slower", 2)))
    assert collect_rows(table.read()) == [("faster", 1)]


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows(("a", 1)))
    size_expr = "IF(id < 99, id, raise_error('lost')) AS size"
    failing_df = spark.range(100).selectExpr("'b' AS name", size_expr)
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    assert collect_rows(table.read()) == [("a", 1)]
