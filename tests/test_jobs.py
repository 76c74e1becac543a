"""Tests for batch job output after an initial run, a rerun and a failure."""

import pytest

from boxmine import MatchRule
from boxmine.operators.checkpoints import materialize
from boxmine.plans import maintenance
from boxmine.plans.ingest import Collection, import_documents, merge_feed
from boxmine.plans.mining import mine
from boxmine.plans.refresh import Recommender
from boxmine.sources import tables
from boxmine.sources.datasets import read_table
from boxmine.sources.documents import model_scan, write_model_files
from boxmine.sources.list_store import LIST_ENTRIES_SCHEMA, ListStore
from boxmine.sources.tables import Table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import collection, feed, publishing
from tests.support.files import track_written_files, count_parquet_rows
from tests.support.plain_data import group_by
from tests.support.stops import fail_before_commit


@pytest.fixture
def source(spark, awkward_data):
    return lambda name: read_table(spark, awkward_data.folder, name)


@pytest.fixture
def store(spark, tmp_path, source):
    list_store = ListStore(spark, tmp_path / "lists")
    list_store.take_over(source("store_entries"))
    return list_store


def to_store_entries(recommendations):
    """Convert recommendations, already in list order, to list store rows."""
    return [
        (key, index, None, model_id, weight, payload)
        for key, rows in group_by(recommendations, lambda row: row[1]).items()
        for index, (model_id, _, weight, payload) in enumerate(rows)
    ]


def rejected_messages(data):
    return [
        (m["message_id"], m["status"], m["body"])
        for m in data.messages
        if not m["root"]
    ]


def test_replace_is_atomic_and_idempotent(source, store, awkward_data):
    before = collect_rows(store.read())
    with fail_before_commit(1):
        mine(source("models"), store)
    assert_same_rows(collect_rows(store.read()), before)
    for _ in range(2):
        store.take_over(source("store_entries"))
        assert mine(source("models"), store) == len(awkward_data.stored.ids)
        assert_same_rows(
            collect_rows(store.read()), publishing.publish_lists_replace(awkward_data)
        )


def test_mining_json_export_matches_mining_collection(
    spark, tmp_path, source, awkward_data
):
    export_path = str(tmp_path / "export")
    list_store = ListStore(spark, tmp_path / "lists")
    write_model_files(source("models"), export_path)
    mine(model_scan(spark, "json", export_path), list_store)
    assert_same_rows(
        collect_rows(list_store.read()),
        to_store_entries(awkward_data.stored.recommendations()),
    )


def test_append_mode_prepends_entries_on_every_run(
    spark, tmp_path, source, awkward_data
):
    list_store = ListStore(spark, tmp_path)
    for _ in range(2):
        mine(source("models"), list_store, mode="append")
    assert_same_rows(
        collect_rows(list_store.read()),
        to_store_entries(awkward_data.stored.recommendations() * 2),
    )


def test_publishing_writes_only_its_own_entries(tmp_path, source, store, awkward_data):
    for mode in ("append", "append", "replace"):
        with track_written_files(tmp_path / "lists") as files:
            mine(source("models"), store, mode=mode)
        assert count_parquet_rows(files) == len(awkward_data.stored.recommendations())
    assert_same_rows(
        collect_rows(store.read()), publishing.publish_lists_replace(awkward_data)
    )


def test_prepend_order_is_preserved_across_updates_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_PIECES", 2)
    store = ListStore(spark, tmp_path)

    def make_entries(prefix):
        columns = "string(id % 2) AS list_key", "id DIV 2 AS list_index"
        return spark.range(4).selectExpr(
            *columns, f"'{prefix}' || (id DIV 2) AS payload"
        )

    store.replace(make_entries("a"))
    store.prepend(make_entries("b"))
    store.update(
        make_entries("c").where("list_key = 1"), spark.sql("SELECT '1' AS list_key")
    )
    store.prepend(make_entries("d"))
    store.prepend(make_entries("e"))
    expected = {"0": "e0 e1 d0 d1 b0 b1 a0 a1", "1": "e0 e1 d0 d1 c0 c1"}
    assert sorted(
        collect_rows(store.read().select("list_key", "list_index", "payload"))
    ) == [
        (key, *entry)
        for key, payloads in expected.items()
        for entry in enumerate(payloads.split())
    ]
    store.replace(make_entries("f").limit(0))
    assert collect_rows(store.read()) == []


def test_live_source_is_read_once(spark, tmp_path, source):
    models = source("models")
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    live_df = materialize(models).mapInArrow(count_reads, models.schema)
    mine(live_df, ListStore(spark, tmp_path))
    assert rows_read.value == models.count()


def test_compaction_preserves_unrelated_lists_and_is_idempotent(
    spark, tmp_path, store, awkward_data
):
    readable_by_entry = {
        row[0]: row[3] for row in publishing.read_published_lists(awkward_data)
    }
    unrelated_rows = [
        row for row in collect_rows(store.read()) if row[2] not in readable_by_entry
    ]
    expected = publishing.compact_published_lists(awkward_data)
    compacted_rows = [
        (key, index, entry_no, None, weight, payload)
        for entry_no, key, index, weight, _, payload in expected
    ]
    with fail_before_commit(2):
        maintenance.compact_lists(store, tmp_path / "quarantine")
    for _ in range(2):
        maintenance.compact_lists(store, tmp_path / "quarantine")
        assert_same_rows(collect_rows(store.read()), unrelated_rows + compacted_rows)
    quarantined_df = (
        Table(spark, tmp_path / "quarantine", LIST_ENTRIES_SCHEMA)
        .read()
        .select("entry_no")
    )
    assert_same_rows(
        collect_rows(quarantined_df),
        [(n,) for n, readable in readable_by_entry.items() if not readable],
    )


def test_quarantine_and_deduplication_store_full_documents(
    spark, tmp_path, source, awkward_data
):
    roots = awkward_data.stored.roots
    validation_results = collection.validate_models(awkward_data)
    maintenance.quarantine_unusable(source("models"), tmp_path / "bad")
    assert_same_rows(
        collect_rows(
            Table(spark, tmp_path / "bad", maintenance.UNUSABLE_MODELS_SCHEMA).read()
        ),
        [
            (i, roots[i], status)
            for i, status, *_ in validation_results
            if status != "ok"
        ],
    )
    deduplicated_df = maintenance.deduplicate(source("models"), tmp_path / "distinct")
    assert_same_rows(collect_rows(deduplicated_df.drop("n_copies")), roots.items())


def test_import_stores_full_documents_and_quarantines_rejected_bodies(
    tmp_path, source, awkward_data
):
    documents, quarantine = import_documents(source("model_feed"), tmp_path)
    assert documents.read().select("_id", "RootNode").schema == source("models").schema
    assert_same_rows(
        collect_rows(documents.read().select("message_id", "_id", "RootNode")),
        [(m["message_id"], m["model_id"], m["root"]) for m in awkward_data.accepted],
    )
    quarantined_df = quarantine.read().select("message_id", "status", "body")
    assert_same_rows(collect_rows(quarantined_df), rejected_messages(awkward_data))


def test_merge_result_is_independent_of_batching(spark, tmp_path, source, awkward_data):
    models = Collection(spark, tmp_path)
    roots = awkward_data.merged.roots
    models.load(source("models"))
    with fail_before_commit(2):
        merge_feed(source("model_feed"), models)
    assert models.documents.read().count() == len(awkward_data.stored.ids)
    for batch_filter in ("message_id % 2 = 0", "message_id % 2 = 1", "true"):
        merge_feed(source("model_feed").where(batch_filter), models)
    assert_same_rows(
        collect_rows(
            models.documents.read().select("_id", "action", "message_id", "RootNode")
        ),
        [
            (*row[:3], roots[row[0]])
            for row in feed.merge_feed_into_models(awkward_data)
        ],
    )
    quarantined_df = models.quarantine.read().select("message_id", "status", "body")
    assert_same_rows(collect_rows(quarantined_df), rejected_messages(awkward_data))


def test_recommender_rejects_state_built_with_different_rule(spark, tmp_path):
    Recommender(spark, tmp_path)
    Recommender(spark, tmp_path, MatchRule(turns=(3, 2, 1, 0)))
    with pytest.raises(ValueError, match="built with"):
        Recommender(spark, tmp_path, MatchRule(threshold=0.9))


def test_incremental_refresh_matches_full_recompute(
    spark, tmp_path, source, awkward_data
):
    recommender = Recommender(spark, tmp_path)
    recommender.load(source("models"))
    before = awkward_data.stored.recommendations()
    after = awkward_data.merged.recommendations()
    assert_same_rows(collect_rows(recommender.lists.read()), to_store_entries(before))
    assert {row[1] for row in before} - {
        row[1] for row in after
    }, "a list should be emptied"

    recommender.refresh(source("model_feed").where("message_id % 2 = 1"))
    with fail_before_commit(4):
        recommender.refresh(source("model_feed"))
    assert not recommender.refresh(source("model_feed")).isEmpty()
    assert recommender.refresh(source("model_feed")).isEmpty()
    assert_same_rows(collect_rows(recommender.lists.read()), to_store_entries(after))
    weights = recommender.index.weights().select("_id", "weight")
    assert_same_rows(collect_rows(weights), awkward_data.merged.weights().items())
