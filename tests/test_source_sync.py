"""Incrementally synced lists match a full recompute after any change to the source."""

import pytest

from boxmine.plans.refresh import Recommender, SourceSync
from tests.support.builders import component, frame, root
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.files import track_written_files, count_parquet_rows
from tests.support.plain_data import ReferenceCollection, group_by
from tests.support.stops import fail_before_commit


def column(height, key=1, **fields):
    """Build a column-shaped model. Two of these match if their height ratio exceeds 0.64."""
    return root(key, component((0, 0, 0, 400, 400, height)) | fields)


def synced(spark, path, **roots):
    """Sync the models, check lists and weights against the reference, and return the report."""
    source_sync = SourceSync(spark, path)
    reference = ReferenceCollection(roots)
    report = source_sync.sync(frame(spark, "models", 2 * list(roots.items())))
    lists = group_by(reference.recommendations(), lambda row: row[1]).values()
    expected = [(index, *row) for rows in lists for index, row in enumerate(rows)]
    columns = "list_index", "model_id", "list_key", "weight", "payload"
    assert_same_rows(collect_rows(source_sync.lists.read().select(*columns)), expected)
    assert (
        dict(collect_rows(source_sync.index.weights().drop("key_value")))
        == reference.weights()
    )
    return sorted(collect_rows(report))


def test_deleted_models_are_removed_from_lists_and_can_be_reinserted(spark, tmp_path):
    models = {
        "a": column(1000),
        "b": column(1400),
        "c": column(2000, key=2),
        "bare": None,
    }
    initial_report = synced(spark, tmp_path, **models)
    assert synced(
        spark, tmp_path, a=models["a"], c=models["c"], d=column(2100, key=None)
    ) == [
        ("a", 1, 1, 0),
        ("b", 1, 2, None),
        ("bare", None, 0, None),
        ("d", None, None, 1),
    ]
    assert synced(spark, tmp_path) == [
        ("a", 1, 0, None),
        ("c", 2, 1, None),
        ("d", None, 1, None),
    ]
    assert synced(spark, tmp_path, **models) == initial_report


def test_sync_writes_only_the_updated_model_and_its_list(spark, tmp_path):
    unchanged = {"b": column(9000, key=2), **{f"m{n}": column(1000) for n in range(20)}}
    x_origin, y_origin = ({"x": None, "y": None, "z": None, axis: 5.0} for axis in "xy")
    synced(spark, tmp_path, a=column(9000, key=2, Origin=x_origin), **unchanged)
    with track_written_files(tmp_path / "index") as index_files, track_written_files(
        tmp_path / "lists"
    ) as list_files:
        assert (
            synced(spark, tmp_path, a=column(9000, key=2, Origin=y_origin), **unchanged)
            == []
        )
    assert (
        count_parquet_rows(index_files) == 4
    ), "the model's three rows, and the tally of its shape"
    assert (
        count_parquet_rows(list_files) == 3
    ), "the two entries of one list, and the mark that clears it"
    with track_written_files(tmp_path) as files:
        synced(spark, tmp_path, a=column(9000, key=2, Origin=y_origin), **unchanged)
    assert not files


def test_interrupted_sync_recovers_even_if_source_changes_are_reverted(spark, tmp_path):
    models = {"a": column(1000), "b": column(1000), "c": column(9000, key=2)}
    updated = {"a": models["a"], "c": models["c"], "d": column(9000, key=3)}
    synced(spark, tmp_path, **models)
    for commit_after_publish in (3, 4):
        with fail_before_commit(commit_after_publish):
            synced(spark, tmp_path, **updated)
        published = SourceSync(spark, tmp_path).lists.read()
        assert sorted(collect_rows(published.select("model_id"))) == [("c",), ("d",)]
        synced(spark, tmp_path, **models)


def test_state_cannot_be_shared_between_job_types(spark, tmp_path):
    models = frame(spark, "models", [("a", root(1))])
    SourceSync(spark, tmp_path / "synced").sync(models)
    with pytest.raises(ValueError, match="follows a source"):
        Recommender(spark, tmp_path / "synced")
    Recommender(spark, tmp_path / "fed").collection.load(models)
    with pytest.raises(ValueError, match="takes messages"):
        SourceSync(spark, tmp_path / "fed")
