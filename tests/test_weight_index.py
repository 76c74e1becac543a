"""Tests that stored weights stay correct across updates and small batches need little I/O."""

import pyarrow.parquet as pq
import pytest

from boxmine.operators import matching
from boxmine.operators.matching import Profiles
from boxmine.plans import index_rows
from boxmine.plans.refresh import Recommender
from boxmine.plans.weight_index import WeightIndex, to_shape_versions
from boxmine.sources import lookups, tables
from tests.support.builders import body, frame, make_message, root
from tests.support.compare import collect_rows
from tests.support.files import (
    track_written_files,
    count_scanned_rows,
    count_parquet_rows,
)
from tests.support.plain_data import ReferenceCollection
from tests.support.stops import fail_before_commit


def column(height, key=1):
    """Build a column-shaped root node. Two columns match if their height ratio exceeds 0.64."""
    return root(key, (0, 0, 0, 400, 400, height))


@pytest.fixture
def revise(spark, tmp_path):
    """Return a function that upserts models and checks all weights against a full recompute."""
    roots, batches = {}, []

    def upsert_and_verify(**versions):
        roots.update(versions)
        batches.append(versions)
        metadata_exprs = (
            f"{len(batches)}L AS message_id",
            "timestamp_seconds(0) AS sent_at",
        )
        index = WeightIndex(spark, tmp_path)
        batch_df = frame(spark, "models", versions.items()).selectExpr(
            "*", *metadata_exprs
        )
        index.apply(to_shape_versions(batch_df))
        reference = ReferenceCollection(roots)
        expected = [
            (i, reference.key[i], weight) for i, weight in reference.weights().items()
        ]
        assert sorted(collect_rows(index.weights())) == expected

    return upsert_and_verify


def test_weights_track_removed_restored_and_reassigned_shapes_across_compactions(
    revise, monkeypatch
):
    monkeypatch.setattr(tables, "MOST_PIECES", 3)
    revise(
        a=column(1000), b=column(1400), c=column(1400), d=column(2000), flat=column(0)
    )
    revise(a=column(2000, key=None))
    revise(e=column(1400), flat=root(1))
    revise(b=column(2000), d=column(1400), f=column(1000))
    revise(f=column(9000))
    revise(f=column(1000), c=column(1100), g=column(1100))
    revise(d=column(1000), e=column(2100))


@pytest.mark.parametrize(("is_broadcast", "copied"), [(True, [1]), (False, [1, 1, 2])])
def test_new_model_affects_only_active_neighbours(
    revise, tmp_path, monkeypatch, is_broadcast, copied
):
    monkeypatch.setattr(matching, "fits_broadcast", lambda *sizes: is_broadcast)
    revise(
        **{f"m{n}": column(1000 * 2 ** (n % 10)) for n in range(30)}, gone=column(1200)
    )
    revise(gone=root(1))
    profile_counts = []
    original_init = Profiles.__init__

    def spy_init(self, *args, **kwargs):
        original_init(self, *args, **kwargs)
        profile_counts.append(self.count)

    monkeypatch.setattr(Profiles, "__init__", spy_init)
    with track_written_files(tmp_path) as files:
        revise(new=column(1100))
    assert (
        profile_counts == copied
    ), "only tiles copy a stored shape: the one of ten that is of like volume"
    written = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert {
        row["other"] for row in written if row["kind"] == index_rows.MEMBER.number
    } == {b"new"}
    assert (
        len(written) == 9
    ), "three rows for the model, two tallies, a profile and three links"


def test_small_batch_of_common_shapes_reads_and_writes_few_rows(
    spark, tmp_path, monkeypatch
):
    def make_versions(id_range):
        shapes_df = frame(
            spark, "models", [(str(n), column(1000 + 100 * n, n)) for n in range(20)]
        )
        models_df = (
            spark.range(*id_range)
            .selectExpr("id", "string(id % 20) AS _id")
            .join(shapes_df, "_id")
        )
        metadata_exprs = (
            f"{id_range[2]}L AS message_id",
            "timestamp_seconds(0) AS sent_at",
        )
        return to_shape_versions(
            models_df.selectExpr("md5(string(id)) AS _id", "RootNode", *metadata_exprs)
        )

    index = WeightIndex(spark, tmp_path)
    read_dfs = []
    original_read = index_rows.IndexRows.read

    def spy_read(*args):
        read_dfs.append(original_read(*args))
        return read_dfs[-1]

    with track_written_files(tmp_path) as initial_files:
        index.apply(make_versions((0, 20_000, 1)))
    monkeypatch.setattr(index_rows.IndexRows, "read", spy_read)
    batch = make_versions((10_000, 30_000, 501))
    with track_written_files(tmp_path) as files:
        index.apply(batch)
    assert (
        count_parquet_rows(files) == 3 * 40 + 20
    ), "each model's three rows, and one weight per shape"
    assert (
        40
        < sum(map(count_scanned_rows, read_dfs))
        < count_parquet_rows(initial_files) / 15
    )
    with track_written_files(tmp_path) as files:
        index.apply(batch)
    assert not files


@pytest.mark.parametrize("most_filtered", [0, 100])
def test_looks_up_weights_by_id_and_by_current_key(
    spark, revise, tmp_path, monkeypatch, most_filtered
):
    monkeypatch.setattr(lookups, "MOST_FILTERED_OWNERS", most_filtered)
    revise(
        a=column(1000),
        b=column(1000, key=2),
        c=column(1100, key=2),
        d=column(9000, key=None),
    )
    revise(b=column(1000, key=3), c=column(9000, key=2), a=column(1000, key=None))
    index = WeightIndex(spark, tmp_path)
    by_key_df = index.weights_under(spark.createDataFrame([1, 2, 2, None], "int"))
    assert collect_rows(by_key_df) == [("c", 2, 1)]
    by_id_df = index.weights_of(
        spark.createDataFrame(["a", "b", "unknown", None], "string")
    )
    assert sorted(collect_rows(by_id_df)) == [("a", None, 1), ("b", 3, 1)]


def test_refresh_reads_few_documents_and_rewrites_only_changed_lists(spark, tmp_path):
    shapes_df = frame(
        spark, "models", [("0", column(1000, key=1)), ("1", column(9000, key=2))]
    )
    models_df = (
        spark.range(5000)
        .selectExpr("id", "string(int(id < 2)) AS _id")
        .join(shapes_df, "_id")
    )
    recommender = Recommender(spark, tmp_path)
    recommender.load(models_df.selectExpr("string(id) AS _id", "RootNode"))
    found_df = recommender.collection.find(spark.createDataFrame(["0", "1"], "string"))
    assert (
        found_df.count() == 2 and count_scanned_rows(found_df) <= 2 * lookups.PAGE_ROWS
    )

    new_models = {"alike": column(9000, key=2), "unlike": column(100, key=1)}
    messages = [
        make_message(n, body(*model)) for n, model in enumerate(new_models.items())
    ]
    with track_written_files(tmp_path / "lists") as files:
        report_df = recommender.refresh(frame(spark, "model_feed", messages))
    assert sorted(collect_rows(report_df)) == [
        ("0", 2, False, 1, 2),
        ("1", 2, False, 1, 2),
        ("alike", 2, True, None, 2),
        ("unlike", 1, True, None, 0),
    ]
    assert (
        count_parquet_rows(files) == 4
    ), "the three entries of one list, and the mark that clears it"


def test_deferred_batches_write_no_entries_and_are_published_once(spark, tmp_path):
    def collect_entries(lists_df):
        return sorted(
            collect_rows(
                lists_df.select("list_key", "list_index", "model_id", "weight")
            )
        )

    recommender = Recommender(spark, tmp_path)
    recommender.load(
        frame(spark, "models", [("a", column(1000)), ("b", column(1000, key=2))])
    )
    with track_written_files(tmp_path / "lists") as files:
        for message_id, model in enumerate(
            [("b", column(1000)), ("c", column(1000, key=3))]
        ):
            feed_df = frame(
                spark, "model_feed", [make_message(message_id, body(*model))]
            )
            recommender.refresh(feed_df, defer=True)
    assert not files
    expected = [("1", 0, "a", 2), ("1", 1, "b", 2), ("3", 0, "c", 2)]
    assert (
        collect_entries(recommender.current_lists(spark.sql("SELECT 1")))
        == expected[:2]
    )
    with fail_before_commit(1):
        recommender.publish()
    assert [recommender.publish(), recommender.publish()] == [3, 0]
    assert collect_entries(recommender.lists.read()) == expected
