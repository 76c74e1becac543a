"""Tests for the Redis sink's commands, run against a fake Redis server."""

from contextlib import suppress
from functools import partial

import pytest
from pyspark import cloudpickle

from boxmine.plans.refresh import Recommender
from boxmine.sources.redis_lists import CHUNK_SIZE, RedisLists
from tests.support import fake_redis
from tests.support.awkward import CUBE
from tests.support.builders import body, frame, make_message, root
from tests.support.fake_redis import FakeRedis

cloudpickle.register_pickle_by_value(fake_redis)

INITIAL_KEYS = {
    "1": ["old"],
    "-7": ["stale"],
    "7up": ["theirs"],
    "plot-queue:7": ["job"],
    "42": "text",
}
LONG_LIST = [f"entry {n}" for n in range(1200)]


@pytest.fixture
def connect(tmp_path):
    FakeRedis.start(tmp_path / "keys.json", INITIAL_KEYS)
    return partial(FakeRedis, tmp_path / "keys.json")


def get_persistent_keys(connect):
    with connect() as server:
        assert server.longest_trip <= CHUNK_SIZE
        return {
            key: value
            for key, value in server.keys.items()
            if key not in server.expiring
        }


class RetriedLists(RedisLists):
    """Redis sink that simulates a failed task, its retry and a late duplicate for every row."""

    def _for_each(self, df, send):
        def send_with_retries(client, row):
            for client.trips_until_failure in (1, -1, -1):
                with suppress(ConnectionError):
                    send(client, row)

        super()._for_each(df, send_with_retries)


@pytest.fixture(params=[RedisLists, RetriedLists])
def publish(request, spark, connect):
    entries = [("1", n, payload) for n, payload in enumerate(LONG_LIST)] + [
        ("2", 0, "only")
    ]
    entries_df = spark.createDataFrame(
        entries, "list_key string, list_index long, payload string"
    )

    def run_publish(write_method, *extra_args):
        write_method(request.param(connect), entries_df.repartition(4), *extra_args)
        return get_persistent_keys(connect)

    return run_publish


def test_replace_removes_stale_lists_and_preserves_unrelated_keys(publish):
    expected = INITIAL_KEYS | {"1": LONG_LIST, "2": ["only"]}
    del expected["-7"]
    assert publish(RedisLists.replace) == expected
    assert publish(RedisLists.replace) == expected


def test_prepend_preserves_existing_entries(publish):
    publish(RedisLists.prepend)
    assert publish(RedisLists.prepend) == INITIAL_KEYS | {
        "1": LONG_LIST * 2 + ["old"],
        "2": ["only"] * 2,
    }


def test_update_modifies_only_specified_lists(spark, publish):
    keys = spark.createDataFrame([("1",), ("2",), ("3",)], "list_key string")
    assert publish(RedisLists.update, keys) == INITIAL_KEYS | {
        "1": LONG_LIST,
        "2": ["only"],
    }


def test_long_list_is_assembled_with_one_command_per_chunk(spark, connect):
    ids_df = spark.range(20 * CHUNK_SIZE + 1)
    entries_df = ids_df.selectExpr(
        "'1' AS list_key", "id AS list_index", "string(id) AS payload"
    )
    RedisLists(connect).replace(entries_df)
    assert get_persistent_keys(connect)["1"] == [
        str(n) for n in range(20 * CHUNK_SIZE + 1)
    ]
    with connect() as server:
        assert server.n_moves == 21


def test_refresh_moves_list_to_new_key(spark, tmp_path, connect):
    recommender = Recommender(spark, tmp_path / "state", lists=RedisLists(connect))
    recommender.load(
        frame(spark, "models", [("a", root(5, CUBE)), ("b", root(6, CUBE))])
    )
    expected = get_persistent_keys(connect)
    recommender.refresh(
        frame(spark, "model_feed", [make_message(1, body("b", root(8, CUBE)))])
    )
    expected["8"] = expected.pop("6")
    assert get_persistent_keys(connect) == expected
