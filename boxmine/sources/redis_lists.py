"""Publish lists to a Redis server (6.2 or later)."""

import re
import uuid
from collections.abc import Callable, Iterable
from functools import partial
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, Row

from boxmine.functions.sql import exprs
from boxmine.functions.text import OWNED_KEY_PATTERN
from boxmine.operators.checkpoints import stage

# Maximum number of entries or keys per command, transaction or round trip.
CHUNK_SIZE = 500

# Staging keys expire so that an interrupted run does not leak them.
STAGING_TTL_SECONDS = 24 * 3600

# Atomically moves a staged chunk to the head of a list. A missing chunk has already been moved.
MOVE_CHUNK_SCRIPT = """
local entries = redis.call('RPOP', KEYS[1], ARGV[1])
if entries then redis.call('LPUSH', KEYS[2], unpack(entries)) end
"""


class RedisLists:
    """A ``ListSink`` that writes JSON payloads to Redis lists.

    Tasks upload the chunks of all lists in parallel. Each list is then assembled by one task with
    one server-side move per chunk, so a long list never blocks the server. Replacement lists are
    built under a temporary key and renamed, so clients never see a partial write. Each chunk can
    be moved only once, which makes task retries idempotent. The Redis user needs permission to run
    ``EVAL``.

    Args:
        connect: Factory that returns a ``redis.Redis`` client. Called in every task.
    """

    def __init__(self, connect: Callable[[], Any]):
        self._connect = connect

    @classmethod
    def from_url(cls, url: str) -> "RedisLists":
        """Create a sink from a URL. Requires the ``redis`` package on the driver and executors."""
        try:
            import redis
        except ImportError as error:
            raise RuntimeError(
                "publishing to Redis needs the 'redis' package"
            ) from error
        return cls(partial(redis.Redis.from_url, url, decode_responses=True))

    def replace(self, lists: DataFrame) -> None:
        """Replace all lists owned by this job, leaving other applications' keys unchanged."""
        run_key, _ = self._publish(lists, replaces=True)
        with self._connect() as client:
            candidate_keys = client.scan_iter(
                match="[-0-9]*", count=CHUNK_SIZE, _type="list"
            )
            owned_keys = (
                key for key in candidate_keys if re.fullmatch(OWNED_KEY_PATTERN, key)
            )
            for keys in batched(owned_keys, CHUNK_SIZE):
                is_current = client.smismember(run_key, keys)
                if stale_keys := [
                    key for key, current in zip(keys, is_current) if not current
                ]:
                    client.unlink(*stale_keys)

    def prepend(self, lists: DataFrame) -> None:
        """Prepend the given entries to their lists."""
        self._publish(lists, replaces=False)

    def update(self, lists: DataFrame, keys: DataFrame) -> None:
        """Overwrite only the lists in ``keys``, deleting those with no rows in ``lists``."""
        _, lengths = self._publish(lists, replaces=True)
        keys_to_delete = keys.join(lengths, "list_key", "anti")
        self._for_each(keys_to_delete, lambda client, row: client.unlink(row.list_key))

    def _publish(self, lists: DataFrame, replaces: bool) -> tuple[str, DataFrame]:
        """Write the lists. Return the name of the set of replaced keys, and the list lengths."""
        run_key = f"boxmine:{uuid.uuid4().hex}"

        def upload_chunk(client: Any, chunk: Row) -> None:
            key = f"{run_key}:{chunk.chunk_no}:{chunk.list_key}"
            pipe = client.pipeline(transaction=True)
            pipe.unlink(key)
            pipe.rpush(key, *chunk.payloads)
            pipe.expire(key, STAGING_TTL_SECONDS)
            pipe.execute()

        def assemble_list(client: Any, row: Row) -> None:
            if client.sismember(run_key, row.list_key):
                return
            target = f"{run_key}:whole:{row.list_key}" if replaces else row.list_key
            for offset in reversed(range(0, row.length, CHUNK_SIZE)):
                pipe = client.pipeline(transaction=True)
                pipe.eval(
                    MOVE_CHUNK_SCRIPT,
                    2,
                    f"{run_key}:{offset // CHUNK_SIZE}:{row.list_key}",
                    target,
                    CHUNK_SIZE,
                )
                if replaces:
                    pipe.expire(target, STAGING_TTL_SECONDS)
                pipe.execute()
            if replaces:
                commit_list(client, target, row)

        def commit_list(client: Any, staging_key: str, row: Row) -> None:
            if client.llen(staging_key) != row.length:
                raise RuntimeError(
                    f"the server has lost entries of the list {row.list_key}"
                )
            pipe = client.pipeline(transaction=True)
            pipe.rename(staging_key, row.list_key)
            pipe.persist(row.list_key)
            pipe.sadd(run_key, row.list_key)
            pipe.expire(run_key, STAGING_TTL_SECONDS)
            pipe.execute()

        chunks = stage(
            lists.groupBy(
                "list_key", *exprs(f"list_index DIV {CHUNK_SIZE} AS chunk_no")
            ).agg(
                *exprs(
                    "sort_array(collect_list(struct(list_index, payload))).payload AS payloads"
                )
            )
        )
        lengths = chunks.groupBy("list_key").agg(
            *exprs("sum(size(payloads)) AS length")
        )
        self._for_each(chunks, upload_chunk)
        self._for_each(lengths, assemble_list)
        return run_key, lengths

    def _for_each(
        self, rows: DataFrame, process_row: Callable[[Any, Row], None]
    ) -> None:
        connect = self._connect

        def process_partition(partition: Iterable[Row]) -> None:
            with connect() as client:
                for row in partition:
                    process_row(client, row)

        rows.foreachPartition(process_partition)
