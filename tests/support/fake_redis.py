"""A fake Redis client backed by a file shared across all Spark tasks.

Implements the commands used by the sink, and tracks the maximum number of entries per round trip
and the number of list moves. Lua is not executed: ``eval`` emulates the sink's RPOP/LPUSH script.
"""

import fcntl
import json
import re
from contextlib import AbstractContextManager
from fnmatch import fnmatchcase
from pathlib import Path


class FakeRedis(AbstractContextManager):
    def __init__(self, path):
        self.path = Path(path)
        self.n_handled = 0
        self.trips_until_failure = -1

    @staticmethod
    def start(path, keys):
        Path(path).write_text(json.dumps([keys, {}, 0, 0]))

    def __enter__(self):
        self.lock = self.path.with_suffix(".lock").open("w")
        fcntl.flock(self.lock, fcntl.LOCK_EX)
        state = json.loads(self.path.read_text())
        self.keys, self.expiring, self.longest_trip, self.n_moves = state
        return self

    def __exit__(self, *exc_info):
        state = [self.keys, self.expiring, self.longest_trip, self.n_moves]
        self.path.write_text(json.dumps(state))
        self.lock.close()

    def pipeline(self, transaction):
        return self

    def execute(self):
        """End a round trip. Commands are already applied, so a failure only loses the response."""
        self.longest_trip, self.n_handled = max(self.longest_trip, self.n_handled), 0
        self.trips_until_failure -= 1
        if self.trips_until_failure == 0:
            raise ConnectionError

    def expire(self, key, seconds):
        if key in self.keys:
            self.expiring[key] = seconds

    def persist(self, key):
        self.expiring.pop(key, None)

    def unlink(self, *keys):
        for key in keys:
            self.keys.pop(key, None)
            self.persist(key)

    def rename(self, old, new):
        self.keys[new] = self.keys.pop(old)
        if old in self.expiring:
            self.expiring[new] = self.expiring.pop(old)

    def scan_iter(self, match, count, _type):
        list_keys = [key for key, value in self.keys.items() if isinstance(value, list)]
        return [key for key in list_keys if fnmatchcase(key, match)]

    def sadd(self, key, member):
        self.keys.setdefault(key, {})[member] = True

    def sismember(self, key, member):
        return member in self.keys.get(key, {})

    def smismember(self, key, members):
        return [self.sismember(key, member) for member in members]

    def llen(self, key):
        return len(self.keys.get(key, []))

    def rpush(self, key, *values):
        self.n_handled += len(values)
        self.keys.setdefault(key, []).extend(values)

    def lpush(self, key, *values):
        self.n_handled += len(values)
        self.keys.setdefault(key, [])[:0] = reversed(values)

    def rpop(self, key, count):
        entries = self.keys.get(key, [])
        popped = [entries.pop() for _ in entries[:count]]
        if not entries:
            self.unlink(key)
        return popped or None

    def eval(self, script, n_keys, source, target, count):
        assert n_keys == 2 and re.findall(r"call\('(\w+)'", script) == ["RPOP", "LPUSH"]
        self.n_moves += 1
        if entries := self.rpop(source, count):
            self.lpush(target, *entries)
