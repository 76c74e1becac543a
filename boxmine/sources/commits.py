"""Commit log that tracks which Parquet folders make up a table's current snapshot.

Each change is written to a new folder under ``data/``, with Spark's partition subfolders, and is
committed by creating an empty marker file under ``commits/``.
"""

from functools import cache
from typing import NamedTuple

from pyspark.sql import SparkSession

from boxmine.files import Folder

PARTITION = "_part"


class Commit(NamedTuple):
    """Commit metadata, encoded in the marker file's name.

    Within its partitions, a commit supersedes earlier commits numbered ``since`` or higher.
    """

    number: str
    since: str
    kind: str
    layout: str
    folder: str
    label: str


# Maps each partition to the commits that hold its rows, oldest first.
CommitsByPartition = dict[int, list[Commit]]


class CommitLog:
    """The commit log of the table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._markers = Folder(spark, f"{self._path}/commits")
        self.partitions = cache(self._list_partitions)

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [
            Commit(*name.split("_", len(Commit._fields) - 1))
            for name in self._markers.names()
        ]

    def add(self, commit: Commit) -> None:
        """Record a commit whose data is fully written, failing if another job committed first."""
        if len(self.commits()) != int(commit.number):
            raise RuntimeError(
                f"another job changed {self._path} while this one was writing"
            )
        self._markers.touch("_".join(commit))

    def live(self) -> CommitsByPartition:
        """Return the commits in the current snapshot, grouped by partition."""
        commits, snapshot = self.commits(), {}
        start = max(
            (i for i, commit in enumerate(commits) if commit.kind == "replace"),
            default=0,
        )
        for commit in commits[start:]:
            for part in self.partitions(commit):
                retained = [
                    prev
                    for prev in snapshot.get(part, [])
                    if prev.number < commit.since
                ]
                snapshot[part] = [*retained, commit]
        return snapshot

    def superseded(self) -> list[str]:
        """Return the folders that a retention job may delete once all readers have finished."""
        snapshot = self.live()
        return [
            self.folder(commit, part)
            for commit in self.commits()
            for part in self.partitions(commit)
            if commit not in snapshot.get(part, [])
        ]

    def folder(self, commit: Commit, part: int | None = None) -> str:
        """Return the data path of a commit, or of one of its partitions."""
        commit_path = f"{self._path}/data/{commit.folder}"
        return commit_path if part is None else f"{commit_path}/{PARTITION}={part}"

    def _list_partitions(self, commit: Commit) -> list[int]:
        names = Folder(self._spark, self.folder(commit)).names()
        return [
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{PARTITION}=")
        ]
