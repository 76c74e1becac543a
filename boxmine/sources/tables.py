"""Parquet tables with atomic commits and snapshot reads."""

import uuid
import zlib
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boxmine.files import Folder
from boxmine.functions.sql import exprs
from boxmine.operators.checkpoints import observe_metrics
from boxmine.operators.joins import Dimension
from boxmine.session import run_concurrently, task_count
from boxmine.sources.commits import PARTITION, Commit, CommitLog, CommitsByPartition

# Reads merge all live commits of a partition, so the newer ones are compacted above this count.
MOST_PIECES = 12


class SparseColumns(NamedTuple):
    """Columns that are null except where ``condition`` holds. The condition must never be null."""

    columns: Sequence[str]
    condition: str


class Table:
    """A single-writer, merge-on-read table stored under ``path``.

    Files are never overwritten or deleted, so an interrupted write leaves the table unchanged. A
    write with a ``label`` is applied at most once, which makes micro-batch replays idempotent.

    Args:
        partition: An integer expression over key columns, fixed at table creation. Writes touch
            only the partitions of their rows, and ``read_keys`` scans only those of its keys.
        rebalance: Whether to shuffle rows by partition before writing. Otherwise, each task writes
            one file per partition.
        page_rows: Maximum rows per Parquet page. A partition's files are sorted by key, so a key
            filter decodes about one page per key.
        sparse: Columns that large writes omit from the files of rows not matching the condition.
            With small pages, an all-null column takes nearly as long to write as a populated one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition: str | None = None,
        rebalance: bool = True,
        page_rows: int = 20_000,
        sparse: SparseColumns | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.log = CommitLog(spark, path)
        self._partition = partition
        self._rebalance = rebalance
        self._write_options = {"parquet.page.row.count.limit": page_rows}
        self._sparse = sparse
        self._layout = f"{zlib.crc32(str(partition).encode()):08x}"
        if any(commit.layout != self._layout for commit in self.log.commits()):
            raise ValueError(f"{path} was not written with the partitions {partition}")

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.log.commits())

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._current(partitions, lambda rows: rows)

    def read_few(self, partitions: Collection[int], condition: str) -> DataFrame:
        """Read the rows matching a selective key predicate, using one scan and one shuffle."""
        snapshot = self.log.live()
        segments = [
            (commit, part) for part in partitions for commit in snapshot.get(part, [])
        ]
        rows = self._load([self.log.folder(*segment) for segment in segments]).where(
            condition
        )
        if any(commit.kind == "upsert" for commit, _ in segments):
            latest = f"max(nvl2(_removed, _commit, 0)) OVER (PARTITION BY {', '.join(self.key)})"
            rows = rows.selectExpr("*", f"{latest} AS _newest")
            rows = rows.where("_commit >= _newest AND _removed IS NOT TRUE")
        return rows.drop("_removed", "_commit", "_newest")

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching ``keys``, which must be distinct and determine the partition."""
        if not self.exists():
            return self.read()
        keys, metrics = observe_metrics(
            keys, f"collect_set({self._partition or 0}) AS parts"
        )
        lookup = Dimension(keys, keys.columns)
        return self._current(
            set(metrics.get["parts"]), lambda rows: lookup.attach(rows, "semi")
        )

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit("replace", rows.to(self.schema), label)

    def replace_partition(self, partition: int, rows: DataFrame) -> None:
        """Overwrite one partition, ignoring any ``rows`` that belong to other partitions."""
        partition_rows = rows.to(self.schema).where(f"{self._partition} = {partition}")
        self._commit("overwrite", partition_rows, since="", covers=[partition])

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append ``rows`` without deduplicating by key."""
        self._commit("append", rows.to(self.schema), label)
        self._fold()

    def upsert(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        label: str = "",
        is_small: bool = False,
        after: Callable[[], None] | None = None,
    ) -> None:
        """Delete all existing rows whose key is in ``rows`` or ``removed``, and insert ``rows``.

        Set ``is_small`` to write a small batch's partitions in parallel. Rebalancing would
        coalesce them into a single task.

        If ``after`` is given, the write is committed only once that callback succeeds. It runs
        while the files are being written, and still sees the previous snapshot.
        """
        if not self.exists():
            self._commit(
                "replace", rows.to(self.schema), label, is_small=is_small, after=after
            )
            return
        rows = rows.to(self.schema).selectExpr("*", "false AS _removed")
        if removed is not None:
            tombstones = removed.selectExpr(*self.key, "true AS _removed")
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        self._commit("upsert", rows, label, is_small=is_small, after=after)
        self._fold()

    def _current(
        self, partitions: Collection[int] | None, prefilter: Callable
    ) -> DataFrame:
        snapshot = self.log.live()
        selected = {
            part: snapshot[part]
            for part in snapshot
            if partitions is None or part in partitions
        }
        return (
            self._merged(selected, prefilter)
            .where("_removed IS NOT TRUE")
            .select(self.schema.names)
        )

    def _merged(
        self,
        commits_by_part: CommitsByPartition,
        prefilter: Callable = lambda rows: rows,
    ) -> DataFrame:
        """Merge commits, dropping rows superseded by an upsert. Upsert rows have ``_removed``."""
        paths = defaultdict(list)
        for part, commits in commits_by_part.items():
            for commit in commits:
                paths[commit].append(self.log.folder(commit, part))

        def load_commits(commits: Sequence[Commit]) -> DataFrame:
            folders = [folder for commit in commits for folder in paths[commit]]
            return prefilter(self._load(folders)) if folders else self._load([])

        upserts = [commit for commit in paths if commit.kind == "upsert"]
        if not upserts:
            return load_commits(list(paths))
        delta_commits = upserts + [
            c for c in paths if c.kind == "append" and c > min(upserts)
        ]
        changes = load_commits(delta_commits)
        upsert_rows = changes.where("_removed IS NOT NULL")
        latest = upsert_rows.groupBy(self.key).agg(*exprs("max(_commit) AS _newest"))
        if len(delta_commits) > 1:
            changes_with_latest = changes.join(latest, self.key, "left")
            changes = changes_with_latest.where("(_commit < _newest) IS NOT TRUE")
        base = load_commits([commit for commit in paths if commit not in delta_commits])
        return changes.select(base.columns).unionByName(
            base.join(latest, self.key, "anti")
        )

    def _load(self, folders: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_removed", "boolean")
            .add("_commit", "long")
        )
        rows = self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )
        return rows if folders else rows.limit(0)

    def _fold(self) -> None:
        """Compact the newer commits of partitions with more than ``MOST_PIECES`` live commits.

        Compaction starts at the first commit that is no larger than all later ones combined, or
        falls back to the last two. This limits write amplification by deferring the rewrite of a
        large commit until as many bytes have been written after it.
        """
        compactions = defaultdict(dict)
        for part, commits in self.log.live().items():
            if len(commits) > MOST_PIECES:
                sizes = [
                    Folder(self.spark, self.log.folder(c, part)).usage()[1]
                    for c in commits
                ]
                start = next(
                    (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                    -2,
                )
                compactions[commits[start].number if start else ""][part] = commits[
                    start:
                ]
        for since, groups in compactions.items():
            rows = self._merged(groups)
            kinds = {c.kind for group in groups.values() for c in group}
            kind = "upsert" if "upsert" in kinds else "append"
            if not since:
                rows = rows.where("_removed IS NOT TRUE").drop("_removed")
                kind = "fold"
            self._commit(kind, rows, since=since, covers=groups)

    def _commit(
        self,
        kind: str,
        rows: DataFrame,
        label: str = "",
        since: str | None = None,
        covers: Collection[int] = (),
        is_small: bool = False,
        after: Callable[[], None] | None = None,
    ) -> None:
        """Write and commit ``rows``. Partitions in ``covers`` count as written even if empty."""
        commits = self.log.commits()
        if label and any(commit.label == label for commit in commits):
            return
        number = f"{len(commits):010d}"
        since = number if since is None else since
        commit = Commit(number, since, kind, self._layout, uuid.uuid4().hex, label)
        rows = rows.drop("_commit").selectExpr("*", f"{number}L AS _commit")
        if after:
            with run_concurrently(
                self.spark, lambda: self._write(commit, rows, is_small)
            ):
                after()
        else:
            self._write(commit, rows, is_small)
        for part in covers:
            Folder(self.spark, self.log.folder(commit, part)).make()
        self.log.add(commit)

    def _write(self, commit: Commit, rows: DataFrame, is_small: bool) -> None:
        if not self._partition:
            rows.write.parquet(self.log.folder(commit, 0))
        elif self._sparse and not is_small:
            columns, condition = self._sparse
            self._write_partitions(
                commit, rows.where(f"NOT ({condition})").drop(*columns)
            )
            self._write_partitions(commit, rows.where(condition))
        else:
            self._write_partitions(commit, rows, is_small)

    def _write_partitions(
        self, commit: Commit, rows: DataFrame, is_small: bool = False
    ) -> None:
        rows = rows.selectExpr("*", f"int({self._partition}) AS {PARTITION}")
        if is_small:
            rows = rows.repartition(task_count(self.spark), PARTITION)
        elif self._rebalance:
            rows = rows.hint("rebalance", PARTITION)
        writer = rows.sortWithinPartitions(PARTITION, *self.key).write.partitionBy(
            PARTITION
        )
        writer.options(**self._write_options).mode("append").parquet(
            self.log.folder(commit)
        )
