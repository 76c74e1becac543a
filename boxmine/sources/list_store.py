"""Parquet-backed store for published lists."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from boxmine.functions.sql import exprs
from boxmine.functions.text import is_owned
from boxmine.operators.joins import lookup_join
from boxmine.operators.lists import add_list_index
from boxmine.sources.tables import Table

LIST_ENTRIES_SCHEMA = (
    "list_key string, list_index bigint, entry_no bigint, model_id string, weight bigint, "
    "payload string"
)

_FIELDS = dict(map(str.split, LIST_ENTRIES_SCHEMA.split(",")))
_OWNED = 1


class ListSink(Protocol):
    """A sink for ``lists``, given as rows with at least ``list_key, list_index, payload``."""

    def replace(self, lists: DataFrame) -> None:
        """Replace all lists owned by this job, leaving other applications' lists unchanged."""

    def prepend(self, lists: DataFrame) -> None:
        """Prepend the given entries to their lists."""

    def update(self, lists: DataFrame, keys: DataFrame) -> None:
        """Overwrite only the lists in ``keys``, deleting those with no rows in ``lists``."""


class ListStore:
    """Keyed lists stored as one row per entry, so that long lists are distributed across tasks.

    ``list_index`` is 0 at the head. Mined entries have a ``model_id`` and ``weight``; entries
    migrated from a legacy store have their ``entry_no`` instead. Every change is atomic and writes
    only its own entries: stored indexes are relative to each push, and this job's lists are in a
    separate partition from those of other applications.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{LIST_ENTRIES_SCHEMA}, push_no bigint"
        partition = f"int({is_owned('list_key')})"
        self._table = Table(
            spark, path, schema, ["list_key"], partition, rebalance=False
        )

    def read(self) -> DataFrame:
        """Return the entries of all lists."""
        entries = self._table.read()
        kinds = {
            commit.kind
            for commits in self._table.log.live().values()
            for commit in commits
        }
        if not kinds <= {"replace", "overwrite"}:
            entries = lookup_join(
                entries, _compute_push_offsets(entries), ["list_key", "push_no"]
            ).selectExpr("* EXCEPT (list_index)", "list_index + n_ahead AS list_index")
        return entries.select(*_FIELDS)

    def take_over(self, entries: DataFrame) -> None:
        """Migrate a legacy store's ``entry_no, list_key, payload``, unless already initialized."""
        if not self._table.exists():
            self._table.replace(_add_missing_columns(add_list_index(entries)))

    def replace(self, lists: DataFrame) -> None:
        """Replace all lists owned by this job, leaving other applications' lists unchanged."""
        self._table.replace_partition(_OWNED, _add_missing_columns(lists))

    def prepend(self, lists: DataFrame) -> None:
        """Prepend the given entries to their lists."""
        self._table.append(
            _add_missing_columns(lists, push_no=len(self._table.log.commits()))
        )

    def update(self, lists: DataFrame, keys: DataFrame) -> None:
        """Overwrite only the lists in ``keys``, deleting those with no rows in ``lists``."""
        self._table.upsert(_add_missing_columns(lists), removed=keys)


def _add_missing_columns(lists: DataFrame, push_no: int = 0) -> DataFrame:
    missing = (
        f"{_FIELDS[name]}(NULL) AS {name}"
        for name in _FIELDS
        if name not in lists.columns
    )
    return lists.selectExpr("*", *missing, f"{push_no}L AS push_no")


def _compute_push_offsets(entries: DataFrame) -> DataFrame:
    """Compute ``n_ahead`` per list and push: the number of entries prepended by later pushes."""
    sizes = entries.groupBy("list_key", "push_no").agg(*exprs("count(*) AS n_entries"))
    running_total = "sum(n_entries) OVER (PARTITION BY list_key ORDER BY push_no DESC)"
    return sizes.selectExpr(
        "list_key", "push_no", f"{running_total} - n_entries AS n_ahead"
    )
