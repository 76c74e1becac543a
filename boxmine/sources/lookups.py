"""Tables that support point lookups for small batches without a full scan.

Rows are sorted and range-partitioned by a hash of their lookup key (the owner), and written in
small Parquet pages. A pushed-down filter on a batch's hashes then decodes about one page per owner.
"""

from collections.abc import Callable, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from boxmine.operators.joins import Dimension
from boxmine.session import TABLE_BUCKETS, limit
from boxmine.sources.tables import SparseColumns, Table

PAGE_ROWS = 64

# Above this many owners, use a scan and join instead of an IN filter.
MOST_FILTERED_OWNERS = 8000

# IN lists longer than this threshold are pushed down to Parquet only as a min/max range.
_LIST_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_LIST_LENGTH = 500


class OwnerHashes(NamedTuple):
    """Owner hashes to look up: a list (``few``) for small sets, otherwise a ``table``."""

    few: Sequence[int] = ()
    table: Dimension | None = None


class LookupTable:
    """A ``Table`` whose rows are looked up by their owner, the first column of the ``key``.

    Args:
        section: An integer expression over key columns. Each section is read separately.
        sparse: See ``Table``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        section: str = "0",
        sparse: SparseColumns | None = None,
    ):
        self._slot = _slot(key[0])
        self._n_buckets = limit(spark, TABLE_BUCKETS)
        self._width = 2**62 // self._n_buckets + 1
        partition = f"{section} * {self._n_buckets} + _slot div {self._width}"
        schema = f"_slot bigint, {schema}"
        key = ["_slot", *key]
        self._table = Table(
            spark, path, schema, key, partition, page_rows=PAGE_ROWS, sparse=sparse
        )
        if spark.conf.get(_LIST_SETTING, None) is None:
            spark.conf.set(_LIST_SETTING, _LIST_LENGTH)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._table.exists()

    def owners(self, keys: DataFrame) -> OwnerHashes:
        """Hash the lookup keys in a single-column DataFrame for use with ``read``."""
        if not self.exists():
            return OwnerHashes()
        hashes = keys.selectExpr(_slot(keys.columns[0])).distinct()
        collected = (
            hashes.orderBy("_slot").limit(MOST_FILTERED_OWNERS + 1).toArrow()["_slot"]
        )
        if len(collected) <= MOST_FILTERED_OWNERS:
            return OwnerHashes(collected.to_pylist())
        return OwnerHashes(table=Dimension(hashes, ["_slot"]))

    def read(self, owners: OwnerHashes | None = None, section: int = 0) -> DataFrame:
        """Read a section's current snapshot, optionally filtered by owner hash.

        Hash collisions can cause false positives, and ``Dimension.prefilter`` returns more of them
        if there are too many owners to broadcast. The caller's own join drops them, which avoids
        an extra shuffle for the lookup.
        """
        first_part = section * self._n_buckets
        if owners and owners.table is None:
            in_lists = (
                ", ".join(map(str, chunk))
                for chunk in batched(owners.few, _LIST_LENGTH)
            )
            predicate = (
                " OR ".join(f"_slot IN ({hashes})" for hashes in in_lists) or "false"
            )
            parts = {
                first_part + owner_hash // self._width for owner_hash in owners.few
            }
            return self._table.read_few(parts, predicate).drop("_slot")
        rows = self._table.read(range(first_part, first_part + self._n_buckets))
        return (owners.table.prefilter(rows) if owners else rows).drop("_slot")

    def upsert(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        is_small: bool = False,
        after: Callable[[], None] | None = None,
    ) -> None:
        """See ``Table.upsert``."""
        removed = None if removed is None else removed.selectExpr("*", self._slot)
        rows = rows.selectExpr("*", self._slot)
        self._table.upsert(rows, removed, is_small=is_small, after=after)


def _slot(owner_col: str) -> str:
    return f"shiftrightunsigned(xxhash64(binary(`{owner_col}`)), 2) AS _slot"
