"""Row types and storage for the weight index."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from boxmine.operators.matching import PROFILE_COLUMNS
from boxmine.sources.lookups import LookupTable, OwnerHashes
from boxmine.sources.tables import SparseColumns

_COLUMNS = (
    "kind int, owner binary, other binary, shape binary, message_id bigint, "
    "sent_at timestamp, digest bigint, key_value int, n_models bigint, weight bigint, "
) + ", ".join(map(" ".join, PROFILE_COLUMNS.items()))

_union = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


class RowKind(NamedTuple):
    """An index row type, with ``owner`` as its lookup key and ``other`` as its secondary key.

    Attributes:
        values: The non-key columns that it stores.
        names: Select expressions that restore the names and types of ``owner`` and ``other``.
    """

    number: int
    owner: str
    other: str
    values: tuple[str, ...]
    names: tuple[str, ...]

    def keys(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Project rows to the table's primary key, plus any ``extra_cols``."""
        key_exprs = f"binary({self.owner}) AS owner", f"binary({self.other}) AS other"
        return df.selectExpr(f"{self.number} AS kind", *key_exprs, *extra_cols)

    def whole(self, df: DataFrame) -> DataFrame:
        """Project rows to their stored key and value columns."""
        return self.keys(df, *self.values)


# Each model has three rows, for lookups by id, by shape and by key.
_VERSION = ("message_id", "sent_at", "digest")
MODEL = RowKind(
    0, "_id", "''", ("shape", "key_value", *_VERSION), ("string(owner) AS _id",)
)
MEMBER = RowKind(
    1, "shape", "_id", ("key_value",), ("owner AS shape", "string(other) AS _id")
)
LISTING = RowKind(
    2, "string(key_value)", "_id", ("shape", "key_value"), ("string(other) AS _id",)
)

# Each shape has rows for its statistics, its similarity join profile and its incoming links.
SHAPE_STATS = RowKind(3, "shape", "''", ("n_models", "weight"), ("owner AS shape",))
PROFILE = RowKind(4, "shape", "''", tuple(PROFILE_COLUMNS), ("owner AS shape",))
LINK = RowKind(5, "shape_b", "shape_a", (), ("other AS shape_a", "owner AS shape_b"))


class IndexRows:
    """A single table holding all row types, so that each batch commits atomically."""

    def __init__(self, spark: SparkSession, path: str):
        sparse = SparseColumns(PROFILE.values, f"kind = {PROFILE.number}")
        self._table = LookupTable(
            spark, path, _COLUMNS, ["owner", "other", "kind"], "kind", sparse
        )
        self.exists, self.owners = self._table.exists, self._table.owners

    def read(self, kind: RowKind, owners: OwnerHashes | None = None) -> DataFrame:
        """Read rows of one type, optionally pruned by ``owners`` via ``LookupTable.read``."""
        return self._table.read(owners, kind.number).selectExpr(
            *kind.names, *kind.values
        )

    def write(
        self,
        upserts: list[DataFrame],
        deletes: list[DataFrame],
        is_small: bool,
        pre_commit: Callable[[], None] | None = None,
    ) -> None:
        """Atomically upsert ``RowKind.whole`` rows and delete rows by ``RowKind.keys``."""
        self._table.upsert(_union(upserts), _union(deletes), is_small, pre_commit)
