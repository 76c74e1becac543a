"""Equi-joins that keep tasks balanced when join keys are skewed."""

import copy
import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxmine.functions.sql import exprs
from boxmine.operators.checkpoints import materialize, observe_metrics
from boxmine.session import BROADCAST_BYTES, limit

# Smaller tiles improve load balancing; larger tiles reduce row replication.
MIN_TILE_SIZE = 128
TILES_PER_TASK = 16
TILES_PER_TASK_AND_KEY = 2

SORTED_ROWS_PER_TASK = 2**20
PAIRS_PER_TASK = 2**24
MAX_TASKS = 100_000

# Each key sets BITS_PER_KEY bits in one 64-bit word of a Bloom filter. Beyond MAX_KEYS_PER_WORD
# the filter is saturated and passes most rows.
BITS_PER_KEY = 3
MAX_KEYS_PER_WORD = 40

_ROW_OVERHEAD_BYTES = 48


def fits_broadcast(spark: SparkSession, n_rows: int, n_bytes: int = 0) -> bool:
    """Return whether a table of this size fits within the broadcast limit.

    ``n_bytes`` can be omitted for rows with only a few numeric columns.
    """
    return n_rows * _ROW_OVERHEAD_BYTES + n_bytes <= limit(spark, BROADCAST_BYTES)


class Dimension:
    """A materialized lookup table with one row per key, whose size determines the join strategy."""

    def __init__(self, table: DataFrame, key: Sequence[str]):
        size_expr = "coalesce(sum(octet_length(string(struct(*)))), 0) AS n_bytes"
        table, observation = observe_metrics(table, "count(*) AS n_rows", size_expr)
        self.table = materialize(table)
        self.key = list(key)
        metrics = observation.get
        self.n_rows = metrics["n_rows"]
        self.is_empty = metrics["n_rows"] == 0
        self.is_small = fits_broadcast(table.sparkSession, **metrics)

    def attach(self, df: DataFrame, how: str = "inner", suffix: str = "") -> DataFrame:
        """Join the table to ``df``, using a broadcast join if it fits and a tiled join otherwise.

        ``suffix`` is appended to all of the table's column names, including the join key.
        """
        table, on = self.table, [name + suffix for name in self.key]
        if suffix:
            table = table.toDF(*(name + suffix for name in table.columns))
        if self.is_small:
            return df.join(F.broadcast(table), on, how)
        return TiledJoin(materialize(df), table, on).rows(how)

    def attach_both(self, pairs: DataFrame) -> DataFrame:
        """Join the table to both sides of each pair, with the suffixes ``_a`` and ``_b``."""
        return self.attach(self.attach(pairs, suffix="_a"), suffix="_b")

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Drop rows with no matching key in the table, without a shuffle. False positives may remain.

        If the table is too large to broadcast, a Bloom filter within the limit is broadcast instead.
        """
        if self.is_small:
            return self.select(*self.key).attach(df, "semi")
        n_words = min(
            limit(df.sparkSession, BROADCAST_BYTES) // _ROW_OVERHEAD_BYTES, self.n_rows
        )
        if self.n_rows >= MAX_KEYS_PER_WORD * n_words:
            return df
        dtypes = dict(self.table.dtypes)
        key = ", ".join(f"try_cast({name} AS {dtypes[name]})" for name in self.key)
        word_index = f"pmod(xxhash64({key}), {n_words}) AS _word"
        bitmask = " | ".join(
            f"shiftleft(1L, hash({seed}, {key}) & 63)" for seed in range(BITS_PER_KEY)
        )
        bloom_filter = self.table.groupBy(*exprs(word_index)).agg(
            *exprs(f"bit_or({bitmask}) AS _bits")
        )
        probed = df.selectExpr("*", word_index).join(F.broadcast(bloom_filter), "_word")
        return probed.where(f"(_bits | {bitmask}) = _bits").drop("_word", "_bits")

    def select(self, *columns: str) -> "Dimension":
        """Return a copy projected to ``columns``, which must include the key."""
        projected = copy.copy(self)
        projected.table = self.table.select(*columns)
        return projected


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most one row per key."""
    return Dimension(table, on).attach(df, how)


def grid_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    row_counts: tuple[int, int],
    salt_by: tuple[str, str],
) -> DataFrame:
    """Inner equi-join on low-cardinality keys, salting each key into tiles spread across tasks.

    Each left row is hashed to a grid row and replicated along it, and each right row likewise to a
    grid column, so every pair occurs in exactly one tile. ``row_counts`` gives each side's
    approximate size, and ``salt_by`` names a high-cardinality column on each side. Filters on the
    result are pushed down into the join.
    """
    n_left, n_right = (max(count, 1) for count in row_counts)
    n_tasks = _estimate_task_count(
        left.sparkSession, n_left + n_right, n_left * n_right
    )
    n_tiles = n_tasks * TILES_PER_TASK_AND_KEY
    n_rows = min(math.ceil(math.sqrt(n_tiles * n_left / n_right)), n_tiles)
    n_columns = math.ceil(n_tiles / n_rows)
    return _join_tiles(
        left.selectExpr(
            "*",
            *_grid_salt_exprs(
                f"xxhash64({salt_by[0]})", _row=n_rows, _column=n_columns
            ),
        ),
        right.selectExpr(
            "*",
            *_grid_salt_exprs(
                f"xxhash64({salt_by[1]})", _column=n_columns, _row=n_rows
            ),
        ),
        [*on, "_row", "_column"],
        n_tasks,
    )


class TiledJoin:
    """A salted join like ``grid_join``, for many keys of which only some are skewed.

    A first pass counts rows per key on both sides, and each hot key gets a grid sized to its
    counts. Both sides are therefore read twice; materialize any input that is expensive to compute.

    Attributes:
        fan_out: Matching pairs per input row, for callers choosing between join keys.
    """

    def __init__(self, left: DataFrame, right: DataFrame, on: Sequence[str]):
        self._left = left
        self._right = right
        self._on = list(on)
        self._key_hash = f"xxhash64({', '.join(on)}) AS _key"
        key_counts, observation = observe_metrics(
            left.selectExpr(self._key_hash, "true AS is_left")
            .union(right.selectExpr(self._key_hash, "false"))
            .groupBy("_key")
            .agg(
                *exprs(
                    "count_if(is_left) AS n_left", "count_if(NOT is_left) AS n_right"
                )
            ),
            "coalesce(sum(n_left + n_right), 0) AS n_rows",
            "coalesce(sum(double(n_left) * n_right), 0D) AS n_pairs",
            "coalesce(max(greatest(n_left, n_right)), 0) AS most",
        )
        self._loads = materialize(
            key_counts.where(f"greatest(n_left, n_right) > {MIN_TILE_SIZE}")
        )
        metrics = observation.get
        self._n_rows = metrics["n_rows"]
        self._n_pairs = metrics["n_pairs"]
        self._most = metrics["most"]
        self.fan_out = self._n_pairs / max(self._n_rows, 1)

    def rows(self, how: str = "inner") -> DataFrame:
        """Return the joined rows. Non-inner joins require at most one right row per key."""
        left = self._left
        right = self._right
        spark = self._left.sparkSession
        n_tasks = _estimate_task_count(spark, self._n_rows, self._n_pairs)
        tile_size = max(
            math.isqrt(int(self._n_pairs / (n_tasks * TILES_PER_TASK))), MIN_TILE_SIZE
        )
        if self._most <= tile_size:
            return _join_tiles(left, right, self._on, n_tasks, how)

        grids = self._loads.where(
            f"greatest(n_left, n_right) > {tile_size}"
        ).selectExpr(
            "_key",
            f"ceil(n_left / {tile_size}) AS _rows",
            f"ceil(n_right / {tile_size}) AS _columns",
        )
        if fits_broadcast(spark, self._n_rows // tile_size) or fits_broadcast(
            spark, grids.count()
        ):
            grids = F.broadcast(grids)

        def add_salt(df: DataFrame, **grid_dims: str) -> DataFrame:
            hashable = (
                name
                for name, dtype in df.dtypes
                if not re.search("map<|variant", dtype)
            )
            keyed = df.selectExpr(
                "*", self._key_hash, f"xxhash64({', '.join(hashable)}) AS _lot"
            )
            with_grid = keyed.join(grids, "_key", "left")
            return with_grid.selectExpr(
                *df.columns, *_grid_salt_exprs("_lot", **grid_dims)
            )

        n_rows = "greatest(_rows, 1)"
        n_columns = "greatest(_columns, 1)"
        left = add_salt(left, _row=n_rows, _column=n_columns)
        right = add_salt(right, _column=n_columns, _row=n_rows)
        return _join_tiles(left, right, [*self._on, "_row", "_column"], n_tasks, how)


def _estimate_task_count(spark: SparkSession, n_rows: int, n_pairs: float) -> int:
    """Estimate the tasks needed to sort the rows and compare the pairs.

    The result is rounded up to a multiple of the default parallelism.
    """
    min_tasks = max(n_rows / SORTED_ROWS_PER_TASK, n_pairs / PAIRS_PER_TASK, 1)
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism * math.ceil(min(min_tasks, MAX_TASKS) / parallelism)


def _grid_salt_exprs(hash_expr: str, **grid_dims: int | str) -> list[str]:
    """Build select expressions that salt the first grid dimension and replicate across the second."""
    (salt_col, n_buckets), (replica_col, n_replicas) = grid_dims.items()
    return [
        f"int(pmod({hash_expr}, {n_buckets})) AS {salt_col}",
        f"explode(sequence(0, int({n_replicas}) - 1)) AS {replica_col}",
    ]


def _join_tiles(
    left: DataFrame, right: DataFrame, keys: list[str], n_tasks: int, how: str = "inner"
) -> DataFrame:
    """Sort-merge join with a fixed partition count, since input size is a poor predictor of cost."""
    left = left.repartition(n_tasks, *keys)
    right = right.repartition(n_tasks, *keys)
    return left.join(right.hint("merge"), keys, how).drop("_row", "_column")
