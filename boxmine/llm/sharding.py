"""Uniform random shuffle into shards of exact sizes, using only DataFrame operations.

Implements Gustedt (2003). A communication matrix, giving the number of rows each input block sends
to each target, is sampled from the hypergeometric distribution implied by a uniform permutation.
Each block then permutes its rows and routes them by those counts, and each target permutes again.

A target is a contiguous range of one shard. Block and target sizes are a small multiple of the
square root of the row count, so neither a shard nor the matrix has to fit in a single task.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxmine.functions.sql import exprs, let, struct_of
from boxmine.operators.checkpoints import observe_metrics, stage
from boxmine.session import task_count

# Minimum number of input rows per cell of the communication matrix.
ROWS_PER_CELL = 16
HALVINGS_PER_STAGE = 5


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign every row a random ``shard`` and ``slot``, adding or replacing those columns.

    Shard sizes differ by at most one, with larger shards first, and slots are consecutive from 0.
    Every permutation is equally likely. The result depends on row contents and the seed, not on
    input order or partitioning. Nulls are treated as ordinary values, and duplicate rows each get
    their own slot. ``rows`` is read more than once and must not change between reads.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    blocks = InputBlocks(rows)
    layout = TargetLayout(blocks.n_rows, n_shards, blocks.count)
    matrix = communication_matrix(blocks.sizes, blocks.count, layout, seed)

    # Number the rows first so that duplicates get different random sort keys.
    numbered = blocks.rows.selectExpr(
        "row", "block", _zero_based_row_number("block", "identity", "row_no")
    )
    permuted = numbered.selectExpr(
        "row",
        "block",
        _zero_based_row_number(
            "block", f"xxhash64({seed}L, 'send', block, row_no), row_no", "turn"
        ),
    )
    routed = _with_target(permuted.join(matrix.hint("merge"), "block"), layout.depth)
    reshuffled = routed.selectExpr(
        "row",
        "target",
        _zero_based_row_number(
            "target", f"xxhash64({seed}L, 'receive', block, turn), block, turn", "place"
        ),
    )
    output_row = (
        F.col("row")
        .withField("shard", F.expr(f"int({layout.shard('target')})"))
        .withField("slot", F.expr(f"{layout.first_slot('target')} + place"))
    )
    return reshuffled.select(output_row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


class InputBlocks:
    """Input rows hash-partitioned into blocks; duplicate groups larger than a block are split.

    Attributes:
        count: The number of blocks, a power of two.
        rows: ``block, identity`` and the original ``row`` as a struct.
        sizes: Partial ``block, count`` rows that sum to each block's size.
    """

    def __init__(self, rows: DataFrame):
        rows = rows.select(
            F.struct("*").alias("row"), _row_fingerprint(rows).alias("identity")
        )
        key_counts, metrics = observe_metrics(
            rows.groupBy("identity").count(),
            "coalesce(sum(count), 0) AS n_rows",
            "coalesce(max(count), 0) AS most",
        )
        key_counts = stage(key_counts)
        self.n_rows = metrics.get["n_rows"]
        self.count = 2 ** (
            max(math.isqrt(self.n_rows // ROWS_PER_CELL), 1).bit_length() - 1
        )

        block_size = max(self.n_rows // self.count, 1)
        base_block = f"int(pmod(identity.major, {self.count}))"
        splits = key_counts.selectExpr(
            "*", f"posexplode(sequence(0, count - 1, {block_size})) AS (i, dealt)"
        )
        splits = splits.selectExpr(
            "identity",
            f"({base_block} + i) % {self.count} AS block",
            f"least(count - dealt, {block_size}) AS count",
        )
        self.sizes = splits.drop("identity")
        self.rows = rows.selectExpr("*", f"{base_block} AS block")
        if metrics.get["most"] > block_size:
            # Safe to broadcast: there are at most as many hot keys as blocks.
            hot_keys = F.broadcast(key_counts.where(f"count > {block_size}"))
            hot_rows = rows.join(hot_keys, "identity", "semi").dropDuplicates(
                ["identity"]
            )
            hot_splits = hot_rows.join(splits, "identity").repartition("block")
            replicated = hot_splits.selectExpr(
                "* EXCEPT (count)", "explode(sequence(1, count)) AS copy"
            )
            other_rows = self.rows.join(hot_keys, "identity", "anti")
            self.rows = other_rows.unionByName(replicated.drop("copy"))


class TargetLayout:
    """Shards split into equal numbers of targets, padded with empty targets to ``2 ** depth``."""

    def __init__(self, n_rows: int, n_shards: int, min_targets: int):
        self._n_rows = n_rows
        self._per_shard = math.ceil(min_targets / n_shards)
        self._size, self._n_larger = divmod(n_rows, n_shards)
        self.depth = max((n_shards * self._per_shard - 1).bit_length(), 1)

    def shard(self, target: str) -> str:
        return f"({target} div {self._per_shard})"

    def first_slot(self, target: str) -> str:
        shard_size = f"({self._size}L + int({self.shard(target)} < {self._n_larger}))"
        return f"({target} % {self._per_shard} * {shard_size} div {self._per_shard})"

    def bounds(self) -> str:
        """Build SQL for an array of each target's start offset, followed by the total row count."""
        shard = self.shard("t")
        shard_offset = f"{shard} * {self._size}L + least({shard}, {self._n_larger})"
        target_offset = (
            f"least({shard_offset} + {self.first_slot('t')}, {self._n_rows}L)"
        )
        return f"transform(sequence(0, {2**self.depth}), t -> {target_offset})"


def communication_matrix(
    sizes: DataFrame, n_blocks: int, layout: TargetLayout, seed: int
) -> DataFrame:
    """Return ``block, bounds``; a block sends ``bounds[t + 1] - bounds[t]`` rows to target ``t``.

    Starts with one group of all blocks, which fills every target, and bisects down to single blocks.
    At each split, the first half samples its slots without replacement and the second gets the rest.
    """
    spark = sizes.sparkSession
    padded_sizes = sizes.union(spark.range(n_blocks).selectExpr("int(id)", "0L"))
    counts = padded_sizes.groupBy("block").agg(*exprs("sum(count) AS n"))
    groups = counts.agg(
        *exprs("sort_array(collect_list(struct(block, n))).n AS sizes")
    ).selectExpr("0 AS block", "sizes", f"{layout.bounds()} AS bounds")
    for level in range(1, n_blocks.bit_length()):
        half = n_blocks >> level
        n_draws = f"aggregate(slice(sizes, 1, {half}), 0L, (total, n) -> total + n)"
        sample = _multivariate_hypergeometric(
            "bounds", n_draws, layout.depth, f"{seed}L, {half}, block"
        )
        groups = groups.selectExpr("*", f"{sample} AS drawn").selectExpr(
            f"""stack(2, block, slice(sizes, 1, {half}), drawn,
                      block + {half}, slice(sizes, {half + 1}, {half}),
                      zip_with(bounds, drawn, (n, taken) -> n - taken)) AS (block, sizes, bounds)"""
        )
        if level % HALVINGS_PER_STAGE == 0 and half > 1:
            groups = groups.repartition(task_count(spark), "block")
    return groups


def hypergeometric(population: str, successes: str, draws: str, salt: str) -> str:
    """Build SQL that samples the number of successes in ``draws`` draws without replacement.

    Uses single-pass weighted reservoir sampling over the possible counts. The tails far from the
    mean are truncated; their combined probability is below 1e-17.
    """
    mean = "coalesce(try_divide(double(urn.draws) * urn.good, urn.total), 0D)"
    margin = f"(9 * sqrt({mean}) + 27)"
    lower_bound = (
        f"greatest(0L, urn.draws + urn.good - urn.total, floor({mean} - {margin}))"
    )
    upper_bound = f"least(urn.good, urn.draws, ceil({mean} + {margin}))"
    uniform = f"shiftrightunsigned(xxhash64(urn.salt, k), 11) / {2**53}D"
    pmf_ratio = """(k + 1D) * (urn.total - urn.good - urn.draws + k + 1)
                      / greatest(double(urn.good - k) * (urn.draws - k), 1D)"""
    params = {
        "total": population,
        "good": successes,
        "draws": draws,
        "salt": f"xxhash64({salt})",
    }
    return let(
        "urn",
        struct_of(params),
        f"""aggregate(sequence({lower_bound}, {upper_bound}), struct(0L AS pick, 1D AS mass),
            (seen, k) -> struct(if({uniform} * seen.mass < 1, k, seen.pick) AS pick,
                                1 + seen.mass * {pmf_ratio} AS mass),
            seen -> seen.pick)""",
    )


def _multivariate_hypergeometric(
    bounds: str, n_draws: str, depth: int, salt: str
) -> str:
    """Build SQL for a multivariate hypergeometric sample, as prefix sums, by bisecting targets."""
    low, middle, high = (f"{bounds}[(i + {offset}) * stride]" for offset in (-1, 0, 1))
    lower_half_count = hypergeometric(
        f"{high} - {low}",
        f"{middle} - {low}",
        "taken[i div 2 + 1] - taken[i div 2]",
        f"{salt}, i * stride",
    )
    return f"""aggregate(array({", ".join(map(str, _bisection_strides(depth)))}), array(0L, {n_draws}),
        (taken, stride) -> transform(sequence(0, 2 * size(taken) - 2),
            i -> taken[i div 2] + if(i % 2 = 0, 0L, {lower_half_count})))"""


def _with_target(rows: DataFrame, depth: int) -> DataFrame:
    """Add ``target`` by binary search for each row's ``turn`` in its block's ``bounds``."""
    rows = rows.withColumn("target", F.lit(0))
    for stride in _bisection_strides(depth):
        next_target = (
            f"if(bounds[target + {stride}] <= turn, target + {stride}, target)"
        )
        rows = rows.withColumn("target", F.expr(next_target))
    return rows.drop("bounds")


def _bisection_strides(depth: int) -> list[int]:
    return [2**level for level in reversed(range(depth))]


def _zero_based_row_number(partition_by: str, order_by: str, alias: str) -> str:
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) - 1 AS {alias}"


def _row_fingerprint(rows: DataFrame) -> Column:
    """Compute a 96-bit row hash, working around Spark hashes skipping nulls and rejecting maps."""
    values = []
    for name, dtype in rows.dtypes:
        column = F.col(f"`{name.replace('`', '``')}`")
        is_hashable = "map<" not in dtype and "variant" not in dtype
        values += [column.isNull(), column if is_hashable else column.cast("string")]
    return F.struct(F.xxhash64(*values).alias("major"), F.hash(*values).alias("minor"))
