"""Ranks and running totals within groups that may be too large for one task."""

from collections.abc import Sequence
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxmine.functions.sql import exprs
from boxmine.operators.checkpoints import materialize
from boxmine.operators.joins import Dimension, lookup_join
from boxmine.session import ROWS_PER_TASK, limit, task_count


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies the limit before the shuffle, so a large group is never sent whole to one task.
    """
    ranked = df.selectExpr(
        "*", f"row_number() OVER ({_window_spec(group_cols, order_by)}) AS {rank_col}"
    )
    return ranked.where(f"{rank_col} <= {top_n}")


def add_row_index(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    max_rows: float = inf,
) -> DataFrame:
    """Add each row's 0-based index within its group. See ``add_prefix_sum``."""
    return add_prefix_sum(df, group_cols, order_by, "1L", output_col, max_rows)


def add_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_expr: str,
    output_col: str,
    max_rows: float = inf,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_expr`` within each group.

    ``group_cols`` must not contain nulls. ``order_by`` lists column names, each optionally followed
    by ``DESC``, and must leave no ties. Groups too large for one task are handled by
    ``add_range_partitioned_prefix_sum``. ``df`` is evaluated more than once, so it should be cheap
    to compute. A known upper bound on its row count, ``max_rows``, can skip skew detection.
    """
    rows_per_task = limit(df.sparkSession, ROWS_PER_TASK)
    if max_rows <= rows_per_task:
        return _add_window_prefix_sum(df, group_cols, order_by, value_expr, output_col)
    skewed_keys = Dimension(
        df.groupBy(*group_cols).count().where(f"count > {rows_per_task}").drop("count"),
        group_cols,
    )
    if skewed_keys.is_empty:
        return _add_window_prefix_sum(df, group_cols, order_by, value_expr, output_col)

    skewed, non_skewed = (
        skewed_keys.attach(df, how).select(df.columns) for how in ("semi", "anti")
    )
    return add_range_partitioned_prefix_sum(
        skewed, group_cols, order_by, value_expr, output_col
    ).union(
        _add_window_prefix_sum(non_skewed, group_cols, order_by, value_expr, output_col)
    )


def add_range_partitioned_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the same sum as ``add_prefix_sum`` for groups that are known to be large.

    Rows are range-partitioned. Each partition is summed separately and then offset by the group's
    total in the preceding partitions.
    """
    spark = df.sparkSession
    n_partitions = max(
        task_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sort_keys = [
        F.desc(key.split()[0]) if key.endswith(" DESC") else key for key in order_by
    ]
    partitioned = df.repartitionByRange(n_partitions, *group_cols, *sort_keys)
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    range_keys = [*group_cols, "_range"]
    range_totals = partitioned.groupBy(*range_keys).agg(
        *exprs(f"sum({value_expr}) AS _sum")
    )
    offsets = _add_window_prefix_sum(
        range_totals, group_cols, ["_range"], "_sum", "_offset"
    ).drop("_sum")
    local_sums = _add_window_prefix_sum(
        lookup_join(partitioned, offsets, range_keys),
        range_keys,
        order_by,
        value_expr,
        "_local",
    )
    return local_sums.selectExpr(*df.columns, f"_offset + _local AS {output_col}")


def _add_window_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    running_total = f"sum({value_expr}) OVER ({_window_spec(group_cols, order_by)} ROWS UNBOUNDED PRECEDING)"
    return df.selectExpr("*", f"{running_total} - {value_expr} AS {output_col}")


def _window_spec(group_cols: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_by)}"
