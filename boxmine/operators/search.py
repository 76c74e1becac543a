"""Placement search over a DataFrame of shape pairs."""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from boxmine.functions import sweep
from boxmine.functions.boxes import pack_boxes, rotate_box
from boxmine.functions.sql import exprs
from boxmine.functions.sweep import SweepMode, sweep_batch
from boxmine.operators.checkpoints import materialize
from boxmine.rules import DEFAULT_RULE, MatchRule
from boxmine.session import task_count

# Pickle the sweep module by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sweep)

# Only pairs with equal box counts are swept together, so Arrow batches are coalesced to this size.
BATCH_BYTES = 16 * 2**20

_PLACEMENT = [
    StructField("turn", IntegerType()),
    *(StructField(name, LongType()) for name in ("dx", "dy", "dz", "overlap_mm3")),
]


def min_required_overlap(
    threshold: float, volume_a: str = "volume_a", volume_b: str = "volume_b"
) -> str:
    """Return SQL for an overlap just below the threshold, so rounding never drops a valid pair."""
    return f"({threshold * (1 - 1e-9)}D * sqrt(double({volume_a}) * {volume_b}))"


def search_placements(
    pairs: DataFrame,
    keep_cols: Sequence[str],
    rule: MatchRule = DEFAULT_RULE,
    goal: SweepMode = SweepMode.BEST,
    min_overlap: str | None = None,
) -> DataFrame:
    """Align ``boxes_b`` with ``boxes_a`` using the rule's rotations and steps, without a shuffle.

    Returns ``keep_cols`` plus ``turn, dx, dy, dz, overlap_mm3``. ``min_overlap`` is a SQL
    expression for the required overlap: it speeds up the search, and pairs that cannot reach it
    are dropped. If it is omitted, a pair that never overlaps produces a row of zeros.
    """
    packed = pairs.selectExpr(
        "*", f"{pack_boxes('boxes_a')} AS fixed", f"{pack_boxes('boxes_b')} AS moving"
    )
    return search_packed(packed, keep_cols, rule, goal, min_overlap)


def search_placements_parallel(
    pairs: DataFrame,
    key_cols: Sequence[str],
    rule: MatchRule,
    goal: SweepMode,
    min_overlap: str | None,
) -> DataFrame:
    """Search like ``search_placements``, splitting each large pair across several tasks.

    ``key_cols`` must uniquely identify a pair. Hill climbing on each rotation first gives a lower
    bound on the best overlap. The x offsets of each rotation are then distributed across
    ``n_lanes`` searches. Ties are broken as in a single search.
    """
    no_rotation_rule = replace(rule, turns=(0,))

    def run_search(
        splits: DataFrame, mode: SweepMode, lower_bound: str | None
    ) -> DataFrame:
        repartitioned = splits.repartition(task_count(pairs.sparkSession))
        return search_packed(
            repartitioned, ["pair", "own_turn"], no_rotation_rule, mode, lower_bound
        ).selectExpr(
            "pair",
            "IF(overlap_mm3 > 0, own_turn, 0) AS turn",
            "dx",
            "dy",
            "dz",
            "overlap_mm3",
        )

    def select_best(candidates: DataFrame) -> DataFrame:
        best_expr = "min_by(struct(* EXCEPT (pair)), struct(-overlap_mm3, turn, dx, dy, dz)) AS best"
        return (
            candidates.groupBy("pair").agg(*exprs(best_expr)).select("pair", "best.*")
        )

    moving = pack_boxes(f"transform(boxes_b, box -> {rotate_box('box', 'own_turn')})")
    rotations = pairs.selectExpr(
        "*", f"explode(array({', '.join(map(str, rule.turns))})) AS own_turn"
    ).selectExpr(
        f"struct({', '.join(key_cols)}) AS pair",
        "own_turn",
        "n_lanes",
        f"{pack_boxes('boxes_a')} AS fixed",
        f"{moving} AS moving",
        f"bigint({min_overlap or 0}) AS wanted",
    )
    lanes = rotations.selectExpr("*", "explode(sequence(0, n_lanes - 1)) AS lane")
    if goal is SweepMode.ALL:
        placements = run_search(lanes, goal, min_overlap and "wanted")
    else:
        placements = materialize(
            select_best(run_search(rotations, SweepMode.GOOD, min_overlap and "wanted"))
        )
    if goal is SweepMode.BEST:
        lanes = lanes.join(placements.select("pair", "overlap_mm3"), "pair", "left")
        placements = select_best(
            placements.union(run_search(lanes, goal, "greatest(wanted, overlap_mm3)"))
        )
    return placements.selectExpr("pair.*", "* EXCEPT (pair)")


def search_packed(
    pairs: DataFrame,
    keep_cols: Sequence[str],
    rule: MatchRule = DEFAULT_RULE,
    goal: SweepMode = SweepMode.BEST,
    min_overlap: str | None = None,
) -> DataFrame:
    """Search like ``search_placements`` on boxes already packed into ``fixed`` and ``moving``.

    If a ``lane`` column is present, each row searches only that lane out of its ``n_lanes``.
    """
    keep_cols, turns, steps, keep_unmatched = (
        list(keep_cols),
        rule.turns,
        rule.steps,
        min_overlap is None,
    )
    lane_cols = ["lane", "n_lanes"] if "lane" in pairs.columns else []
    search_input = pairs.selectExpr(
        *keep_cols,
        *lane_cols,
        "fixed",
        "moving",
        f"bigint({min_overlap or 0}) AS _target",
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            fixed = batch["fixed"]
            moving = batch["moving"]
            min_overlaps = batch["_target"].to_numpy()
            unmatched = np.ones(len(batch), bool)
            lanes = np.array([batch[name] for name in lane_cols]) if lane_cols else None
            for placements in sweep_batch(
                fixed, moving, min_overlaps, turns, steps, goal, lanes
            ):
                unmatched[placements[0]] = False
                yield build_output_batch(batch, placements)
            if keep_unmatched and unmatched.any():
                zeros = np.zeros((5, unmatched.sum()), np.int64)
                yield build_output_batch(
                    batch, np.vstack([np.flatnonzero(unmatched), zeros])
                )

    def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            n_bytes = first_batch.nbytes
            while n_bytes < BATCH_BYTES and (batch := next(batches, None)) is not None:
                buffer.append(batch)
                n_bytes += batch.nbytes
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()

    def build_output_batch(
        batch: pa.RecordBatch, placements: np.ndarray
    ) -> pa.RecordBatch:
        pair_indices, turn, *measures = placements
        columns = [batch[name].take(pair_indices) for name in keep_cols]
        return pa.record_batch(
            [*columns, turn.astype(np.int32), *measures], names=schema.names
        )

    schema = StructType(
        [*(search_input.schema[name] for name in keep_cols), *_PLACEMENT]
    )
    return search_input.mapInArrow(search_partition, schema)
