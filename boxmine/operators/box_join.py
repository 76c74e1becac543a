"""A 3D interval join that finds intersecting boxes with an equi-join on grid cells."""

import math

from pyspark.sql import DataFrame

from boxmine.functions.boxes import AXES, edge_length, touches
from boxmine.functions.sql import suffix_columns
from boxmine.operators.checkpoints import materialize, observe_metrics
from boxmine.operators.joins import TiledJoin

# Cell widths are powers of two; the exponent grows by this much per grid level.
BITS_PER_GRID = 2

# Larger cells reduce row replication, while smaller cells reduce comparisons. Retry with smaller
# cells above this many comparisons per row.
MOST_COMPARISONS = 250

CELL = [f"_cell_{axis}" for axis in AXES]

_KEYS = ["_host", "_grid", *CELL]


class BoxJoin:
    """Spatial join of two tables on touching or overlapping ``box`` columns.

    Omitting ``right`` performs a self-join, which returns each pair in both orders and matches
    each row with itself.

    The finest grid starts with cells a few typical boxes wide and is refined while the fan-out is
    too high. A box's home grid is the finest one in which it is at most two cells long, so even a
    very large box covers at most 27 cells. Each pair is compared in the home grid of its larger
    box. To avoid duplicates, only the cell containing the intersection's minimum corner emits it.

    Attributes:
        fan_out: Comparisons per row. Remains high only where many boxes overlap.
    """

    def __init__(self, left: DataFrame, right: DataFrame | None = None):
        a = _SizedBoxes(left)
        b = a if right is None else _SizedBoxes(right)
        base_grid = max(a.typical_bits, b.typical_bits) + BITS_PER_GRID
        while True:
            join = TiledJoin(
                a.in_cells("_a", base_grid, b), b.in_cells("_b", base_grid, a), _KEYS
            )
            if join.fan_out <= MOST_COMPARISONS or base_grid <= min(a.bits | b.bits):
                break
            base_grid = max(base_grid - BITS_PER_GRID, 0)
        self._join, self.fan_out = join, join.fan_out

    def rows(self) -> DataFrame:
        """Return matching pairs, with left and right columns suffixed ``_a`` and ``_b``."""
        contains_corner = (
            f"shiftright(greatest(box_a.{axis}0, box_b.{axis}0), _grid) = _cell_{axis}"
            for axis in AXES
        )
        match_condition = " AND ".join([touches("box_a", "box_b"), *contains_corner])
        return self._join.rows().where(match_condition).drop(*_KEYS)


class _SizedBoxes:
    """Materialized boxes, each annotated with a size exponent.

    The exponent is log2 of the smallest cell width at which the box is at most two cells long.

    Attributes:
        bits: The small set of distinct size exponents.
        typical_bits: The mean size exponent over all boxes, rounded up.
    """

    def __init__(self, boxes: DataFrame):
        max_edge = (
            f"greatest({', '.join(edge_length('box', axis) for axis in AXES)}, 2)"
        )
        sized_boxes, metrics = observe_metrics(
            boxes.selectExpr("*", f"int(ceil(log2({max_edge}))) - 1 AS _bits"),
            "coalesce(bit_or(shiftleft(1L, _bits)), 0) AS used",
            "coalesce(ceil(avg(_bits)), 0) AS typical",
        )
        self._columns = boxes.columns
        self._rows = materialize(sized_boxes)
        size_mask = metrics.get["used"]
        self.typical_bits = metrics.get["typical"]
        self.bits = {
            bits for bits in range(size_mask.bit_length()) if size_mask >> bits & 1
        }

    def homes(self, base_grid: int) -> list[int]:
        """Return the home grid for each size exponent, where ``base_grid`` is the finest grid."""
        levels = (
            math.ceil(max(bits - base_grid, 0) / BITS_PER_GRID) for bits in range(64)
        )
        return [base_grid + BITS_PER_GRID * level for level in levels]

    def in_cells(self, side: str, base_grid: int, other: "_SizedBoxes") -> DataFrame:
        """Explode each box into the cells of its home grid and of the other side's coarser grids.

        ``_host`` is the side whose home grid is used, or ``_b`` if both have the same home grid.
        """
        other_grids = sorted({other.homes(base_grid)[bits] for bits in other.bits})
        other_side, home_op, probe_op = (
            ("_b", "<", ">=") if side == "_a" else ("_a", "<=", ">")
        )
        targets = [(side, "_home", f"{min(other_grids, default=0)} {home_op} _home")]
        targets += [
            (other_side, grid, f"{grid} {probe_op} _home") for grid in other_grids
        ]
        values = ", ".join(
            f"'{host}', {grid}, {is_needed}" for host, grid, is_needed in targets
        )
        cells = (
            self._rows.selectExpr(
                "*", f"array{tuple(self.homes(base_grid))}[_bits] AS _home"
            )
            .selectExpr(
                "*", f"stack({len(targets)}, {values}) AS (_host, _grid, _is_needed)"
            )
            .where("_is_needed")
        )
        for axis in AXES:
            cell_ids = f"sequence(shiftright(box.{axis}0, _grid), shiftright(box.{axis}1, _grid))"
            cells = cells.selectExpr("*", f"explode({cell_ids}) AS _cell_{axis}")
        return cells.selectExpr(*_KEYS, *suffix_columns(self._columns, side))
