"""Vectorized search for placements of model B over model A, for an Arrow batch of pairs.

This is the only step that is not a Spark expression.

Along one axis, the overlap length of two boxes is a trapezoidal function of B's shift. A sum of
such trapezoids is convex between the shifts that align two faces, so the best placement lies on a
grid point adjacent to a face alignment, and no other shift needs to be evaluated. The search is a
branch and bound that fixes one axis at a time: assuming the maximum overlap length on each
remaining axis gives an upper bound for a partial placement, which is pruned if the bound is below
the target. Most rotations fail that bound at every shift, so a cheaper version of it prefilters
them before any candidate shifts are generated.

Arrays hold one column per (pair, turn), so every NumPy call processes many pairs at once.
"""

from collections.abc import Iterator, Sequence
from enum import Enum

import numpy as np
import pyarrow as pa

# Elements per temporary array. Bounds task memory regardless of the number of placements.
WORKING_SET = 1 << 19
# From this many box pairs, one matrix product per column is faster than vectorizing across columns.
MANY_BOX_PAIRS = 200
# Prefiltering is quadratic in the number of box pairs, so it is only worthwhile up to this limit.
MOST_SCREENED_BOX_PAIRS = 64

_PACKED_BOX = np.dtype((">i8", 6))


class SweepMode(Enum):
    """Which placements of a pair to report."""

    BEST = "the best one; ties go to the least turn, dx, dy and dz"
    GOOD = "the best one found by hill climbing"
    ALL = "every one that reaches the target"
    ENOUGH = "the best one, unless another is found first that beats the target by a millionth"


def sweep_batch(
    fixed: pa.BinaryArray,
    moving: pa.BinaryArray,
    target: np.ndarray,
    turns: Sequence[int],
    steps: Sequence[int],
    goal: SweepMode,
    shards: np.ndarray | None = None,
) -> Iterator[np.ndarray]:
    """Yield arrays of ``pair, turn, dx, dy, dz, overlap`` for two ``pack_boxes`` columns.

    Only placements whose overlap is positive and at least the pair's ``target`` are reported.
    ``shards`` has the rows ``i`` and ``n``, which restrict the search to every n-th shift along x,
    starting at the i-th.
    """
    boxes_a, offsets_a, counts_a = _unpack_boxes(fixed)
    boxes_b, offsets_b, counts_b = _unpack_boxes(moving)
    box_pair_counts = counts_a * counts_b
    for n_box_pairs in np.unique(box_pair_counts[box_pair_counts > 0]):
        group = np.flatnonzero(box_pair_counts == n_box_pairs)
        for batch in _batch_slices(len(group), 8 * n_box_pairs * len(turns)):
            pairs = group[batch]
            idx_a, idx_b = np.divmod(np.arange(n_box_pairs)[:, None], counts_b[pairs])
            a = boxes_a.take(offsets_a[pairs] + idx_a, 1)
            b = boxes_b.take(offsets_b[pairs] + idx_b, 1)
            batch_shards = None if shards is None else shards[:, pairs]
            for results in _Sweep(a, b, target[pairs], turns, steps).placements(
                goal, batch_shards
            ):
                results[0] = pairs[results[0]]
                yield results


class _Sweep:
    """Placement search over model pairs that have the same number of box pairs.

    Attributes:
        ramps: Each trapezoid's start shift, end shift and height, as ``[3, axis, box pair,
            column]``.
        shifts: Candidate shifts per axis as ``[shift, column]``, padded at the top with 0, a shift
            at which nothing overlaps.
        target: The minimum overlap required for each pair.
    """

    def __init__(self, a, b, target, turns, steps):
        candidates = _screen(a, b, target, turns)
        self.pair = np.concatenate(candidates)
        self.turn = np.repeat(turns, list(map(len, candidates)))
        a = a.take(self.pair, 2)
        b = np.concatenate(
            [
                _rotate_boxes(b.take(pairs, 2), turn)
                for pairs, turn in zip(candidates, turns)
            ],
            2,
        )
        origin = a[:3].min(axis=1, keepdims=True) - b[3:].max(axis=1, keepdims=True)
        heights = np.minimum(a[3:] - a[:3], b[3:] - b[:3])
        upper_bounds = heights.prod(axis=0, dtype=float).sum(axis=0)
        # Doubles represent integers exactly below 2^53; larger values need Python integers.
        dtype = float if upper_bounds.max(initial=0) < 2**52 else object
        self.ramps = np.stack(
            [a[:3] - b[3:] - origin, a[3:] - b[:3] - origin, heights], dtype=dtype
        )
        self.target = np.maximum(target, 1).astype(dtype)
        self.steps, self.shifts = steps, {}
        self._keep(upper_bounds * (1 + 1e-9) >= self.target[self.pair])

    def placements(self, goal, shards):
        initial = None
        if goal is SweepMode.ENOUGH and self.ramps.shape[2] <= MOST_SCREENED_BOX_PAIRS:
            initial = _best_per_pair(self._guess())
            exceeds_target = self._is_enough(initial)
            accepted = initial[:, exceeds_target]
            initial = initial[:, ~exceeds_target]
            self._keep(~np.isin(self.pair, accepted[0]))
            yield accepted
        for axis in range(3):
            if not len(self.pair):
                return
            self._offer(axis, self._near_alignments(axis))
            self._keep(self.shifts[axis][-1] > 0)
        columns = np.arange(len(self.pair))
        for axis in range(3) if goal is SweepMode.ALL else ():
            self._fill_in(axis)
        if shards is not None:
            (shard, n_shards), x_shifts = shards[:, self.pair], self.shifts[0]
            self.shifts[0] = _distinct(
                x_shifts * (x_shifts // self.steps[0] % n_shards == shard)
            )
        if goal is SweepMode.ALL:
            yield from self._descend(columns, {})
            return
        best = _best_per_pair(self._climb(columns)) if initial is None else initial
        best = best[:, best[5] >= self.target[best[0]]]
        if goal is SweepMode.ENOUGH:
            columns = columns[~np.isin(self.pair, best[0, self._is_enough(best)])]
        if goal is not SweepMode.GOOD:
            self.target[best[0]] = best[5]
            for results in self._descend(columns, {}):
                best = _best_per_pair(np.hstack([best, results]))
                self.target[best[0]] = best[5]
        yield best

    def _is_enough(self, results):
        return results[5] > (self.target[results[0]] + 1) * (1 + 1e-6)

    def _guess(self):
        """Greedily fix each axis at the better grid point adjacent to its best face alignment."""
        columns = np.arange(len(self.pair))
        lengths = list(self.ramps[2])
        placement = {}
        for axis, step in enumerate(self.steps):
            ramp = self.ramps[:, axis]
            area = lengths[axis - 1] * lengths[axis - 2]
            alignments, overlaps = _face_alignments(
                ramp.astype(np.float32), area.astype(np.float32)
            )
            neighbors = (
                alignments[overlaps.argmax(axis=0), columns].astype(int) // step
                + [[0], [1]]
            ) * step
            overlaps = (_evaluate_trapezoids(neighbors[:, None], *ramp) * area).sum(
                axis=1
            )
            placement[axis] = neighbors[overlaps.argmax(axis=0), columns]
            lengths[axis] = _evaluate_trapezoids(placement[axis], *ramp)
        return self._report(columns, placement, overlaps.max(axis=0))

    def _keep(self, mask):
        self.pair, self.turn = self.pair[mask], self.turn[mask]
        self.ramps = self.ramps.compress(mask, axis=3)
        self.shifts = {
            axis: shifts.compress(mask, axis=1) for axis, shifts in self.shifts.items()
        }

    def _near_alignments(self, axis):
        step, (start, end, height) = self.steps[axis], self.ramps[:, axis]
        alignments = np.vstack([start + height, end - height]).astype(np.int64)
        return np.vstack([alignments // step, -(-alignments // step)]) * step

    def _offer(self, axis, shifts):
        """Set the candidates for ``axis`` to the ``shifts`` whose upper bound meets the target."""
        self.shifts[axis] = _distinct(shifts).astype(self.ramps.dtype)
        is_feasible = (
            self._reach(axis, np.arange(len(self.pair)), {}) >= self.target[self.pair]
        )
        self.shifts[axis] = _distinct(self.shifts[axis] * is_feasible)

    def _fill_in(self, axis):
        """Add the remaining feasible shifts, which form contiguous ranges around the candidates."""
        stride, prev_count = self.steps[axis], 0
        while np.count_nonzero(shifts := self.shifts[axis]) > prev_count:
            self._offer(
                axis,
                np.vstack([np.maximum(shifts - stride, 0), shifts, shifts + stride]),
            )
            stride = 2 * stride
            prev_count = np.count_nonzero(shifts)

    def _reach(self, axis, columns, placement):
        """Return the overlap upper bound of each shift on ``axis``, given a partial placement."""
        area = 1
        for other_axis in {0, 1, 2} - {axis}:
            if other_axis in placement:
                area = area * _evaluate_trapezoids(
                    placement[other_axis], *self.ramps[:, other_axis].take(columns, 2)
                )
            else:
                area = area * self.ramps[2, other_axis].take(columns, 1)
        ramps = self.ramps[:, axis]
        shifts = self.shifts[axis]
        n_shifts = np.count_nonzero(shifts, axis=0)
        upper_bounds = np.zeros((len(shifts), len(columns)), area.dtype)
        if len(area) >= MANY_BOX_PAIRS:
            for column in np.unique(columns):
                mask = columns == column
                overlapping = np.flatnonzero((area[:, mask] > 0).any(axis=1))
                ramp = ramps[:, :, column].take(overlapping, 1)
                weights = area[overlapping][:, mask]
                for batch in _batch_slices(
                    len(shifts), 8 * len(overlapping), len(shifts) - n_shifts[column]
                ):
                    upper_bounds[batch, mask] = (
                        _evaluate_trapezoids(shifts[batch, column, None], *ramp)
                        @ weights
                    )
            return upper_bounds
        # Batch columns with similar shift counts to minimize computation on padding.
        pending = np.argsort(-n_shifts[columns], kind="stable")
        while len(pending) and (max_shifts := n_shifts[columns[pending[0]]]):
            batch, pending = np.split(
                pending, [1 + WORKING_SET // (8 * max_shifts * len(area))]
            )
            candidates, *ramp = (
                rows.take(columns[batch], 1) for rows in (shifts[-max_shifts:], *ramps)
            )
            length = _evaluate_trapezoids(candidates[:, None], *ramp)
            upper_bounds[-max_shifts:, batch] = np.einsum(
                "spc,pc->sc", length, area.take(batch, 1)
            )
        return upper_bounds

    def _climb(self, columns):
        """Run coordinate ascent: fix each axis at its highest upper bound, then refine x and y."""
        placement = {}
        for axis in (0, 1, 2, 0, 1):
            upper_bounds = self._reach(axis, columns, placement)
            placement[axis] = self.shifts[axis][upper_bounds.argmax(axis=0), columns]
        return self._report(columns, placement, upper_bounds.max(axis=0))

    def _descend(self, columns, placement):
        """Yield all completions of the partial placements that meet the current target.

        The caller may raise the target between yields.
        """
        axis = len(placement)
        for batch in _batch_slices(
            len(columns), self.ramps.shape[2] + len(self.shifts[axis])
        ):
            batch_columns, fixed_shifts = columns[batch], {
                ax: shift[batch] for ax, shift in placement.items()
            }
            upper_bounds = self._reach(axis, batch_columns, fixed_shifts)
            parent, shift_idx = np.nonzero(
                (upper_bounds >= self.target[self.pair[batch_columns]]).T
            )
            fixed_shifts = {ax: shift[parent] for ax, shift in fixed_shifts.items()}
            fixed_shifts[axis] = self.shifts[axis][shift_idx, batch_columns[parent]]
            if axis == 2:
                yield self._report(
                    batch_columns[parent], fixed_shifts, upper_bounds[shift_idx, parent]
                )
            else:
                yield from self._descend(batch_columns[parent], fixed_shifts)

    def _report(self, columns, placement, overlap):
        rows = [
            self.pair[columns],
            self.turn[columns],
            placement[0],
            placement[1],
            placement[2],
            overlap,
        ]
        return np.vstack([row.astype(np.int64) for row in rows])


def _screen(a, b, target, turns):
    """Return the pairs that may meet their target for each turn, based on x and y face alignments.

    The best alignment is an upper bound for every grid point. Lengths are exact in the chosen
    precision, and the tolerance on the target far exceeds the rounding error of their products and
    sums.
    """
    _, n_box_pairs, n_pairs = a.shape
    if n_box_pairs > MOST_SCREENED_BOX_PAIRS or target.max() <= 1:
        return [np.arange(n_pairs)] * len(turns)
    dtype = np.float32 if max(a.max(), -a.min(), b.max(), -b.min()) < 2**21 else float
    a = a.astype(dtype)
    b = b.astype(dtype)
    threshold = target * (1 - 1e-4)
    candidates = []
    for turn in turns:
        rotated = _rotate_boxes(b, turn)
        heights = np.minimum(a[3:] - a[:3], rotated[3:] - rotated[:3])
        pairs = np.flatnonzero(heights.prod(axis=0).sum(axis=0) >= threshold)
        for axis in (0, 1):
            ramp = (
                a[axis] - rotated[3 + axis],
                a[3 + axis] - rotated[axis],
                heights[axis],
            )
            area, *ramp = (
                rows.take(pairs, 1) for rows in (heights[1 - axis] * heights[2], *ramp)
            )
            pairs = pairs[
                _face_alignments(ramp, area)[1].max(axis=0) >= threshold[pairs]
            ]
        candidates.append(pairs)
    return candidates


def _face_alignments(ramp, area):
    """Return the face-aligning shifts and the sum of overlap length times ``area`` at each."""
    start, end, height = ramp
    alignments = np.vstack([start + height, end - height])
    overlaps = np.empty_like(alignments)
    for batch in _batch_slices(len(alignments), 8 * area.size):
        overlaps[batch] = np.einsum(
            "spc,pc->sc", _evaluate_trapezoids(alignments[batch, None], *ramp), area
        )
    return alignments, overlaps


def _unpack_boxes(models):
    """Return all boxes as ``[corner coordinate, box]``, with each model's offset and box count."""
    encoded = models.dictionary_encode()
    unique_models = encoded.dictionary.to_pylist()
    indices = encoded.indices.to_numpy()
    boxes = np.frombuffer(b"".join(unique_models), _PACKED_BOX).T.astype(
        np.int64, order="C"
    )
    counts = np.array(
        [len(model) // _PACKED_BOX.itemsize for model in unique_models], np.int64
    )
    return boxes, (np.cumsum(counts) - counts)[indices], counts[indices]


def _rotate_boxes(boxes, turn):
    for _ in range(turn):
        x0, y0, z0, x1, y1, z1 = boxes
        boxes = -y1, x0, z0, -y0, x1, z1
    return np.stack(boxes)


def _evaluate_trapezoids(shifts, start, end, height):
    """Evaluate the trapezoids at the given shifts."""
    length = shifts - start
    np.minimum(length, end - shifts, out=length)
    np.minimum(length, height, out=length)
    return np.maximum(length, 0, out=length)


def _distinct(shifts):
    """Deduplicate and sort each column's positive shifts, with minimal leading zero padding."""
    shifts = np.sort(shifts, axis=0)
    shifts[1:] *= shifts[1:] != shifts[:-1]
    shifts.sort(axis=0)
    return shifts[-np.count_nonzero(shifts, axis=0).max(initial=1) :]


def _best_per_pair(results):
    pair, turn, dx, dy, dz, overlap = results
    results = results[:, np.lexsort((dz, dy, dx, turn, -overlap, pair))]
    return results[:, np.diff(results[0], prepend=-1) != 0]


def _batch_slices(count, item_cost, offset=0):
    batch_size = max(1, WORKING_SET // max(1, int(item_cost)))
    return (
        slice(start, start + batch_size) for start in range(offset, count, batch_size)
    )
