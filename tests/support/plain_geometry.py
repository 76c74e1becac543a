"""Reference implementation of box geometry. A box is ``(x0, y0, z0, x1, y1, z1)``."""

import math
from fractions import Fraction
from functools import cache

import numpy as np

GRID_STEPS = (200, 200, 10)
ALL_TURNS = (0, 1, 2, 3)


def get_field(value, *path):
    """Return a nested field, or None if any part of the path is missing."""
    for name in path:
        value = None if value is None else value.get(name)
    return value


def components(root):
    return get_field(root, "ChildNode") or []


def raw_corners(component):
    values = [
        get_field(component, point, axis)
        for point in ("LowPt", "HighPt")
        for axis in "xyz"
    ]
    return (
        values
        if all(value is not None and abs(value) < 2**31 for value in values)
        else None
    )


def normalize_corners(corners):
    low, high = corners[:3], corners[3:]
    return (*map(min, low, high), *map(max, low, high))


def numbered_boxes(root):
    return {
        box_no: normalize_corners([int(value) for value in corners])
        for box_no, component in enumerate(components(root))
        if (corners := raw_corners(component))
    }


def boxes(root):
    return tuple(numbered_boxes(root).values())


def edge_lengths(box):
    return tuple(box[axis + 3] - box[axis] for axis in range(3))


def volume(some_boxes):
    return sum(math.prod(edge_lengths(box)) for box in some_boxes)


def summarize_root(root):
    """Return a root node's key, component count and volume."""
    return get_field(root, "KeyValue"), len(components(root)), volume(boxes(root))


def hull(some_boxes):
    columns = list(zip(*some_boxes))
    return (*map(min, columns[:3]), *map(max, columns[3:]))


def translate(some_boxes, offset):
    return tuple(
        tuple(v + d for v, d in zip(box, (*offset, *offset))) for box in some_boxes
    )


def turn(some_boxes, quarter_turns):
    for _ in range(quarter_turns % 4):
        some_boxes = [
            normalize_corners((-b[1], b[0], b[2], -b[4], b[3], b[5]))
            for b in some_boxes
        ]
    return tuple(some_boxes)


def shape(some_boxes):
    return tuple(sorted(translate(some_boxes, [-low for low in hull(some_boxes)[:3]])))


def overlap_lengths(a, b):
    return [min(a[axis + 3], b[axis + 3]) - max(a[axis], b[axis]) for axis in range(3)]


def shared(a, b):
    return math.prod(max(length, 0) for length in overlap_lengths(a, b))


def overlap(boxes_a, boxes_b):
    return sum(shared(a, b) for a in boxes_a for b in boxes_b)


def place(a, b, quarter_turns, dx=0, dy=0, dz=0):
    b = turn(b, quarter_turns)
    return translate(
        b, [low - high + d for low, high, d in zip(hull(a), hull(b)[3:], (dx, dy, dz))]
    )


def score(overlap_volume, a, b):
    return overlap_volume / math.sqrt(volume(a) * volume(b)) if overlap_volume else 0.0


def min_passing_overlap(a, b, threshold=0.8):
    """Return the minimum overlap whose score is strictly above the threshold."""
    return math.isqrt(int(Fraction(str(threshold)) ** 2 * volume(a) * volume(b))) + 1


def sweep(a, b, quarter_turns, steps, at_least):
    """Search one rotation's full grid for ``(dx, dy, dz, overlap)`` rows with ``overlap >= at_least``."""
    fixed = np.array(a)
    moving = np.array(place(a, b, quarter_turns))
    shifts, lengths = [], []
    for axis, step in enumerate(steps):
        low, high = fixed[:, None, axis], fixed[:, None, axis + 3]
        if step == 1:
            # Overlap is linear between shifts where faces align, so only check those breakpoints.
            breakpoints = [
                bound - moving[:, face]
                for bound in (low, high)
                for face in (axis, axis + 3)
            ]
            axis_shifts = np.unique(breakpoints)
        else:
            axis_shifts = np.arange(0, high.max() - moving[:, axis].min() + 1, step)
        start, end = (
            moving[:, face] + axis_shifts[:, None, None] for face in (axis, axis + 3)
        )
        length = np.maximum(np.minimum(high, end) - np.maximum(low, start), 0)
        shifts.append(axis_shifts)
        lengths.append(length.reshape(len(axis_shifts), -1).astype(float))
    x, y, z = lengths
    i, j = np.nonzero((x * z.max(axis=0)) @ y.T >= at_least)
    overlaps = (x[i] * y[j]) @ z.T
    row, k = np.nonzero(overlaps >= at_least)
    columns = [
        shifts[0][i[row]],
        shifts[1][j[row]],
        shifts[2][k],
        overlaps[row, k].astype(np.int64),
    ]
    return np.stack(columns, axis=1)


@cache
def best_placement(a, b, turns=ALL_TURNS, steps=GRID_STEPS, at_least=1):
    """Return the best ``(turn, dx, dy, dz, overlap)``, or all zeros if no overlap reaches ``at_least``."""
    best = (0, 0, 0, 0, 0)
    for quarter_turns in turns if a and b else ():
        placements = sweep(a, b, quarter_turns, steps, max(at_least, best[4] + 1))
        if len(placements):
            best = (quarter_turns, *placements[placements[:, 3].argmax()].tolist())
    return best


def best_overlap(a, b, **search_options):
    return best_placement(shape(a), shape(b), **search_options)[4]


def passing_overlap(a, b, threshold=0.8, turns=ALL_TURNS):
    """Return the maximum overlap if its score exceeds the threshold, otherwise 0."""
    min_overlap = min_passing_overlap(a, b, threshold)
    if (
        sum(min(volume([box_a]), volume([box_b])) for box_a in a for box_b in b)
        < min_overlap
    ):
        return 0
    return best_overlap(a, b, turns=turns, at_least=min_overlap)


def union_volume(some_boxes):
    """Compute the volume of the union of the boxes using coordinate compression."""
    coords = [
        sorted({box[face] for box in some_boxes for face in (a, a + 3)})
        for a in range(3)
    ]
    occupied = np.zeros([max(len(axis_coords) - 1, 0) for axis_coords in coords], bool)
    for box in some_boxes:
        occupied[
            tuple(
                slice(coords[a].index(box[a]), coords[a].index(box[a + 3]))
                for a in range(3)
            )
        ] = 1
    return sum(
        math.prod(coords[axis][i + 1] - coords[axis][i] for axis, i in enumerate(cell))
        for cell in np.argwhere(occupied)
    )
