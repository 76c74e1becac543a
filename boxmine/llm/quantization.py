"""Vector compression by product quantization, trained with Lloyd's algorithm on cover trees.

Each block of a partition builds one cover tree (Beygelzimer, Kakade and Langford, 2006) per
subspace, once. Every iteration then traverses the stored trees with the current codebooks. A
subtree with a single candidate centroid is aggregated from prefix sums, without computing distances
for its points. Only the per-centroid totals are shuffled.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxmine.llm.vectors import (
    cluster_totals,
    take_first_points,
    floored_means,
    to_integer_vectors,
    pack_blocks,
    unpack_blocks,
    pack_arrays,
    squared_norms,
    sum_over_blocks,
    unpack_arrays,
)
from boxmine.operators.checkpoints import materialize, stage

# The covering radius shrinks by this factor from a node to its children.
COVER_BASE = 1.3
LEAF_POINTS = 8

# Widens the pruning bounds to absorb floating-point error in the square roots.
_SAFETY_FACTOR = 1 + 1e-12

_CODE_COLUMNS = "code binary, error long"
_CODEBOOKS_TYPE = "array<array<array<double>>>"


@dataclass(frozen=True)
class Quantization:
    """Trained codebooks and the vectors encoded with them.

    Attributes:
        codebooks: Scaled integer centroids, indexed by subspace, entry and dimension.
        codes: ``vec_id``, the passthrough columns, ``code`` with one byte per subspace, and
            ``error``, the squared reconstruction error of the scaled vector.
    """

    codebooks: np.ndarray
    codes: DataFrame


class CoverTree(NamedTuple):
    """A tree of nested balls centred on input points, stored as arrays. Node 0 is the root.

    Attributes:
        points: Reordered so that a node covers the slice ``start:stop``, with its centre first.
        rows: Each point's original row index.
        radius: Maximum distance from a node's centre to its points. Nodes of radius 0 are leaves.
        children: Offsets; the children of node ``i`` are ``range(children[i], children[i + 1])``.
    """

    points: np.ndarray
    rows: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> "CoverTree":
        """Build the tree level by level, splitting until each leaf holds only identical points."""
        rows = np.arange(len(points))
        start = np.array([0])
        stop = np.array([len(points)])
        levels = []
        while len(start):
            node, idx = _expand_ranges(start, stop)
            distances = np.sqrt(
                squared_norms(points[rows[idx]] - points[rows[start[node]]])
            )
            radius = np.maximum.reduceat(distances, _run_starts(node))
            cover_radius = np.where(stop - start > LEAF_POINTS, radius / COVER_BASE, 0)
            node, idx = node[radius[node] > 0], idx[radius[node] > 0]
            centre = _greedy_cover(points[rows[idx]], node, cover_radius)
            by_centre = np.argsort(centre, kind="stable")
            rows[idx] = rows[idx[by_centre]]
            offsets = _run_starts(centre[by_centre])
            levels.append(
                (start, stop, radius, np.bincount(node[offsets], minlength=len(start)))
            )
            start = idx[offsets]
            stop = idx[offsets] + np.diff(offsets, append=len(idx))
        start, stop, radius, n_children = map(np.concatenate, zip(*levels))
        return cls(
            points[rows], rows, start, stop, radius, np.append(1, n_children).cumsum()
        )

    def settle(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return subtrees that partition the points, and the nearest centroid shared within each.

        A centroid is pruned for a subtree if it is more than one diameter further from the centre
        than the nearest centroid. Only nodes with several candidates pass them to their children.
        """
        nodes = np.array([0])
        candidates = np.ones((1, len(centroids)), bool)
        assignments = []
        while len(nodes):
            centres = self.points[self.start[nodes]]
            radius = self.radius[nodes]
            sq_distances = np.full(candidates.shape, np.iinfo(np.int64).max)
            for i, mask in enumerate(candidates.T):
                sq_distances[mask, i] = squared_norms(centres[mask] - centroids[i])
            distances = np.sqrt(sq_distances)
            candidates &= (
                distances
                <= ((distances.min(axis=1) + 2 * radius) * _SAFETY_FACTOR)[:, None]
            )
            resolved = (candidates.sum(axis=1) == 1) | (radius == 0)
            assignments.append((nodes[resolved], sq_distances[resolved].argmin(axis=1)))
            parent, nodes = _expand_ranges(
                self.children[nodes[~resolved]], self.children[nodes[~resolved] + 1]
            )
            candidates = candidates[~resolved][parent]
        return tuple(map(np.concatenate, zip(*assignments)))

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return the sum and count of the points assigned to each centroid."""
        nodes, labels = self.settle(centroids)
        start, stop = self.start[nodes], self.stop[nodes]
        prefix_sums = np.insert(self.points.cumsum(axis=0), 0, 0, axis=0)
        return cluster_totals(
            labels, prefix_sums[stop] - prefix_sums[start], stop - start, len(centroids)
        )

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance, in input order."""
        nodes, node_labels = self.settle(centroids)
        subtree, idx = _expand_ranges(self.start[nodes], self.stop[nodes])
        input_order = np.argsort(self.rows[idx])
        labels = node_labels[subtree[input_order]]
        return labels, squared_norms(self.points[idx[input_order]] - centroids[labels])


def quantize_vectors(
    df: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    n_passes: int = 6,
    scale: int = 4096,
    dimensions: int | None = None,
    keep: Sequence[str] = (),
) -> Quantization:
    """Train a codebook for each of ``n_parts`` equal slices of ``embedding``, and encode every row.

    Components are multiplied by ``scale`` and floored. Codebooks are initialized from the rows with
    the lowest ``vec_id`` (nulls last, ties broken by value). Fewer than ``n_entries`` rows give
    smaller codebooks, and empty input gives no codes. Each iteration assigns every subvector to its
    nearest centroid (the first on a tie) and updates each centroid to the floored mean of its
    subvectors. Unused centroids are unchanged. Duplicate rows are counted separately.

    ``dimensions`` defaults to the most common length divisible by ``n_parts``. Rows are dropped if
    their vector is null, has a different length, or contains a null, non-finite or out-of-range
    value. Columns in ``keep`` are passed through unless their name collides with an output column.
    """
    if (
        min(n_parts, n_entries, scale) < 1
        or n_entries > 256
        or (dimensions or 0) % n_parts
    ):
        raise ValueError(
            "use 1 to 256 entries, a positive scale, and parts that divide the vector"
        )
    vectors = to_integer_vectors(
        df, scale, dimensions or _infer_dimensions(df, n_parts), keep
    )
    forests = materialize(pack_blocks(vectors, partial(_build_forest, n_parts)))
    seeds = take_first_points(vectors, "vec_id", n_entries)
    codebooks = np.empty((n_parts, 0, 0), int)
    if len(seeds):
        codebooks = np.stack(np.hsplit(seeds, n_parts))
        for _ in range(n_passes):
            totals = sum_over_blocks(forests, partial(_codebook_totals, codebooks))
            codebooks = floored_means(totals, codebooks)
    codes = unpack_blocks(forests, partial(_encode, codebooks), _CODE_COLUMNS)
    return Quantization(codebooks, stage(codes))


def encode_vectors(
    df: DataFrame, codebooks: np.ndarray, scale: int = 4096, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode new rows as ``Quantization.codes``, using codebooks trained at the same ``scale``.

    Runs in a single scan without a shuffle. Invalid vectors, ties, duplicate rows and other columns
    are handled as in ``quantize_vectors``. Empty codebooks give no codes.
    """
    n_parts, n_entries, sub_dim = codebooks.shape
    vectors = to_integer_vectors(
        df if n_entries else df.limit(0), scale, n_parts * sub_dim, keep
    )
    forests = pack_blocks(vectors, partial(_build_forest, n_parts))
    return unpack_blocks(forests, partial(_encode, codebooks), _CODE_COLUMNS)


def decode_vectors(
    codes: DataFrame, codebooks: np.ndarray, scale: int = 4096
) -> DataFrame:
    """Add or replace ``embedding`` with the vector reconstructed from ``code``, in input units.

    The result is null if the code is null, has the wrong length, or references a missing entry.
    """
    codebooks_col = F.from_json(
        F.lit(json.dumps((codebooks / scale).tolist())), _CODEBOOKS_TYPE
    )

    def lookup_centroid(codebook: Column, part: Column) -> Column:
        return F.get(
            codebook,
            F.conv(F.hex(F.substring("code", part + 1, 1)), 16, 10).cast("int"),
        )

    has_valid_length = F.length("code") == len(codebooks)
    return codes.withColumn(
        "embedding",
        F.when(
            has_valid_length, F.flatten(F.transform(codebooks_col, lookup_centroid))
        ),
    )


def _infer_dimensions(df: DataFrame, n_parts: int) -> int:
    lengths = df.selectExpr("size(embedding) AS n").where(
        f"n > 0 AND n % {n_parts} = 0"
    )
    most_common = lengths.groupBy("n").count().orderBy(F.desc("count"), "n").first()
    return most_common.n if most_common else n_parts


def _build_forest(n_parts: int, points: np.ndarray) -> bytes:
    return pack_arrays(
        array for part in np.hsplit(points, n_parts) for array in CoverTree.build(part)
    )


def _unpack_trees(forest: bytes) -> Iterator[CoverTree]:
    return (
        CoverTree(*arrays)
        for arrays in batched(unpack_arrays(forest), len(CoverTree._fields))
    )


def _codebook_totals(codebooks: np.ndarray, forest: bytes) -> np.ndarray:
    return np.stack(
        [
            tree.totals(centroids)
            for tree, centroids in zip(_unpack_trees(forest), codebooks)
        ]
    )


def _encode(codebooks: np.ndarray, forest: bytes) -> tuple[list[bytes], np.ndarray]:
    labels, errors = zip(*map(CoverTree.nearest, _unpack_trees(forest), codebooks))
    return list(map(bytes, np.column_stack(labels).astype(np.uint8))), sum(errors)


def _greedy_cover(
    points: np.ndarray, node: np.ndarray, cover_radius: np.ndarray
) -> np.ndarray:
    """Assign each point a covering centre, greedily picking each node's first uncovered point."""
    centre = np.empty(len(points), np.int64)
    uncovered = np.arange(len(points))
    while len(uncovered):
        offsets = _run_starts(node[uncovered])
        centre[uncovered] = np.repeat(
            uncovered[offsets], np.diff(offsets, append=len(uncovered))
        )
        sq_distances = squared_norms(points[uncovered] - points[centre[uncovered]])
        uncovered = uncovered[sq_distances > cover_radius[node[uncovered]] ** 2]
    return centre


def _expand_ranges(
    start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ``[start, stop)`` ranges into parallel arrays of range index and value."""
    sizes = stop - start
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + (stop - sizes.cumsum())[range_ids]


def _run_starts(labels: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(labels, prepend=-1))
