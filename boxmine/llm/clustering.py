"""K-means that recomputes distances only for vectors whose assignment may have changed.

Implements the heap algorithm of Hamerly and Drake (2015). A vector's margin is the distance to its
second-nearest centroid minus the distance to its nearest. When centroids move, the decrease in all
margins of a cluster has a common upper bound, the drift. Each cluster therefore keeps a min-heap
keyed by margin plus cumulative drift at insertion, and a vector is popped and reassigned only once
the cumulative drift reaches its key.

Each block of a partition has its own heaps. Only cluster totals are shuffled, never the vectors.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boxmine.llm.vectors import (
    MAX_CELLS_PER_BATCH,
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
from boxmine.operators.checkpoints import LoopState, stage

_HEAP_ENTRY = np.dtype([("expiry", "f8"), ("member", "i4")])
_MEMBER_COLUMNS = "cluster int, distance long"

# Expire heap entries slightly early to absorb floating-point error in the square roots and sums.
_SAFETY_FACTOR = 1 - 1e-12


@dataclass(frozen=True)
class Clustering:
    """The result of k-means clustering.

    Attributes:
        centroids: One integer row per cluster, on the same scale as the quantized vectors.
        members: ``vec_id``, the passthrough columns, ``cluster`` and the squared ``distance`` to
            its centroid.
        n_compared: Number of vectors compared with the centroids in each assignment step.
    """

    centroids: np.ndarray
    members: DataFrame
    n_compared: tuple[int, ...]


@dataclass
class HeapBlock:
    """A block of points with their assignments, per-cluster heaps and per-cluster totals."""

    points: np.ndarray
    clusters: np.ndarray
    totals: np.ndarray
    n_compared: int
    heaps: list[list[tuple[float, int]]]

    @classmethod
    def assigned(cls, points: np.ndarray, centroids: np.ndarray) -> "HeapBlock":
        """Create a block with each point assigned to its nearest centroid."""
        clusters = np.zeros(len(points), np.int64)
        totals = cluster_totals(clusters, points, 1, len(centroids))
        block = cls(points, clusters, totals, 0, [[] for _ in centroids])
        block._compare(np.arange(len(points)), centroids, np.zeros(len(centroids)))
        return block

    @classmethod
    def load(cls, state: bytes) -> "HeapBlock":
        """Deserialize a block written by ``save``."""
        totals, n_compared, points, clusters, entries = unpack_arrays(state)
        offsets = totals[:-1, -1].cumsum()
        heaps = [heap.tolist() for heap in np.split(entries, offsets)]
        return cls(points, clusters, totals, int(n_compared), heaps)

    def save(self) -> bytes:
        """Serialize the block to bytes, with its totals first."""
        entries = np.array(
            [entry for heap in self.heaps for entry in heap], _HEAP_ENTRY
        )
        return pack_arrays(
            [
                self.totals,
                np.array(self.n_compared),
                self.points,
                self.clusters,
                entries,
            ]
        )

    def follow(self, centroids: np.ndarray, drift: np.ndarray) -> None:
        """Reassign the points whose heap key is at most their cluster's cumulative ``drift``."""
        expired = []
        for heap, cluster_drift in zip(self.heaps, drift.tolist()):
            while heap and heap[0][0] <= cluster_drift:
                expired.append(heapq.heappop(heap)[1])
        self._compare(np.array(expired, np.int64), centroids, drift)

    def _compare(
        self, point_indices: np.ndarray, centroids: np.ndarray, drift: np.ndarray
    ) -> None:
        self.n_compared, k = len(point_indices), len(centroids)
        for batch in np.array_split(
            point_indices, len(point_indices) * k // MAX_CELLS_PER_BATCH + 1
        ):
            points = self.points[batch]
            nearest, upper, lower = _find_two_nearest(points, centroids)
            changed = nearest != self.clusters[batch]
            self.totals -= cluster_totals(
                self.clusters[batch[changed]], points[changed], 1, k
            )
            self.totals += cluster_totals(nearest[changed], points[changed], 1, k)
            self.clusters[batch] = nearest
            expiries = (lower + drift[nearest]) * _SAFETY_FACTOR - upper
            for cluster, entry in zip(
                nearest.tolist(), zip(expiries.tolist(), batch.tolist())
            ):
                heapq.heappush(self.heaps[cluster], entry)


def cluster_vectors(
    df: DataFrame,
    dimensions: int,
    n_clusters: int = 16,
    n_passes: int = 3,
    scale: int = 64,
    seed: int = 1,
    keep: Sequence[str] = (),
) -> Clustering:
    """Cluster the ``embedding`` column, producing exactly the same result as Lloyd's algorithm.

    Components are multiplied by ``scale`` and floored. The initial centroids are the rows with the
    smallest SHA-256 of ``<seed>:<vec_id>``, with null ids last and ties broken by value. Fewer rows
    than ``n_clusters`` yield fewer clusters, and empty input yields no members. Each pass assigns
    every vector to its nearest centroid (the first on a tie) and updates each centroid to the
    floored mean of its vectors. Empty clusters keep their centroid. A final assignment follows the
    last pass. Duplicate rows are counted separately.

    Rows are dropped if their vector is null, does not have length ``dimensions``, or contains a
    null, non-finite or out-of-range value. Columns listed in ``keep`` are passed through unless
    their name collides with an output column.
    """
    if min(dimensions, n_clusters, scale) < 1:
        raise ValueError("dimensions, n_clusters and scale must be at least 1")
    vectors = to_integer_vectors(df, scale, dimensions, keep)
    centroids = seeds = take_first_points(
        vectors, f"sha2('{seed}:' || vec_id, 256)", n_clusters
    )
    blocks = LoopState(
        pack_blocks(vectors, lambda points: HeapBlock.assigned(points, seeds).save())
    )
    drift, n_compared = np.zeros(len(seeds)), []
    while len(seeds):
        stats = sum_over_blocks(blocks.frame, _block_stats)
        n_compared.append(int(stats[-1]))
        new_centroids = floored_means(stats[:-1], centroids)
        if len(n_compared) > n_passes or np.array_equal(new_centroids, centroids):
            break
        centroids, drift = new_centroids, drift + max_margin_decrease(
            centroids, new_centroids
        )
        blocks.advance(_update_assignments(blocks.frame, centroids, drift))

    def get_assignments(state: bytes) -> tuple[np.ndarray, np.ndarray]:
        block = HeapBlock.load(state)
        return block.clusters, squared_norms(block.points - centroids[block.clusters])

    members = stage(unpack_blocks(blocks.frame, get_assignments, _MEMBER_COLUMNS))
    return Clustering(centroids, members, tuple(n_compared))


def assign_vectors(
    df: DataFrame, centroids: np.ndarray, scale: int = 64, keep: Sequence[str] = ()
) -> DataFrame:
    """Assign new rows to existing centroids that were fitted at the same ``scale``.

    The result has the schema of ``Clustering.members``. This is a single scan with no shuffle, and
    the centroids are not updated. Invalid vectors, ties, duplicate rows and extra columns are
    handled as in ``cluster_vectors``. The result is empty if there are no centroids.
    """

    def assign_block(points: np.ndarray) -> bytes:
        batches = np.array_split(
            points, len(points) * len(centroids) // MAX_CELLS_PER_BATCH + 1
        )
        clusters = np.concatenate(
            [_find_two_nearest(batch, centroids)[0] for batch in batches]
        )
        return pack_arrays([clusters, squared_norms(points - centroids[clusters])])

    df = df if len(centroids) else df.limit(0)
    blocks = pack_blocks(
        to_integer_vectors(df, scale, centroids.shape[-1], keep), assign_block
    )
    return unpack_blocks(
        blocks, lambda state: list(unpack_arrays(state)), _MEMBER_COLUMNS
    )


def max_margin_decrease(
    old_centroids: np.ndarray, new_centroids: np.ndarray
) -> np.ndarray:
    """Bound each cluster's margin decrease by its centroid's shift plus the largest other shift."""
    shifts = np.sqrt(squared_norms(new_centroids - old_centroids))
    second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
    return shifts + np.where(shifts == largest, second_largest, largest)


def _find_two_nearest(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each point's nearest centroid index and its distances to the two nearest centroids."""
    squared_distances = squared_norms(points)[:, None] - 2 * points @ centroids.T
    squared_distances += squared_norms(centroids)
    distances = np.column_stack(
        [np.sqrt(squared_distances), np.full(len(points), np.inf)]
    )
    return (
        squared_distances.argmin(axis=1),
        *np.partition(distances, 1, axis=1)[:, :2].T,
    )


def _block_stats(state: bytes) -> np.ndarray:
    """Return a block's flattened totals, followed by the number of points last compared."""
    arrays = unpack_arrays(state)
    return np.append(next(arrays), next(arrays))


def _update_assignments(
    blocks: DataFrame, centroids: np.ndarray, drift: np.ndarray
) -> DataFrame:
    def update_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, state in enumerate(batch["state"]):
                block = HeapBlock.load(state.as_py())
                block.follow(centroids, drift)
                yield pa.record_batch(
                    {"rows": batch["rows"].take([i]), "state": [block.save()]}
                )

    return blocks.mapInArrow(update_blocks, blocks.schema)
