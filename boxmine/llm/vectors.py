"""Shared helpers for vector operators: integer quantization, block packing and Lloyd's update.

Integer arithmetic keeps sums and distances exact, so results do not depend on partitioning.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from boxmine.functions.sql import exprs

BLOCK_COMPONENTS = 2**20
MAX_CELLS_PER_BATCH = 2**21

# The squared distance between two vectors with at most this norm fits in 64 bits.
MAX_VECTOR_NORM = 1.5e9


def to_integer_vectors(
    df: DataFrame, scale: int, dimensions: int, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``vec_id``, ``keep_cols`` in a ``row`` struct and quantized ``embedding`` as ``point``.

    Each component ``x`` becomes ``floor(scale * x)``. A vector is dropped if it is null, has the
    wrong dimension, contains a null or non-finite component, or its scaled norm exceeds
    ``MAX_VECTOR_NORM``.
    """
    norm = (
        "sqrt(aggregate(embedding, 0D, (so_far, x) -> so_far + double(x) * double(x)))"
    )
    valid_rows = df.where(
        f"size(embedding) = {dimensions} AND {scale} * {norm} <= {MAX_VECTOR_NORM}D"
    )
    return valid_rows.selectExpr(
        "vec_id",
        f"struct({', '.join(f'`{name}`' for name in ('vec_id', *keep_cols))}) AS row",
        f"transform(embedding, x -> int(floor({scale}D * double(x)))) AS point",
    )


def take_first_points(vectors: DataFrame, order_by: str, count: int) -> np.ndarray:
    """Collect the first ``count`` points by ``order_by``, nulls last, breaking ties by value."""
    ranked = vectors.orderBy(*exprs(f"({order_by}) IS NULL", order_by, "point")).limit(
        count
    )
    return np.array([row.point for row in ranked.select("point").collect()], np.int64)


def pack_blocks(
    vectors: DataFrame, init_state: Callable[[np.ndarray], bytes]
) -> DataFrame:
    """Pack each partition into ``rows, state`` blocks of bounded size.

    ``init_state`` builds a block's serialized state from its points.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches):
            points = block["point"].flatten().to_numpy().reshape(len(block), -1)
            rows = pa.ListArray.from_arrays([0, len(block)], block["row"])
            yield pa.record_batch(
                {"rows": rows, "state": [init_state(points.astype(np.int64))]}
            )

    schema = StructType().add("rows", ArrayType(vectors.schema["row"].dataType))
    return vectors.select("row", "point").mapInArrow(
        pack, schema.add("state", "binary")
    )


def unpack_blocks(
    blocks: DataFrame, decode_state: Callable[[bytes], Sequence[Sequence]], columns: str
) -> DataFrame:
    """Expand blocks into rows, adding the ``columns`` that ``decode_state`` reads from a state."""
    new_fields = StructType.fromDDL(columns)
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, state in zip(batch["rows"], batch["state"]):
                values = map(pa.array, decode_state(state.as_py()), arrow_types)
                yield pa.record_batch(
                    [rows.values, *values], names=["row", *new_fields.names]
                )

    row_type = blocks.schema["rows"].dataType.elementType
    passthrough_cols = (
        f"row.`{name}`" for name in row_type.names if name not in new_fields.names
    )
    schema = StructType([*StructType().add("row", row_type), *new_fields])
    return blocks.mapInArrow(unpack, schema).selectExpr(
        *passthrough_cols, *new_fields.names
    )


def sum_over_blocks(
    blocks: DataFrame, map_fn: Callable[[bytes], np.ndarray]
) -> np.ndarray:
    """Map block states to same-shaped arrays and return their flattened element-wise sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = (state.as_py() for batch in batches for state in batch["state"])
        sums = np.ravel(sum(map(map_fn, states)))
        yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    partial_sums = blocks.select("state").mapInArrow(
        sum_partition, "cell long, value long"
    )
    return (
        partial_sums.groupBy("cell")
        .sum("value")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
    )


def cluster_totals(
    cluster_ids: np.ndarray, sums: np.ndarray, counts: np.ndarray | int, n_clusters: int
) -> np.ndarray:
    """Aggregate ``sums`` and ``counts`` into one row per cluster, with the count last."""
    totals = np.zeros((n_clusters, sums.shape[1] + 1), np.int64)
    np.add.at(totals[:, :-1], cluster_ids, sums)
    np.add.at(totals[:, -1], cluster_ids, counts)
    return totals


def floored_means(totals: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute floored centroids from ``cluster_totals``; empty clusters keep their centroid."""
    totals = totals.reshape(*centroids.shape[:-1], -1)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", points, points)


def pack_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays to bytes, downcasting signed integers to the smallest dtype that fits."""
    buffer = io.BytesIO()
    for array in arrays:
        if array.dtype.kind == "i":
            array = array.astype(np.min_scalar_type(-np.abs(array).max(initial=0) - 1))
        np.save(buffer, array)
    return buffer.getvalue()


def unpack_arrays(state: bytes) -> Iterator[np.ndarray]:
    """Deserialize the output of ``pack_arrays``, upcasting signed integers to int64."""
    buffer = io.BytesIO(state)
    while buffer.tell() < len(state):
        array = np.load(buffer)
        yield array.astype(np.int64) if array.dtype.kind == "i" else array


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        batch_size = max(BLOCK_COMPONENTS // len(batch["point"][0]), 1)
        while sum(map(len, buffered)) >= batch_size:
            table = pa.Table.from_batches(buffered)
            yield from table[:batch_size].combine_chunks().to_batches()
            buffered = list(filter(len, table[batch_size:].to_batches()))
    if buffered:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
