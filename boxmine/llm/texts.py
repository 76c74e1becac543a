"""Shared helpers for text operators: tokenization, byte n-grams and document lookup by key."""

import pickle
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from boxmine.operators.joins import Dimension

BLANKS = r"\x20\x09-\x0D"
WORD = f"[^{BLANKS}]+"
WORDS = f"regexp_extract_all(coalesce(text, ''), r'{WORD}', 0)"

# An n-gram is packed into a 64-bit integer, with a leading sentinel bit that encodes its length.
MAX_GRAM_BYTES = 7
GRAMS_AT_ONCE = 2**20

TEXT_BYTES_AT_ONCE = 2**22


def byte_ngrams(data: bytes, width: int) -> Iterator[np.ndarray]:
    """Yield all n-grams of ``width`` bytes as packed integers, in arrays of bounded length."""
    n_grams = max(len(data) - width + 1, 0)
    windows = np.ndarray(n_grams, ">u8", data + bytes(8), strides=(1,))
    for start in range(0, n_grams, GRAMS_AT_ONCE):
        grams = windows[start : start + GRAMS_AT_ONCE] >> (64 - 8 * width)
        yield grams.view(np.int64) | (1 << 8 * width)


def validate_ngram_order(order: int) -> None:
    """Raise ``ValueError`` unless the order is positive and its n-grams fit in a 64-bit integer."""
    if not 1 <= order <= MAX_GRAM_BYTES:
        raise ValueError(
            f"the n-gram order must be from 1 to {MAX_GRAM_BYTES}, not {order}"
        )


def text_bytes(batch: pa.RecordBatch) -> list[bytes]:
    """Return the batch's ``text`` column as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in batch["text"].cast(pa.large_binary()).to_pylist()]


def slice_batches(
    batches: Iterator[pa.RecordBatch], size: int = 0
) -> Iterator[pa.RecordBatch]:
    """Split batches by text size in bytes to limit the memory used by intermediate copies."""
    for batch in batches:
        end_offsets = pc.binary_length(batch["text"]).fill_null(0).to_numpy().cumsum()
        starts = np.flatnonzero(
            np.diff(end_offsets // (size or TEXT_BYTES_AT_ONCE), prepend=-1)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch[start:stop]
        pa.default_memory_pool().release_unused()


def map_texts(
    rows: DataFrame, map_fn: Callable[[list[bytes]], Sequence[Sequence]], columns: str
) -> DataFrame:
    """Replace the ``text`` column with ``columns`` (a DDL schema string), without a shuffle.

    ``map_fn`` takes a batch of UTF-8 texts and returns one sequence of values per new column.
    """
    new_fields = StructType.fromDDL(columns).fields
    arrow_fields = [
        pa.field(field.name, to_arrow_type(field.dataType)) for field in new_fields
    ]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            result = batch.drop_columns("text")
            for field, values in zip(
                arrow_fields, map_fn(text_bytes(batch)), strict=True
            ):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return rows.mapInArrow(
        map_batches, StructType(rows.drop("text").schema.fields + new_fields)
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition; a plain broadcast only references it."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


def row_key(*columns: str) -> str:
    """Build a null-safe composite key expression from the given columns.

    Ids alone are not enough because they may be null or duplicated. ``text`` is keyed by its hash.
    """
    fields = (
        "xxhash64(text) AS text_hash" if name == "text" else name for name in columns
    )
    return f"struct({', '.join(fields)})"


def filter_by_keys(docs: DataFrame, key: str, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` by a ``semi`` or ``anti`` join of the ``key`` expression against ``keys``.

    ``keys`` must have a single column. All document columns are preserved, regardless of name.
    The documents are not shuffled if the keys are small enough to broadcast.
    """
    packed = docs.selectExpr("struct(*) AS doc", f"{key} AS key")
    return packed.join(broadcast_if_small(keys.toDF("key")), "key", how).select("doc.*")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize the table and add a broadcast hint if it is small enough."""
    dimension = Dimension(table, table.columns)
    return F.broadcast(dimension.table) if dimension.is_small else dimension.table
