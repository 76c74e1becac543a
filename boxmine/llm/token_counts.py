"""Compute document lengths from flat token files that have no index.

Each file is a sequence of little-endian token ids, with an end-of-document id after each document.
Files of any size are split into blocks that are read in parallel.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxmine.files import Folder
from boxmine.llm.texts import resolve_file_system
from boxmine.operators.checkpoints import stage
from boxmine.operators.joins import lookup_join
from boxmine.session import task_count


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``path, length`` for files matching a path or glob, without reading their contents."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def document_token_counts(
    files: DataFrame, separator: int, token_bytes: int = 2, block_tokens: int = 2**22
) -> DataFrame:
    """Return ``path, doc_no, first_token, n_tokens, terminated`` for each document in the files.

    ``files`` holds ``path`` and ``length`` in bytes. Documents are numbered from 0 in each file.
    ``n_tokens`` excludes the separator, so consecutive separators produce an empty document.
    Tokens after a file's last separator form a document with ``terminated`` set to false. Trailing
    bytes that do not form a complete token id are ignored. Duplicate file entries count once;
    empty files and rows with nulls are skipped. Paths without a scheme are resolved against the
    session's default file system.
    """
    qualified_files = files.withColumn("path", _qualified_path(files.sparkSession))
    ranges = _split_into_blocks(qualified_files, token_bytes, block_tokens)
    blocks = stage(_find_separators(ranges, separator, token_bytes))

    # The prefix scan reads only two values per block: roughly 10,000 rows for a 100 GB file.
    window = "PARTITION BY path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    block_offsets = blocks.selectExpr(
        "path",
        "start",
        f"coalesce(sum(n_separators) OVER ({window}), 0) AS docs_before",
        f"coalesce(max(last_separator) OVER ({window}), -1) AS separator_before",
    )
    unterminated = (
        "stop = file_tokens AND coalesce(last_separator, separator_before) < stop - 1"
    )
    return (
        lookup_join(blocks, block_offsets, ["path", "start"])
        .selectExpr(
            "*",
            f"if({unterminated}, array_append(separators, stop), separators) AS ends",
        )
        .selectExpr(
            "*",
            "slice(array_prepend(ends, separator_before), 1, size(ends)) AS befores",
        )
        .selectExpr("*", "posexplode(arrays_zip(befores, ends)) AS (i, doc)")
        .selectExpr(
            "path",
            "docs_before + i AS doc_no",
            "doc.befores + 1 AS first_token",
            "doc.ends - doc.befores - 1 AS n_tokens",
            "doc.ends < file_tokens AS terminated",
        )
    )


def _qualified_path(spark: SparkSession) -> Column:
    """Qualify the ``path`` column as Spark does, since Arrow treats unqualified paths as local."""
    root, working_dir = (Folder(spark, path).uri().removesuffix("/") for path in "/.")
    path = F.col("path")
    prefix = F.when(path.rlike(r"^[\w+.-]+:/"), "").when(path.startswith("/"), root)
    return F.concat(prefix.otherwise(f"{working_dir}/"), path)


def _split_into_blocks(
    files: DataFrame, token_bytes: int, block_tokens: int
) -> DataFrame:
    """Return evenly partitioned blocks as ``path, file_tokens, start, stop``, in token units."""
    file_sizes = files.selectExpr("path", f"length div {token_bytes} AS file_tokens")
    return (
        file_sizes.where("path IS NOT NULL AND file_tokens > 0")
        .distinct()
        .selectExpr(
            "*", f"explode(sequence(0, file_tokens - 1, {block_tokens})) AS start"
        )
        .selectExpr("*", f"least(start + {block_tokens}, file_tokens) AS stop")
        .repartition(task_count(files.sparkSession))
    )


def _find_separators(blocks: DataFrame, separator: int, token_bytes: int) -> DataFrame:
    """Add each block's file-relative separator positions, their count and the last position."""
    token_dtype = np.dtype(f"<u{token_bytes}")

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                fs, path = resolve_file_system(block["path"])
                start = block["start"]
                n_tokens = block["stop"] - block["start"]
                with fs.open_input_file(path) as file:
                    data = file.read_at(n_tokens * token_bytes, start * token_bytes)
                tokens = np.frombuffer(data, token_dtype, n_tokens)
                positions = pa.array([start + np.flatnonzero(tokens == separator)])
                yield batch.slice(row_index, 1).append_column("separators", positions)

    schema = (
        "path string, file_tokens long, start long, stop long, separators array<long>"
    )
    return blocks.mapInArrow(scan_blocks, schema).selectExpr(
        "*",
        "size(separators) AS n_separators",
        "array_max(separators) AS last_separator",
    )
