"""Helpers for measuring a job's Parquet reads and writes."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq


@contextmanager
def track_written_files(folder):
    """Yield a list that is populated on exit with the new Parquet files under ``folder``."""
    existing_files = set(Path(folder).rglob("part-*.parquet"))
    new_files = []
    yield new_files
    new_files.extend(set(Path(folder).rglob("part-*.parquet")) - existing_files)


def count_parquet_rows(files):
    return sum(pq.read_metadata(file).num_rows for file in files)


def count_scanned_rows(scan):
    """Return the Parquet scan's output row count. The plan must only filter and project."""
    scan.collect()
    scan_node = scan._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan_node.metrics().get("numOutputRows").get().value()
