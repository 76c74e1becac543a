"""Checkpoint and stage intermediate results so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession

from boxmine.files import Folder
from boxmine.functions.sql import exprs
from boxmine.session import is_local

_staged_paths: ContextVar[list[str]] = ContextVar("staged")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_checkpoint_dir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute the DataFrame and truncate its lineage with a reliable checkpoint."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(frame.sparkSession))
    checkpointed = frame.checkpoint()
    if (tracked_paths := _staged_paths.get(None)) is not None:
        tracked_paths.append(_checkpoint_path(checkpointed))
    return checkpointed


class LoopState:
    """Holds a loop's materialized ``frame``, keeping only the latest checkpoint on disk."""

    def __init__(self, initial_frame: DataFrame):
        self.frame = materialize(initial_frame)
        self._path = _checkpoint_path(self.frame)

    def advance(self, next_frame: DataFrame) -> None:
        """Materialize ``next_frame`` and delete the previous checkpoint."""
        self.frame = materialize(next_frame)
        Folder(next_frame.sparkSession, self._path).remove()
        self._path = _checkpoint_path(self.frame)


def stage(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet and read it back, optionally in another session.

    Prefer this to ``materialize`` for wide rows, where readers benefit from column pruning, and in
    loops, where checkpoints would propagate ever-growing size estimates across iterations.
    """
    path = scratch_path(frame.sparkSession, "stage")
    _staged_paths.get([]).append(path)
    frame.write.parquet(path)
    return (reader or frame.sparkSession).read.schema(frame.schema).parquet(path)


def snapshot(source: DataFrame) -> DataFrame:
    """Ensure repeatable reads by staging the source unless it is backed by a fixed file list."""
    return source if source.inputFiles() else stage(source)


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage the DataFrame and delete its files on exit; intended for large temporary tables."""
    spark = frame.sparkSession
    path = scratch_path(spark, "stage")
    try:
        frame.write.parquet(path)
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        Folder(spark, path).remove()


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's ``stage`` and ``materialize`` output on exit to limit disk usage."""
    token = _staged_paths.set(tracked_paths := [])
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in tracked_paths:
            Folder(spark, path).remove()


def write_once(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, computing it only if no previous run completed it.

    Each attempt writes to its own directory, and a success marker identifies the completed one.
    Intermediate data staged by ``compute`` is cleaned up.
    """
    marker_dir = Folder(spark, f"{path}/finished")
    if not marker_dir.names():
        attempt_id = uuid.uuid4().hex
        with staging_scope(spark):
            compute().write.parquet(f"{path}/{attempt_id}")
        marker_dir.touch(attempt_id)
    return spark.read.parquet(f"{path}/{marker_dir.names()[0]}")


def observe_metrics(frame: DataFrame, *metrics: str) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics, which become available once the DataFrame is computed."""
    observation = Observation()
    return frame.observe(observation, *exprs(*metrics)), observation


def store_and_count(
    frame: DataFrame, store_fn: Callable[[DataFrame], DataFrame] = materialize
) -> tuple[DataFrame, int]:
    """Materialize or stage the DataFrame and return it with its row count, without a second job."""
    frame, metrics = observe_metrics(frame, "count(*) AS n_rows")
    return store_fn(frame), metrics.get["n_rows"]


def stage_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Stage the DataFrame and return it with its row count."""
    return store_and_count(frame, stage)


def _checkpoint_path(frame: DataFrame) -> str:
    return frame._jdf.logicalPlan().rdd().getCheckpointFile().get()


@cache
def _local_checkpoint_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="boxmine-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
