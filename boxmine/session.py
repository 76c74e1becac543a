"""SparkSession setup for the CLI and tests, and library settings read from any session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.boxmine.broadcastBytes"
ROWS_PER_TASK = "spark.boxmine.rowsPerTask"
TABLE_BUCKETS = "spark.boxmine.tableBuckets"

_LIMITS = {BROADCAST_BYTES: 48 * 2**20, ROWS_PER_TASK: 100_000, TABLE_BUCKETS: 8}

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One mining run overflows the default codegen cache, and streams reuse all of its classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state holds every message id, which would fill the heap with the default store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("boxmine")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SESSION_DEFAULTS, **(conf or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def limit(spark: SparkSession, name: str) -> int:
    """Return the session's ``BROADCAST_BYTES``, ``ROWS_PER_TASK`` or ``TABLE_BUCKETS`` setting."""
    return int(spark.conf.get(name, str(_LIMITS[name])))


def task_count(spark: SparkSession) -> int:
    """Return the partition count for small, CPU-bound stages that AQE would otherwise coalesce."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        max(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))), 4 * cores
    )


@contextmanager
def run_concurrently(spark: SparkSession, step: Callable[[], None]) -> Iterator[None]:
    """Run ``step`` concurrently with the ``with`` block, in the same job group and staging scope.

    Waits for ``step`` to finish on exit, and raises if either the step or the block fails.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
        yield
        future.result()
