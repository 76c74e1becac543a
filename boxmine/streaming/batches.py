"""Helpers for starting streaming queries and processing micro-batches with batch code."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from boxmine.operators.checkpoints import stage, staging_scope


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or with ``availableNow`` if it is unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", str(checkpoint)).trigger(**trigger).start()
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(rows, label)`` for every non-empty micro-batch.

    The label is unchanged when a batch is replayed after a restart. The rows are staged first, so
    the handler can read them repeatedly and use AQE, which streaming plans do not support.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with staging_scope(spark):
            rows = stage(batch, spark)
            if not rows.isEmpty():
                handler(rows, f"{query_id}-{batch_id}")

    return start(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        interval,
    )
