"""Readers for a dataset directory with one ``<name>.parquet`` file or folder per input table."""

from pyspark.sql import DataFrame, SparkSession

from boxmine import schema
from boxmine.files import Folder

SCHEMAS = {
    "models": schema.MODELS,
    "model_feed": schema.FEED,
    "topic_messages": schema.TOPIC_RECORDS,
    "store_entries": schema.STORE_ENTRIES,
    "pair_requests": schema.PAIR_REQUESTS,
    "placement_trials": schema.PLACEMENT_TRIALS,
    "model_moves": schema.MOVES,
    "probe_models": schema.PROBES,
}

# These tables are expensive to decode. If one is small and has too few files to use all cores,
# repartition it by its key, which also avoids a shuffle during deduplication.
_REPARTITION_KEYS = {
    "models": "_id",
    "model_feed": "message_id",
    "store_entries": "entry_no",
}
_REPARTITION_BELOW_BYTES = 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(_path(data_dir, name))
    return _repartition_if_small(df, data_dir, name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that also picks up files added later."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file only if its path is a glob pattern.
    return _repartition_if_small(
        reader.parquet(_path(data_dir, f"{{{name}}}")), data_dir, name
    )


def _path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _repartition_if_small(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    if name not in _REPARTITION_KEYS:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_files, n_bytes = Folder(df.sparkSession, _path(data_dir, name)).usage()
    if n_files < cores and n_bytes < _REPARTITION_BELOW_BYTES:
        return df.repartition(cores, _REPARTITION_KEYS[name])
    return df
