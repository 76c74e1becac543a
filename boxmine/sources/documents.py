"""Database and file I/O for model documents and collector messages."""

from pyspark.sql import DataFrame, SparkSession

from boxmine import schema
from boxmine.functions.documents import unwrap_id

# Spark's default timestamp format drops microseconds, which are needed to order model versions.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "lineSep": "\n",
}


def model_scan(
    spark: SparkSession,
    format: str = "parquet",
    path: str | None = None,
    **options: str,
) -> DataFrame:
    """Read a collection as ``_id, RootNode`` from any Spark source.

    For ``mongodb``, put the MongoDB connector on the classpath and pass ``connection.uri``,
    ``database`` and ``collection``. ``json`` reads a JSON Lines export: ids may be wrapped as
    ``{"$oid": ...}``, a missing id defaults to a hash of the document's content, and a malformed
    line raises an error. For untrusted input, see ``boxmine.plans.ingest``.
    """
    reader = spark.read.format(format)
    if format != "json":
        return reader.schema(schema.MODELS).load(path, **options)
    documents = reader.schema(f"_id variant, RootNode {schema.ROOT_NODE}").load(
        path, **{"mode": "FAILFAST", **options}
    )
    model_id = f"coalesce(string({unwrap_id('_id')}), sha2(to_json(RootNode), 256))"
    return documents.selectExpr(f"{model_id} AS _id", "RootNode")


def write_model_files(models: DataFrame, path: str) -> None:
    """Deduplicate documents by ``_id`` and write them as JSON Lines. ``path`` must not exist."""
    documents = models.dropDuplicates(["_id"])
    documents.selectExpr("named_struct('$oid', _id) AS _id", "RootNode").write.json(
        path
    )


def write_message_files(feed: DataFrame, path: str) -> None:
    """Write collector messages as JSON Lines. ``path`` must not exist."""
    feed.write.options(**_JSON_OPTIONS).json(path)


def read_message_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines messages, failing on malformed envelopes. Bodies are not validated."""
    return (
        spark.read.schema(schema.FEED)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(path)
    )


def stream_message_files(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_message_files``, but return a stream that reads each file once."""
    reader = spark.readStream.schema(schema.FEED)
    return reader.options(mode="FAILFAST", **_JSON_OPTIONS).json(path)
