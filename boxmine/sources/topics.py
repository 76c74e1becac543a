"""Read Kafka records and decode trigger messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxmine.functions.text import decode_utf8

# Any message on this topic triggers a refresh of the published lists.
TRIGGER_TOPIC = "order"


def kafka_records(
    spark: SparkSession, servers: str, topic: str = TRIGGER_TOPIC, **options: str
) -> DataFrame:
    """Subscribe to a Kafka topic. Requires Spark's Kafka connector on the classpath."""
    kafka_options = {"kafka.bootstrap.servers": servers, "subscribe": topic, **options}
    return from_kafka_columns(spark.readStream.format("kafka").load(**kafka_options))


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match ``schema.TOPIC_RECORDS``."""
    return records.selectExpr(
        "offset AS topic_offset",
        "topic",
        "partition AS topic_partition",
        "timestamp AS sent_at",
        "key AS msg_key",
        "value AS msg_value",
    )


def decode_messages(records: DataFrame, topic: str = TRIGGER_TOPIC) -> DataFrame:
    """Decode one topic's keys and values as UTF-8, without deduplicating redeliveries."""
    return records.where(F.col("topic") == topic).selectExpr(
        "topic_partition",
        "topic_offset",
        "sent_at",
        f"{decode_utf8('msg_key')} AS key_text",
        f"{decode_utf8('msg_value')} AS value_text",
    )


def topic_stream(records: DataFrame, topic: str = TRIGGER_TOPIC) -> DataFrame:
    """Decode and deduplicate messages. No watermark is set, so late data is never dropped."""
    return decode_messages(records, topic).dropDuplicates(
        ["topic_partition", "topic_offset"]
    )
