"""Helpers for building small test inputs."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxmine.sources.datasets import SCHEMAS

START = datetime(2025, 3, 3, tzinfo=UTC)


def at(seconds):
    return START + timedelta(seconds=seconds)


def component(box, name="beam", is_set=False):
    """Build a component with ``box[:3]`` as ``LowPt`` and ``box[3:]`` as ``HighPt``, unsorted."""
    low, high = (
        {
            axis: None if value is None else float(value)
            for axis, value in zip("xyz", corner)
        }
        for corner in (box[:3], box[3:])
    )
    return {
        "HighPt": high,
        "IsSet": {"set": is_set},
        "LowPt": low,
        "Name": {"name": name},
        "Origin": low,
        "YPRangle": {"pitch": 0.0, "roll": 90.0, "yaw": -90.0},
    }


def root(key, *parts):
    """Build a root node. Each part is a box tuple, a component dict or None."""
    children = [component(part) if isinstance(part, tuple) else part for part in parts]
    return {"ChildNode": children, "KeyValue": key}


def body(model_id, root_node):
    return json.dumps({"_id": {"$oid": model_id}, "RootNode": root_node})


def make_message(message_id, text, sent=0, delay=1, sender="desk-1"):
    return message_id, sender, at(sent), at(sent + delay), text


def make_topic_record(
    offset, sent, key=b"desk-1", value=b"refresh", topic="order", partition=0
):
    return offset, topic, partition, at(sent), key, value


def arrow_table(table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark, table_name, rows):
    """Create a DataFrame from tuples using the named table's schema."""
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def add_file(folder, table_name, rows):
    """Append rows to a dataset table as a new Parquet part file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Streams ignore hidden files, so write to one and rename it to prevent partial reads.
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / ".arriving"
    pq.write_table(arrow_table(table_name, rows), temp_path)
    temp_path.rename(part_path)


def write_dataset(folder, **tables):
    """Write a complete dataset. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        add_file(folder, table_name, tables.get(table_name, []))
    return str(folder)
