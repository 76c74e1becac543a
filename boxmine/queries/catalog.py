"""Registry of the built-in queries, used by the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from boxmine.queries import (
    collection,
    feed,
    geometry,
    learning,
    mining,
    pairs,
    publishing,
    streams,
)

_QUERY_MODULES = (
    publishing,
    feed,
    collection,
    geometry,
    pairs,
    mining,
    learning,
    streams,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: func
        for module in _QUERY_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(func).parameters) == ["spark", "data_dir"]
    }
