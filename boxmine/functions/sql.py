"""Small helpers for composing SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for methods such as ``agg`` that do not accept them."""
    return [F.expr(expression) for expression in expressions]


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct with the given field names and values."""
    members = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"named_struct({members})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def once(value: str, name: str) -> str:
    """Build a select expression that evaluates an expensive value once per row.

    Catalyst inlines a plain alias into every filter that references it, but does not inline
    generator output. A select can contain only one such expression.
    """
    return f"explode(array({value})) AS {name}"


def suffix_columns(columns: Iterable[str], suffix: str) -> list[str]:
    """Build select expressions that append ``suffix`` to each column name."""
    return [f"{column} AS {column}{suffix}" for column in columns]
