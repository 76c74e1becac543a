"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import json
import math
from datetime import datetime

import pytest


def collect_rows(df):
    """Collect the DataFrame's rows as tuples of native Python values."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def normalize_value(value):
    """Normalize a value so that missing fields equal null and NaN equals its JSON representation."""
    if isinstance(value, dict):
        return {
            name: normalize_value(item)
            for name, item in sorted(value.items())
            if item is not None
        }
    if isinstance(value, list):
        return [normalize_value(item) for item in value]
    if isinstance(value, float):
        return value + 0.0 if math.isfinite(value) else json.dumps(value)
    return value


def assert_same_rows(actual, expected):
    """Assert rows match, pairing them by leading columns. An expected dict also matches its JSON."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        cell_pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _matches(*pair) for pair in cell_pairs
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _matches(actual, expected):
    if isinstance(expected, dict) and isinstance(actual, str):
        actual = json.loads(actual)
    if isinstance(expected, float) and actual is not None:
        return actual == pytest.approx(expected, rel=1e-9)
    return normalize_value(actual) == normalize_value(expected)


def _sort_key(row):
    return [
        repr(cell.timestamp() if isinstance(cell, datetime) else cell) for cell in row
    ]
