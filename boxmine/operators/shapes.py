"""Deduplicate a collection of models into distinct shapes.

Similarity is translation-invariant, so all models with the same boxes, up to translation, are
interchangeable. Working on shapes makes a million copies of one assembly cost as much as one.
"""

from pyspark.sql import DataFrame

from boxmine.functions.boxes import (
    AXES,
    extract_boxes,
    fingerprint,
    poses,
    normalize_shape,
    total_volume,
)
from boxmine.functions.sql import exprs
from boxmine.operators.collection import KEY_VALUE, select_per_model
from boxmine.operators.joins import lookup_join

# Log2 of the HyperLogLog sketch's bucket count; gives about 1% standard error.
SKETCH_BITS = 13

_BOXES = f"{normalize_shape(extract_boxes('RootNode'))} AS boxes"
_SHAPE = f"{fingerprint('boxes')} AS shape"


def with_shape(documents: DataFrame, *select_exprs: str) -> DataFrame:
    """Select ``select_exprs`` plus the root node's origin-aligned ``boxes`` and their hash."""
    return documents.selectExpr(*select_exprs, _BOXES).selectExpr("*", _SHAPE)


def with_volume(shapes: DataFrame) -> DataFrame:
    """Add ``volume``, the total volume of ``boxes``."""
    return shapes.selectExpr("*", f"{total_volume('boxes')} AS volume")


def model_shapes(models: DataFrame) -> DataFrame:
    """Return ``model_id, key_value, boxes, shape``. Models without boxes share an empty shape."""
    return select_per_model(models, KEY_VALUE, _BOXES).selectExpr("*", _SHAPE)


def distinct_shapes(members: DataFrame) -> DataFrame:
    """Return ``shape, shape_id, n_models, boxes, volume``. ``shape_id`` is the lowest model ID."""
    return with_volume(
        members.groupBy("shape").agg(
            *exprs(
                "min(model_id) AS shape_id",
                "count(*) AS n_models",
                "first(boxes) AS boxes",
            )
        )
    )


def collection_shapes(models: DataFrame) -> DataFrame:
    """Return a collection's ``distinct_shapes``, for callers that do not need per-model rows."""
    return distinct_shapes(model_shapes(models))


def shape_catalog(models: DataFrame) -> DataFrame:
    """List each distinct shape with its size and the number of models and keys that use it."""
    return (
        model_shapes(models)
        .where("size(boxes) > 0")
        .groupBy("shape")
        .agg(
            *exprs(
                "min(model_id) AS shape_id",
                "count(*) AS n_models",
                "count(DISTINCT key_value) AS n_keys",
                "first(boxes) AS boxes",
            )
        )
        .selectExpr(
            "* EXCEPT (shape, boxes)",
            "size(boxes) AS n_boxes",
            f"{total_volume('boxes')} AS volume_mm3",
            *(f"array_max(boxes.{axis}1) AS extent_{axis}" for axis in AXES),
        )
    )


def congruent_model_groups(models: DataFrame) -> DataFrame:
    """Map each model to the lowest-ID one equal to it after translation and ``turn`` quarter turns."""
    members = model_shapes(models).where("size(boxes) > 0")
    # A group has at most four shapes, so the window partitions stay small.
    group_window = "OVER (PARTITION BY array_min(poses))"
    groups = (
        distinct_shapes(members)
        .selectExpr(
            "*", f"transform({poses('boxes')}, pose -> {fingerprint('pose')}) AS poses"
        )
        .selectExpr(
            "shape",
            "shape_id",
            f"min(struct(shape_id, poses)) {group_window} AS head",
            f"sum(n_models) {group_window} AS group_size",
        )
        .selectExpr(
            "shape",
            "shape_id",
            "head.shape_id AS group_id",
            "group_size",
            "int(array_position(head.poses, shape)) - 1 AS turn",
        )
    )
    return lookup_join(members.select("model_id", "shape"), groups, ["shape"]).drop(
        "shape"
    )


def approx_distinct_shapes(models: DataFrame) -> DataFrame:
    """Count non-empty models per key and estimate their distinct shapes with HyperLogLog."""
    estimate = f"hll_sketch_estimate(hll_sketch_agg(xxhash64(boxes), {SKETCH_BITS}))"
    return (
        model_shapes(models)
        .where("key_value IS NOT NULL AND size(boxes) > 0")
        .groupBy("key_value")
        .agg(
            *exprs("count(*) AS n_models", f"least({estimate}, count(*)) AS est_shapes")
        )
    )
