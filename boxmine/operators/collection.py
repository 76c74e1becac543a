"""Document-level operators for a model collection: a table of ``_id`` and a nested ``RootNode``.

An id uniquely identifies a document, so rows with the same id are duplicate reads and count once.
"""

from pyspark.sql import DataFrame

from boxmine.functions.boxes import (
    AXES,
    are_valid_points,
    extract_boxes,
    component_count,
    filter_solid_boxes,
    total_volume,
)
from boxmine.functions.sql import exprs, once
from boxmine.operators.ranking import top_per_group

# Select expressions derived from the ``RootNode`` column.
KEY_VALUE = "RootNode.KeyValue AS key_value"
N_COMPONENTS = f"{component_count('RootNode')} AS n_components"
VOLUME_MM3 = f"{total_volume(extract_boxes('RootNode'))} AS volume_mm3"

_VERDICT = f"""CASE
    WHEN RootNode IS NULL THEN 'no_root'
    WHEN {component_count("RootNode")} = 0 THEN 'no_components'
    WHEN size({filter_solid_boxes(extract_boxes("RootNode"))}) = 0 THEN 'no_volume'
    WHEN RootNode.KeyValue IS NULL THEN 'no_key'
    ELSE 'ok' END AS verdict"""


def select_per_model(models: DataFrame, *columns: str) -> DataFrame:
    """Return one row per model with ``model_id`` and the given select expressions.

    Projecting before deduplication keeps unused fields out of the scan and the shuffle.
    """
    return models.selectExpr("_id AS model_id", *columns).dropDuplicates(["model_id"])


def model_distinct(models: DataFrame) -> DataFrame:
    """Deduplicate full documents by ``_id`` and add ``n_copies``, the input row count per id."""
    return models.groupBy("_id").agg(
        *exprs("first(RootNode) AS RootNode", "count(*) AS n_copies")
    )


def model_count(models: DataFrame) -> DataFrame:
    """Return a single row with the total row count and the distinct model count."""
    return models.agg(*exprs("count(*) AS n_rows", "count(DISTINCT _id) AS n_models"))


def model_sql(models: DataFrame, sql: str, view: str = "models") -> DataFrame:
    """Register the deduplicated documents as a temporary view and run ``sql`` in their session.

    Deduplication uses a window function so that Spark can still prune unused nested fields.
    """
    top_per_group(models, ["_id"], ["_id"], 1, "_copy").drop(
        "_copy"
    ).createOrReplaceTempView(view)
    return models.sparkSession.sql(sql)


def model_corners(models: DataFrame) -> DataFrame:
    """Return each model's high and low corner arrays, exactly as stored."""
    return select_per_model(
        models,
        "RootNode.ChildNode.HighPt AS high_pts",
        "RootNode.ChildNode.LowPt AS low_pts",
    )


def model_json(models: DataFrame) -> DataFrame:
    """Serialize each model's full root node to JSON."""
    return select_per_model(models, "to_json(RootNode) AS total_json")


def validate_models(models: DataFrame) -> DataFrame:
    """Return each model's recommendation eligibility as ``verdict``, along with defect counts.

    ``n_skipped`` counts components without a valid box. Of the rest, ``n_fractional`` have a
    non-integer coordinate, ``n_swapped`` have reversed corners and ``n_flat`` have zero volume.
    """

    def count_defects(check: str) -> str:
        defect = " OR ".join(
            check.format(f"part.low.{axis}", f"part.high.{axis}") for axis in AXES
        )
        return f"size(filter(parts, part -> {defect}))"

    valid_parts = f"""array_compact(zip_with(RootNode.ChildNode.LowPt, RootNode.ChildNode.HighPt,
        (low, high) -> IF({are_valid_points("low", "high")}, struct(low AS low, high AS high), NULL)))"""
    with_parts = models.selectExpr(
        "*", N_COMPONENTS, once(f"coalesce({valid_parts}, array())", "parts")
    )
    return select_per_model(
        with_parts,
        _VERDICT,
        "n_components",
        "n_components - size(parts) AS n_skipped",
        f"{count_defects('{} % 1 != 0 OR {} % 1 != 0')} AS n_fractional",
        f"{count_defects('bigint({}) > bigint({})')} AS n_swapped",
        f"{count_defects('bigint({}) = bigint({})')} AS n_flat",
    )


def unusable_models(models: DataFrame) -> DataFrame:
    """Return the full documents that cannot be recommended, deduplicated, with ``verdict``."""
    return (
        models.selectExpr("*", _VERDICT)
        .where("verdict != 'ok'")
        .dropDuplicates(["_id"])
    )
