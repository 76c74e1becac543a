"""Component-level statistics across the collection: names, sizes and joints."""

from pyspark.sql import DataFrame

from boxmine.functions.boxes import (
    AXES,
    extract_boxes,
    edge_length,
    filter_solid_boxes,
    touches,
)
from boxmine.functions.sql import exprs
from boxmine.functions.text import name_hash
from boxmine.operators.collection import select_per_model
from boxmine.operators.geometry import box_volumes
from boxmine.operators.ranking import top_per_group

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def component_names(models: DataFrame) -> DataFrame:
    """Return ``model_id, component_no, name`` for every component, with or without geometry."""
    names = select_per_model(models, "RootNode.ChildNode.Name.name AS names")
    return names.selectExpr("model_id", "posexplode(names) AS (component_no, name)")


def with_hash_key(df: DataFrame, column: str) -> DataFrame:
    """Add ``hash_key``, an integer hash of a string column."""
    return df.selectExpr("*", f"{name_hash(column)} AS hash_key")


def hash_key_collisions(names: DataFrame) -> DataFrame:
    """Return hash keys shared by different names, with name, component and model counts."""
    name_counts = with_hash_key(
        names.where("name IS NOT NULL").groupBy("model_id", "name").count(), "name"
    )
    is_first_in_model = (
        "row_number() OVER (PARTITION BY model_id, hash_key ORDER BY name) = 1"
    )
    return (
        name_counts.selectExpr("*", f"{is_first_in_model} AS counts_model")
        .groupBy("hash_key", "name")
        .agg(*exprs("sum(count) AS n_components", "count_if(counts_model) AS n_models"))
        .groupBy("hash_key")
        .agg(
            *exprs(
                "count(*) AS n_names",
                "sum(n_components) AS n_components",
                "sum(n_models) AS n_models",
                "min(name) AS first_name",
                "max(name) AS last_name",
            )
        )
        .where("n_names > 1")
    )


def quantity_takeoff(boxes: DataFrame) -> DataFrame:
    """Aggregate box count, model count and volume by key and name, by each alone, and overall.

    Flagging one row per model, and per model and name, turns the distinct counts into sums, so the
    cube runs over pre-aggregated rows.
    """
    grain = (
        "element_at(array('key_name', 'key', 'name', 'all'), int(grouping_id()) + 1)"
    )
    sum_exprs = ("sum(n_boxes) AS n_boxes", "sum(volume_mm3) AS volume_mm3")
    return (
        box_volumes(boxes)
        .groupBy("model_id", "key_value", "name")
        .agg(*exprs("count(*) AS n_boxes", "sum(volume_mm3) AS volume_mm3"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY model_id ORDER BY name) = 1 AS is_first",
        )
        .groupBy("key_value", "name")
        .agg(*exprs(*sum_exprs, "count(*) AS n_users", "count_if(is_first) AS n_first"))
        .cube("key_value", "name")
        .agg(
            *exprs(
                *sum_exprs,
                f"{grain} AS grain",
                "IF(grouping(name) = 0, sum(n_users), sum(n_first)) AS n_models",
            )
        )
        .select("grain", "key_value", "name", "n_boxes", "n_models", "volume_mm3")
    )


def common_component_sizes(boxes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequent sizes per component name, ignoring rotation about the z axis."""
    size_columns = ["long_mm", "short_mm", "height_mm"]
    size_counts = (
        boxes.selectExpr(
            "name",
            "greatest(x1 - x0, y1 - y0) AS long_mm",
            "least(x1 - x0, y1 - y0) AS short_mm",
            "z1 - z0 AS height_mm",
        )
        .where("name IS NOT NULL AND short_mm > 0 AND height_mm > 0")
        .groupBy("name", *size_columns)
        .agg(*exprs("count(*) AS n_boxes"))
    )
    totals = size_counts.groupBy("name").agg(*exprs("sum(n_boxes) AS n_named"))
    return (
        top_per_group(
            size_counts, ["name"], ["n_boxes DESC", *size_columns], top_n, "size_rank"
        )
        .join(totals, "name")
        .selectExpr(
            "name", "size_rank", *size_columns, "n_boxes", "n_boxes / n_named AS share"
        )
    )


def approx_volume_quantiles(boxes: DataFrame) -> DataFrame:
    """Return the approximate 5th, 50th and 95th percentiles of solid box volume per name."""
    quantiles = (
        f"percentile_approx(volume_mm3, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY})"
    )
    return (
        box_volumes(boxes.where("name IS NOT NULL"))
        .where("volume_mm3 > 0")
        .groupBy("name")
        .agg(*exprs("count(*) AS n_boxes", f"{quantiles} AS q"))
        .selectExpr(
            "name", "n_boxes", "q[0] AS p05_mm3", "q[1] AS p50_mm3", "q[2] AS p95_mm3"
        )
    )


def recurring_joints(models: DataFrame, min_models: int = 2) -> DataFrame:
    """Return the joints that occur in at least ``min_models`` models.

    A joint is a pair of touching solid boxes, identified by their sizes and relative offset.
    """
    joint_columns = {
        **{
            f"{box}_{axis}": edge_length(box, axis)
            for box in ("a", "b")
            for axis in AXES
        },
        **{f"d{axis}": f"b.{axis}0 - a.{axis}0" for axis in AXES},
    }
    preceding_neighbours = (
        f"filter(slice(boxes, 1, i), other -> {touches('other', 'b')})"
    )
    return (
        select_per_model(
            models,
            f"sort_array({filter_solid_boxes(extract_boxes('RootNode'))}) AS boxes",
        )
        .selectExpr("*", "posexplode(boxes) AS (i, b)")
        .selectExpr("model_id", "b", f"explode({preceding_neighbours}) AS a")
        .selectExpr(
            "model_id", *(f"{expr} AS {name}" for name, expr in joint_columns.items())
        )
        .groupBy("model_id", *joint_columns)
        .count()
        .groupBy(*joint_columns)
        .agg(*exprs("count(*) AS n_models", "sum(count) AS n_joints"))
        .where(f"n_models >= {min_models}")
    )
