"""Per-model boxes, volumes and bounds. The only shuffle is for deduplication."""

from pyspark.sql import DataFrame

from boxmine.functions.boxes import (
    AXES,
    CORNERS,
    bounds,
    extract_boxes,
    component_boxes,
    edge_length,
    intersection_volume,
    filter_solid_boxes,
    total_volume,
    volume,
)
from boxmine.functions.sql import exprs, let, once
from boxmine.operators.collection import KEY_VALUE, select_per_model

MM3_PER_M3 = "1E9"

# Select expression that packs the flat corner columns of ``model_boxes`` into a box struct.
AS_BOX = f"struct({', '.join(CORNERS)}) AS box"


def model_geometry(models: DataFrame) -> DataFrame:
    """Return one row per model: ``model_id``, ``key_value`` and the ``boxes`` array."""
    return select_per_model(models, KEY_VALUE, f"{extract_boxes('RootNode')} AS boxes")


def model_boxes(models: DataFrame) -> DataFrame:
    """Return one row per valid component: ``model_id, key_value, box_no, name`` and its corners.

    ``box_no`` is the component's position in the document, so skipped components leave gaps.
    """
    return (
        select_per_model(
            models,
            KEY_VALUE,
            f"{component_boxes('RootNode')} AS boxes",
            "RootNode.ChildNode.Name.name AS names",
        )
        .selectExpr(
            "model_id", "key_value", "names", "posexplode(boxes) AS (box_no, box)"
        )
        .where("box IS NOT NULL")
        .selectExpr("model_id", "key_value", "box_no", "names[box_no] AS name", "box.*")
    )


def box_volumes(boxes: DataFrame) -> DataFrame:
    """Add ``volume_mm3`` and ``volume_m3`` to a table with corner columns."""
    return (
        boxes.selectExpr("*", AS_BOX)
        .selectExpr("* EXCEPT (box)", f"{volume('box')} AS volume_mm3")
        .selectExpr("*", f"volume_mm3 / {MM3_PER_M3} AS volume_m3")
    )


def model_volume(models: DataFrame) -> DataFrame:
    """Return each model's box count and summed volume, in mm^3 and as ``total_volume`` in m^3."""
    return (
        model_geometry(models)
        .selectExpr(
            "model_id",
            "size(boxes) AS n_boxes",
            f"{total_volume('boxes')} AS volume_mm3",
        )
        .selectExpr("*", f"volume_mm3 / {MM3_PER_M3} AS total_volume")
    )


def model_hulls(models: DataFrame) -> DataFrame:
    """Return the bounding box ``hull`` and ``n_boxes`` for each model with at least one box."""
    hull_struct = f"struct({bounds('boxes')} AS hull, size(boxes) AS n_boxes)"
    hulls = select_per_model(
        models, f"{let('boxes', extract_boxes('RootNode'), hull_struct)} AS outline"
    )
    return hulls.selectExpr("model_id", "outline.*").where("n_boxes > 0")


def model_bounds(models: DataFrame) -> DataFrame:
    """Return the minimum, maximum and extent per axis for each model with at least one box."""
    return model_hulls(models).selectExpr(
        "model_id",
        *(f"hull.{axis}0 AS min_{axis}" for axis in AXES),
        *(f"hull.{axis}1 AS max_{axis}" for axis in AXES),
        *(f"{edge_length('hull', axis)} AS extent_{axis}" for axis in AXES),
    )


def component_distances(models: DataFrame) -> DataFrame:
    """Return the Euclidean distance between the minimum corners of each box pair in a model."""
    squared_distance = " + ".join(f"pow(a.{axis}0 - b.{axis}0, 2)" for axis in AXES)
    return (
        select_per_model(models, f"{component_boxes('RootNode')} AS boxes")
        .selectExpr("*", "posexplode(boxes) AS (box_b, b)")
        .where("b IS NOT NULL")
        .selectExpr(
            "model_id", "box_b", "b", "posexplode(slice(boxes, 1, box_b)) AS (box_a, a)"
        )
        .where("a IS NOT NULL")
        .selectExpr(
            "model_id", "box_a", "box_b", f"sqrt({squared_distance}) AS distance_mm"
        )
    )


def model_net_volume(models: DataFrame) -> DataFrame:
    """Return each model's summed volume, union volume and clashes (overlapping box pairs).

    With fewer than three clashing pairs no point lies in three boxes, so subtracting the clash
    volumes gives the union. Other models use a plane sweep: they are split into slabs along x and
    then into columns along y, which reduces the problem to a union of z intervals.
    """
    preceding_overlaps = (
        f"transform(slice(boxes, 1, i), b -> {intersection_volume('a', 'b')})"
    )
    clash_volumes = (
        f"flatten(transform(boxes, (a, i) -> array_remove({preceding_overlaps}, 0L)))"
    )
    covered_height = """aggregate(
        sort_array(transform(pillar.boxes, box -> struct(box.z0 AS low, box.z1 AS high))),
        struct(0L AS filled, bigint(NULL) AS top),
        (below, span) -> struct(
            below.filled + greatest(span.high - greatest(span.low, below.top), 0) AS filled,
            greatest(span.high, below.top) AS top)).filled"""
    union_volume = f"sum(slab.length * pillar.length * {covered_height})"
    return (
        select_per_model(
            models, f"{filter_solid_boxes(extract_boxes('RootNode'))} AS boxes"
        )
        .selectExpr("*", once(clash_volumes, "clashes"))
        .selectExpr(
            "model_id",
            f"{total_volume('boxes')} AS volume_mm3",
            "bigint(size(clashes)) AS n_clashes",
            "aggregate(clashes, 0L, (total, clash) -> total + clash) AS clash_mm3",
            f"IF(size(clashes) < 3, NULL, {_slabs('boxes', 'x')}) AS slabs",
        )
        .selectExpr("* EXCEPT (slabs)", "explode_outer(slabs) AS slab")
        .selectExpr("*", f"explode_outer({_slabs('slab.boxes', 'y')}) AS pillar")
        .groupBy("model_id", "volume_mm3", "n_clashes", "clash_mm3")
        .agg(*exprs(f"coalesce({union_volume}, volume_mm3 - clash_mm3) AS net_mm3"))
        .select("model_id", "volume_mm3", "net_mm3", "n_clashes", "clash_mm3")
    )


def _slabs(boxes: str, axis: str) -> str:
    """Build SQL for the non-empty intervals between consecutive faces and the boxes spanning each."""
    spanning_boxes = f"filter({boxes}, box -> box.{axis}0 < cut AND cut <= box.{axis}1)"
    slab = f"struct(cut - get(cuts, i - 1) AS length, {spanning_boxes} AS boxes)"
    return let(
        "cuts",
        f"sort_array(array_union({boxes}.{axis}0, {boxes}.{axis}1))",
        f"filter(transform(cuts, (cut, i) -> {slab}), stretch -> size(stretch.boxes) > 0)",
    )
