"""Geometry queries: box dimensions, component names, transformations and spatial joins."""

from pyspark.sql import DataFrame, SparkSession

from boxmine.functions.boxes import CORNERS
from boxmine.operators import components, geometry, kits, moves, spatial, structures
from boxmine.sources.datasets import read_table

_MOVED_BOX = ("move_id", "box_no", "model_id", *CORNERS)


def model_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the collection to one row per box, with integer min and max coordinates."""
    return _boxes(spark, data_dir).drop("key_value")


def box_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume of each component."""
    volumes = geometry.box_volumes(_boxes(spark, data_dir))
    return volumes.select("model_id", "box_no", "volume_mm3", "volume_m3")


def model_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the component volumes of each model."""
    return geometry.model_volume(read_table(spark, data_dir, "models"))


def model_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's bounding box and extents."""
    return geometry.model_bounds(read_table(spark, data_dir, "models"))


def model_net_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's summed volume with its net volume, which counts overlaps once."""
    return geometry.model_net_volume(read_table(spark, data_dir, "models"))


def component_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise component distances within each model."""
    return geometry.component_distances(read_table(spark, data_dir, "models"))


def translate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate a model's boxes by the offset of each proposed move."""
    translated = moves.translate_models(
        _load_move_boxes(spark, data_dir), "dx", "dy", "dz"
    )
    return translated.select(*_MOVED_BOX)


def rotate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate a model's boxes for each proposed move, by default about its minimum corner."""
    pivot = ("coalesce(pivot_x, min_x)", "coalesce(pivot_y, min_y)")
    rotated = moves.rotate_models(
        _load_move_boxes(spark, data_dir), "angle_deg", *pivot
    )
    return rotated.select(*_MOVED_BOX)


def hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each component's name to an integer key."""
    names = components.component_names(read_table(spark, data_dir, "models"))
    return components.with_hash_key(names, "name")


def hash_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash collisions between distinct component names."""
    names = components.component_names(read_table(spark, data_dir, "models"))
    return components.hash_key_collisions(names)


def quantity_takeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate component counts and volumes by key and name, with subtotals."""
    return components.quantity_takeoff(_boxes(spark, data_dir))


def common_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent sizes per component type."""
    return components.common_component_sizes(_boxes(spark, data_dir))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate volume quantiles per component name."""
    return components.approx_volume_quantiles(_boxes(spark, data_dir))


def recurring_joints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-component joints that recur across models."""
    return components.recurring_joints(read_table(spark, data_dir, "models"))


def frequent_component_kits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of component sizes, with a minimum support of five models."""
    return kits.frequent_component_kits(read_table(spark, data_dir, "models"))


def box_overlap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all clashes between components of different models."""
    return spatial.box_overlap_join(_boxes(spark, data_dir))


def move_clash_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect clashes with other models before and after each proposed translation."""
    return spatial.move_clash_check(
        read_table(spark, data_dir, "model_moves"),
        read_table(spark, data_dir, "models"),
    )


def nearest_foreign_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each component's nearest neighbour in another model, within five metres."""
    return spatial.nearest_foreign_component(_boxes(spark, data_dir))


def connected_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group touching models into connected structures."""
    return structures.connected_structures(read_table(spark, data_dir, "models"))


def _boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.model_boxes(read_table(spark, data_dir, "models"))


def _load_move_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return moves.join_moves_to_boxes(
        read_table(spark, data_dir, "model_moves"),
        read_table(spark, data_dir, "models"),
    )
