"""SQL expressions for axis-aligned boxes, in integer millimetres.

A box is a struct of ``CORNERS`` with ``x0 <= x1`` and so on. A model has an array of boxes.
"""

from boxmine.functions.sql import let, struct_of

AXES = ("x", "y", "z")
CORNERS = ("x0", "y0", "z0", "x1", "y1", "z1")
BOXES_TYPE = (
    "array<struct<" + ", ".join(f"{corner}: bigint" for corner in CORNERS) + ">>"
)

# Coordinates of this magnitude or more are treated as export errors.
COORDINATE_LIMIT = 2**31

_VOLUME_OVERFLOW_ERROR = "raise_error('volume does not fit into 64 bits')"


def component_count(root: str) -> str:
    """Count the components, including nulls. Reads one field to allow nested column pruning."""
    return f"coalesce(array_size({root}.ChildNode.LowPt), 0)"


def are_valid_points(*points: str) -> str:
    """Check that all coordinates are non-null and in range. Spark orders NaN above every number."""
    return " AND ".join(
        f"abs({point}.{axis}) < {COORDINATE_LIMIT}D"
        for point in points
        for axis in AXES
    )


def box_from_corners(low: str, high: str) -> str:
    """Build a box from two opposite corners, truncated toward zero; null if either is invalid."""
    box = struct_of(
        {
            f"{axis}{end}": f"bigint({func}({low}.{axis}, {high}.{axis}))"
            for end, func in enumerate(("least", "greatest"))
            for axis in AXES
        }
    )
    return f"IF({are_valid_points(low, high)}, {box}, NULL)"


def component_boxes(root: str) -> str:
    """Return one box per component, with null for invalid ones. Reads only the corner fields."""
    boxes = (
        f"zip_with({root}.ChildNode.LowPt, {root}.ChildNode.HighPt, "
        f"(low, high) -> {box_from_corners('low', 'high')})"
    )
    return f"coalesce({boxes}, array())"


def extract_boxes(root: str) -> str:
    """Return the valid boxes under a root node. The array may be empty but is never null."""
    return f"array_compact({component_boxes(root)})"


def edge_length(box: str, axis: str) -> str:
    """Return the length of a box along an axis."""
    return f"({box}.{axis}1 - {box}.{axis}0)"


def is_solid(box: str) -> str:
    """Check whether a box has a positive volume."""
    return "(" + " AND ".join(f"{box}.{axis}0 < {box}.{axis}1" for axis in AXES) + ")"


def filter_solid_boxes(boxes: str) -> str:
    """Return the boxes that have a positive volume."""
    return f"filter({boxes}, box -> {is_solid('box')})"


def volume(box: str) -> str:
    """Compute a box's volume in cubic millimetres. Raises on overflow even outside ANSI mode."""
    x, y, z = (edge_length(box, axis) for axis in AXES)
    return f"IF({z} = 0, 0L, coalesce(try_multiply(try_multiply({x}, {y}), {z}), {_VOLUME_OVERFLOW_ERROR}))"


def total_volume(boxes: str) -> str:
    """Sum the box volumes. Overlapping regions are counted once per box."""
    checked_add = f"coalesce(try_add(total, {volume('box')}), {_VOLUME_OVERFLOW_ERROR})"
    return f"aggregate({boxes}, 0L, (total, box) -> {checked_add})"


def overlaps(a: str, b: str) -> str:
    """Check whether two boxes have a positive intersection volume."""
    return (
        "("
        + " AND ".join(f"{_intersection_length(a, b, axis)} > 0" for axis in AXES)
        + ")"
    )


def touches(a: str, b: str) -> str:
    """Check whether two boxes share at least one point."""
    return (
        "("
        + " AND ".join(f"{_intersection_length(a, b, axis)} >= 0" for axis in AXES)
        + ")"
    )


def box_distance(a: str, b: str) -> str:
    """Compute the minimum Euclidean distance between two boxes."""
    squared_gaps = (
        f"pow(least({_intersection_length(a, b, axis)}, 0), 2)" for axis in AXES
    )
    return f"sqrt({' + '.join(squared_gaps)})"


def intersection_volume(a: str, b: str) -> str:
    """Compute the intersection volume of two boxes."""
    product = " * ".join(_intersection_length(a, b, axis) for axis in AXES)
    return f"IF({overlaps(a, b)}, {product}, 0L)"


def total_overlap(boxes_a: str, boxes_b: str) -> str:
    """Sum the intersection volumes over the Cartesian product of two box arrays."""
    inner_sum = f"aggregate(others, total, (part, other) -> part + {intersection_volume('own', 'other')})"
    return let(
        "others", boxes_b, f"aggregate({boxes_a}, 0L, (total, own) -> {inner_sum})"
    )


def bounds(boxes: str) -> str:
    """Compute the bounding box, including zero-volume boxes. Fields are null for an empty array."""
    return struct_of(
        {
            f"{axis}{end}": f"{func}({boxes}.{axis}{end})"
            for end, func in enumerate(("array_min", "array_max"))
            for axis in AXES
        }
    )


def translate_box(box: str, dx: str, dy: str, dz: str) -> str:
    """Translate a box by an offset."""
    offsets = (dx, dy, dz) * 2
    return struct_of(
        {
            corner: f"{box}.{corner} + ({offset})"
            for corner, offset in zip(CORNERS, offsets)
        }
    )


def rotate_box(box: str, turn: str) -> str:
    """Rotate a box by anticlockwise quarter turns about the z axis; each maps (x, y) to (-y, x)."""

    def build_box(x0: str, y0: str, x1: str, y1: str) -> str:
        return struct_of(dict(zip(CORNERS, (x0, y0, f"{box}.z0", x1, y1, f"{box}.z1"))))

    x0, y0, x1, y1 = (f"{box}.{corner}" for corner in ("x0", "y0", "x1", "y1"))
    return f"""CASE pmod({turn}, 4)
        WHEN 0 THEN {build_box(x0, y0, x1, y1)}
        WHEN 1 THEN {build_box(f"-{y1}", x0, f"-{y0}", x1)}
        WHEN 2 THEN {build_box(f"-{x1}", f"-{y1}", f"-{x0}", f"-{y0}")}
        ELSE {build_box(y0, f"-{x1}", y1, f"-{x0}")} END"""


def place_boxes(boxes: str, turn: str, dx: str, dy: str, dz: str) -> str:
    """Rotate, then translate the boxes so their bounding box's maximum corner is (dx, dy, dz)."""
    translated = translate_box(
        "box", f"{dx} - hull.x1", f"{dy} - hull.y1", f"{dz} - hull.z1"
    )
    return let(
        "spun",
        f"transform({boxes}, box -> {rotate_box('box', turn)})",
        let("hull", bounds("spun"), f"transform(spun, box -> {translated})"),
    )


def normalize_shape(boxes: str) -> str:
    """Sort the boxes and translate them so their bounding box's minimum corner is the origin.

    Two models have the same shape if and only if they differ only in position and component order.
    """
    translated = translate_box("box", *(f"-origin.{axis}" for axis in AXES))
    origin = struct_of({axis: f"array_min(parts.{axis}0)" for axis in AXES})
    shape = let("origin", origin, f"sort_array(transform(parts, box -> {translated}))")
    return let("parts", boxes, shape)


def poses(boxes: str) -> str:
    """Return an array of the normalized shapes after 0, 1, 2 and 3 quarter turns."""
    pose = normalize_shape(
        f"transform({boxes}, box -> {rotate_box('box', 'quarters')})"
    )
    return f"transform(sequence(0, 3), quarters -> {pose})"


def pack_boxes(boxes: str) -> str:
    """Pack all corners as big-endian int64s, which Arrow transfers faster than nested values."""
    hex_fields = ", ".join(f"lpad(hex(box.{corner}), 16, '0')" for corner in CORNERS)
    return f"unhex(array_join(transform({boxes}, box -> concat({hex_fields})), ''))"


def fingerprint(boxes: str) -> str:
    """Hash an array of boxes with SHA-256, for use as a join or grouping key."""
    return f"unhex(sha2(string({boxes}), 256))"


def _intersection_length(a: str, b: str, axis: str) -> str:
    return f"(least({a}.{axis}1, {b}.{axis}1) - greatest({a}.{axis}0, {b}.{axis}0))"
