"""Numeric features of solid shapes, invariant to translation and quarter-turn rotation."""

from pyspark.sql import DataFrame

from boxmine.functions.boxes import (
    AXES,
    bounds,
    edge_length,
    filter_solid_boxes,
    touches,
    volume,
)
from boxmine.functions.profiles import clash_volume
from boxmine.functions.sql import let, once, struct_of


def box_size_features(box: str) -> dict[str, str]:
    """Return log-scaled expressions for a box's longer and shorter horizontal edges and height."""
    x, y, z = (edge_length(box, axis) for axis in AXES)
    return {
        "long": f"log1p(greatest({x}, {y}))",
        "short": f"log1p(least({x}, {y}))",
        "height": f"log1p({z})",
    }


def _volume_weighted_mean(expr: str) -> str:
    """Compute the volume-weighted mean of ``expr`` over the boxes in ``parts``."""
    return f"aggregate(parts, 0D, (total, box) -> total + {volume('box')} / volume * ({expr}))"


def _log_stddev(axis: str) -> str:
    """Compute the log standard deviation of the volume distribution along an axis."""
    midpoint = f"(box.{axis}0 + box.{axis}1) / 2"
    variance = _volume_weighted_mean(
        f"pow({midpoint} - centre, 2) + pow({edge_length('box', axis)}, 2) / 12"
    )
    return let("centre", _volume_weighted_mean(midpoint), f"ln({variance}) / 2")


_SIZE_FEATURES = box_size_features("box")
_CONTACT_COUNTS = (
    f"transform(parts, a -> size(filter(parts, b -> {touches('a', 'b')})) - 1)"
)

MEASURES = {
    "n_parts": "ln(size(parts))",
    "n_sizes": f"ln(size(array_distinct(transform(parts, box -> {struct_of(_SIZE_FEATURES)}))))",
    "n_levels": "ln(size(array_union(parts.z0, parts.z1)))",
    "volume": "ln(volume)",
    **{f"hull_{name}": size for name, size in box_size_features("hull").items()},
    "emptiness": " + ".join(box_size_features("hull").values()) + " - ln(volume)",
    "spread_long": f"greatest({_log_stddev('x')}, {_log_stddev('y')})",
    "spread_short": f"least({_log_stddev('x')}, {_log_stddev('y')})",
    "spread_height": _log_stddev("z"),
    **{
        f"mean_{name}": _volume_weighted_mean(size)
        for name, size in _SIZE_FEATURES.items()
    },
    **{
        f"{agg}_{name}": f"array_{agg}(transform(parts, box -> {size}))"
        for agg in ("min", "max")
        for name, size in _SIZE_FEATURES.items()
    },
    "upright_share": _volume_weighted_mean(
        f"int({_SIZE_FEATURES['height']} > {_SIZE_FEATURES['long']})"
    ),
    "parallel_share": f"abs({_volume_weighted_mean(f'sign({edge_length("box", "x")} - {edge_length("box", "y")})')})",
    "clash_share": f"{clash_volume('parts')} / volume",
    "min_contacts": f"array_min({_CONTACT_COUNTS})",
    "max_contacts": f"array_max({_CONTACT_COUNTS})",
}


def with_measures(shapes: DataFrame) -> DataFrame:
    """Replace ``boxes`` with a ``measures`` array in ``MEASURES`` order. Requires ``volume``."""
    features_sql = ", ".join(f"double({expr})" for expr in MEASURES.values())
    return (
        shapes.where("volume > 0")
        .selectExpr("* EXCEPT (boxes)", once(filter_solid_boxes("boxes"), "parts"))
        .selectExpr(
            "* EXCEPT (parts)",
            once(let("hull", bounds("parts"), f"array({features_sql})"), "measures"),
        )
    )
