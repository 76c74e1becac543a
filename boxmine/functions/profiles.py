"""Per-shape statistics that bound the overlap of two shapes, regardless of their placement.

A point covered by ``a`` boxes of A and ``b`` boxes of B counts ``a*b`` times toward the
overlap, and ``a*b <= min(a, b) + a(a-1)/2 + b(b-1)/2``. Therefore

    overlap <= shared volume + clash(A) + clash(B),

where a shape's clash is the sum of the pairwise intersection volumes of its own boxes. The overlap
is also at most the shared volume times the greater depth (the most boxes covering any one point).

To bound the shared volume, slice both shapes perpendicular to an axis. In each slice they share at
most the smaller cross-section. Bucket the range of cross-section areas into ``LAYERS`` layers:
a shape's volume in each layer is translation-invariant, and two shapes share at most the smaller
of their volumes in each layer.
"""

from boxmine.functions.boxes import AXES, edge_length, overlaps, intersection_volume
from boxmine.functions.sql import let, struct_of

# Layer k covers the areas from 2^n to 2^(n+1) for every n where n % LAYERS == k.
LAYERS = 8

_FIELDS = [
    "volume",
    "clash",
    "depth",
    *(f"{axis}{i}" for axis in AXES for i in range(LAYERS)),
]
_TYPES = dict.fromkeys(_FIELDS, "double") | {"volume": "bigint", "depth": "int"}

PROFILE_TYPE = f"struct<{', '.join(map(': '.join, _TYPES.items()))}>"
SLABS_TYPE = "array<struct<length: bigint, area: double>>"


def shape_profile(boxes: str, volume: str) -> str:
    """Build a struct of a solid shape's ``volume``, ``clash``, ``depth`` and layer volumes."""
    values = [volume, clash_volume(boxes), _depth_upper_bound(boxes)]
    values += [f"layers[{i}]" for i in range(len(AXES) * LAYERS)]
    return let(
        "layers",
        f"concat({', '.join(_layer_volumes(boxes, axis) for axis in AXES)})",
        struct_of(
            {name: f"coalesce({value}, 0)" for name, value in zip(_FIELDS, values)}
        ),
    )


def as_non_nullable(profile: str) -> str:
    """Make a profile non-nullable so that ``could_overlap`` compiles without null checks.

    With null checks, the generated join code exceeds the JVM's method size limit for JIT
    compilation and runs about 50 times slower.
    """
    return f"coalesce({profile}, {struct_of(dict.fromkeys(_FIELDS, '0'))})"


def restore_profile(profile: str) -> str:
    """Prepare a stored profile for ``as_non_nullable``; Spark reads every field as nullable."""
    return struct_of({name: f"coalesce({profile}.{name}, 0)" for name in _FIELDS})


def could_overlap(a: str, b: str, target: str) -> str:
    """Return false only if the profiled shapes overlap by less than ``target`` in every rotation.

    The sum of both volumes equals twice the shared volume plus the differences between the layers.
    """
    depth = f"greatest({a}.depth, {b}.depth)"
    min_shared = f"greatest({target} - {a}.clash - {b}.clash, {target} / {depth})"
    max_difference = f"(1 + 1E-9) * (0D + {a}.volume + {b}.volume) - 2 * {min_shared}"
    return " AND ".join(
        f"{difference} <= {max_difference}" for difference in _differences(a, b)
    )


def estimate_similarity(a: str, b: str) -> str:
    """Estimate the similarity of two profiles. Not a bound: clashes raise it proportionally."""
    sides = "pair.a", "pair.b"
    difference = f"greatest({', '.join(_differences(*sides))})"
    shared_volume = f"(0D + pair.a.volume + pair.b.volume - {difference}) / 2"
    densities = " * ".join(
        f"(1 + 2 * {x}.clash / {x}.volume) / {x}.volume" for x in sides
    )
    # Access the fields inside a lambda; otherwise Catalyst would duplicate the join condition for
    # every subset of them.
    return let(
        "pair", struct_of({"a": a, "b": b}), f"{shared_volume} * sqrt({densities})"
    )


def match_range(profile: str, threshold: float) -> tuple[str, str]:
    """Return a profile's volume range, such that the ranges of any two similar shapes intersect.

    The overlap is at most ``depth(A) * volume(B)``, and at most ``volume(B)`` plus both clashes.
    Solving both for B's volume gives a lower bound that depends only on A and an upper bound that
    depends only on B.
    """
    t = f"{threshold}D"
    clash_ratio = f"({profile}.clash / {profile}.volume)"
    ratio = f"greatest({t} - try_divide({clash_ratio} * {profile}.depth, {t}), {t} / {profile}.depth)"
    return (
        f"{profile}.volume * pow(least({ratio}, 1), 2)",
        f"{profile}.volume * pow(1 + {clash_ratio}, 2)",
    )


def area_range(profile: str, z_slabs: str, threshold: float) -> tuple[str, str]:
    """Return an area range from a profile and its z ``slabs``; ranges of similar shapes intersect.

    For any area ``c``, the shared volume is at most A's volume in cross-sections beyond ``c`` plus
    B's volume within ``c``. The range excludes equal tails of the volume, so shapes with disjoint
    ranges overlap by at most one tail and the clash of each. Tail plus clash is kept under
    ``t / 2`` of the volume, and small enough to miss the threshold ``t`` even against the smallest
    possible match, whose volume is this shape's volume divided by ``max_ratio`` squared.
    """
    t = f"{min(threshold, 1)}D"
    clash_ratio = f"({profile}.clash / {profile}.volume)"
    slack = f"greatest({t} - {clash_ratio} * {profile}.depth / {t}, 1E-9)"
    max_ratio = f"greatest(least({profile}.depth / {t}, (1 + {t} / 2) / {slack}), 1)"
    tail = f"(({t} - {t} / 2 / {max_ratio}) / {max_ratio} - {clash_ratio} - 1E-6)"

    def compute_cutoff(fraction: str) -> str:
        """Return the area at which capping the cross-sections retains this volume fraction."""
        volume_term = "IF(slab.area < least.area, slab.length * slab.area, 0D)"
        uncapped_volume, capped_height = (
            f"aggregate({z_slabs}, 0D, (total, slab) -> total + {term})"
            for term in (volume_term, "IF(slab.area < least.area, 0, slab.length)")
        )
        cutoff = (
            f"({fraction} * {profile}.volume - {uncapped_volume}) / {capped_height}"
        )
        return f"array_max(transform({z_slabs}, least -> {cutoff}))"

    return (
        f"IF({tail} > 0, {compute_cutoff(tail)}, 0)",
        f"IF({tail} > 0, {compute_cutoff(f'(1 - {tail})')}, double('Infinity'))",
    )


def coverage_ranges(
    draft: str, shape: str, min_coverage: float
) -> list[tuple[str, str]]:
    """Like ``match_range``, for a draft and a shape that must cover a fraction of the draft."""
    min_overlap = f"{min_coverage}D * {draft}.volume"
    upper_bound = f"({shape}.volume + {shape}.clash)"
    lower_bound = (
        f"greatest({min_overlap} - {draft}.clash, {min_overlap} / {draft}.depth)"
    )
    return [(lower_bound, "double('Infinity')"), (upper_bound, upper_bound)]


def clash_volume(boxes: str) -> str:
    """Sum the intersection volumes over all unordered pairs of boxes, as a double."""
    inner_sum = f"aggregate(slice({boxes}, 1, i), 0D, (part, b) -> part + {intersection_volume('a', 'b')})"
    return f"aggregate(transform({boxes}, (a, i) -> {inner_sum}), 0D, (total, part) -> total + part)"


def slabs(boxes: str, axis: str) -> str:
    """Slice a solid shape along ``axis`` into slabs with ``length`` and cross-section ``area``."""
    face_area = " * ".join(
        f"double({edge_length('box', other)})" for other in AXES if other != axis
    )
    spans_slab = f"box.{axis}0 < cuts[i] AND cuts[i] <= box.{axis}1"
    area = f"aggregate({boxes}, 0D, (area, box) -> area + IF({spans_slab}, {face_area}, 0D))"
    slab = f"named_struct('length', cuts[i] - cuts[i - 1], 'area', {area})"
    return let(
        "cuts",
        f"sort_array(array_union({boxes}.{axis}0, {boxes}.{axis}1))",
        f"filter(transform(sequence(1, size(cuts) - 1), i -> {slab}), slab -> slab.area > 0)",
    )


def _differences(a: str, b: str) -> tuple[str, str]:
    """Return the L1 distances of two profiles' layers on z, and on x or y in the best rotation."""

    def l1_distance(axis_a: str, axis_b: str) -> str:
        return " + ".join(
            f"abs({a}.{axis_a}{i} - {b}.{axis_b}{i})" for i in range(LAYERS)
        )

    unrotated = f"greatest({l1_distance('x', 'x')}, {l1_distance('y', 'y')})"
    rotated = f"greatest({l1_distance('x', 'y')}, {l1_distance('y', 'x')})"
    return l1_distance("z", "z"), f"least({unrotated}, {rotated})"


def _depth_upper_bound(boxes: str) -> str:
    """Return an upper bound on the number of boxes covering any one point."""
    return f"array_max(transform({boxes}, a -> size(filter({boxes}, b -> {overlaps('a', 'b')}))))"


def _layer_volumes(boxes: str, axis: str) -> str:
    """Return an array of per-layer volumes along ``axis``. Requires at least one solid box."""
    # Add the layer's highest interval below the area to the geometric series of its lower ones.
    layer_area = let(
        "base",
        f"pow(2, layer + {LAYERS} * floor((log2(slab.area) - layer) / {LAYERS}))",
        f"least(slab.area - base, base) + base / {2**LAYERS - 1}",
    )
    volume = (
        f"aggregate(slabs, 0D, (total, slab) -> total + slab.length * {layer_area})"
    )
    layers = f"transform(sequence(0, {LAYERS - 1}), layer -> {volume})"
    return let("slabs", slabs(boxes, axis), layers)
