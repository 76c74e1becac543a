"""Similarity scores and exact threshold comparisons."""

from fractions import Fraction

_MAX_THRESHOLD_DENOMINATOR = 10_000


def as_fraction(threshold: float) -> Fraction:
    """Convert the threshold's decimal representation to a fraction, so that 0.8 is exactly 4/5."""
    fraction = Fraction(str(threshold))
    if fraction < 0 or fraction.denominator > _MAX_THRESHOLD_DENOMINATOR:
        raise ValueError(
            f"a threshold is not negative and has up to 4 decimals, not {threshold}"
        )
    return fraction


def similarity(
    overlap: str = "overlap_mm3", volume_a: str = "volume_a", volume_b: str = "volume_b"
) -> str:
    """Divide the overlap by the geometric mean of both volumes; return 0 if either volume is 0."""
    return f"coalesce(try_divide({overlap}, sqrt(double({volume_a}) * {volume_b})), 0D)"


def exceeds_threshold(
    threshold: float,
    overlap: str = "overlap_mm3",
    volume_a: str = "volume_a",
    volume_b: str = "volume_b",
) -> str:
    """Check whether the similarity is strictly above the threshold. Exact for all 64-bit volumes.

    Scores far from the threshold are compared as doubles. Near a threshold p/q, the result is the
    sign of q^2 * overlap^2 - p^2 * volume_a * volume_b. These products can overflow 38-digit
    decimals, so their last factor is split into two 32-bit halves.
    """
    p, q = as_fraction(threshold).as_integer_ratio()

    def build_difference(half_template: str) -> str:
        return (
            f"(CAST({overlap} AS DECIMAL(19, 0)) * {half_template.format(overlap)} * {q * q}"
            f" - CAST({volume_a} AS DECIMAL(19, 0)) * {half_template.format(volume_b)} * {p * p})"
        )

    high = build_difference("shiftright(bigint({}), 32)")
    low = build_difference(f"({{}} & {2**32 - 1})")
    margin = f"({similarity(overlap, volume_a, volume_b)} - {p / q}D)"
    return f"IF(abs({margin}) > 1E-13, {margin} > 0, {high} * {2**32} + {low} > 0)"
