"""Translation and rotation of model boxes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxmine.functions.boxes import CORNERS, component_boxes
from boxmine.operators.collection import select_per_model
from boxmine.operators.joins import lookup_join

# Tolerance for snapping a rotated coordinate to the nearest integer, to absorb floating-point error.
SNAP_MM = 1e-6


def join_moves_to_boxes(moves: DataFrame, models: DataFrame) -> DataFrame:
    """Return one row per move and box of its model, with that model's ``min_x`` and ``min_y``."""
    geometry = select_per_model(
        models, f"{component_boxes('RootNode')} AS boxes"
    ).selectExpr("*", "array_min(boxes.x0) AS min_x", "array_min(boxes.y0) AS min_y")
    return (
        lookup_join(moves, geometry, ["model_id"])
        .selectExpr("* EXCEPT (boxes)", "posexplode(boxes) AS (box_no, box)")
        .where("box IS NOT NULL")
        .selectExpr("* EXCEPT (box)", "box.*")
    )


def translate_models(
    boxes: DataFrame, dx: str | int, dy: str | int, dz: str | int
) -> DataFrame:
    """Translate the corner columns by numbers or SQL expressions, treating null offsets as 0."""
    offsets = (dx, dy, dz) * 2
    return boxes.withColumns(
        {
            corner: F.expr(f"{corner} + coalesce({offset}, 0)")
            for corner, offset in zip(CORNERS, offsets)
        }
    )


def rotate_models(
    boxes: DataFrame, angle_deg: str | float, pivot_x: str | int, pivot_y: str | int
) -> DataFrame:
    """Rotate both corners of each box anticlockwise about a vertical axis through the pivot.

    Only the two corners move, so only multiples of 90 degrees preserve volume; these are exact.
    Other angles truncate pivot offsets toward zero. Rows without a finite angle are dropped.
    """
    angle = f"(double({angle_deg}) % 360)"
    quarter_turns = f"IF({angle} % 90 = 0, pmod(int({angle} / 90), 4), NULL)"

    def rotate_coordinate(u: str, v: str) -> str:
        """Return SQL for the first coordinate of the offset (u, v) after rotation."""
        rotated = f"({u} * _cos - {v} * _sin)"
        truncated = f"bigint(IF(abs({rotated} - rint({rotated})) <= {SNAP_MM}, rint({rotated}), {rotated}))"
        return f"""CASE _quarters WHEN 0 THEN {u} WHEN 1 THEN -{v} WHEN 2 THEN -{u}
            WHEN 3 THEN {v} ELSE {truncated} END"""

    offsets = [
        (f"(x{corner} - ({pivot_x}))", f"(y{corner} - ({pivot_y}))")
        for corner in (0, 1)
    ]
    xs = ", ".join(f"({pivot_x}) + {rotate_coordinate(u, v)}" for u, v in offsets)
    ys = ", ".join(
        f"({pivot_y}) + {rotate_coordinate(v, f'(-{u})')}" for u, v in offsets
    )
    corners = {
        "x0": f"least({xs})",
        "y0": f"least({ys})",
        "x1": f"greatest({xs})",
        "y1": f"greatest({ys})",
    }
    return (
        boxes.where(f"{angle} < 360")
        .selectExpr(
            "*",
            f"{quarter_turns} AS _quarters",
            f"cos(radians({angle})) AS _cos",
            f"sin(radians({angle})) AS _sin",
        )
        .withColumns({name: F.expr(value) for name, value in corners.items()})
        .drop("_quarters", "_cos", "_sin")
    )
