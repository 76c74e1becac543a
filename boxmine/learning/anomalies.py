"""Anomaly detection: rank models by how likely they are to contain errors."""

from pyspark.sql import DataFrame

from boxmine.functions.boxes import AXES, edge_length, box_distance, filter_solid_boxes
from boxmine.functions.profiles import clash_volume
from boxmine.functions.sql import exprs, once, struct_of
from boxmine.operators.checkpoints import materialize
from boxmine.operators.joins import lookup_join
from boxmine.operators.ranking import add_row_index
from boxmine.operators.weights import ShapeGraph

# Quantiles that bound the normal range. Anomalies must be rarer than the tails outside it.
NORMAL_QUANTILES = (0.03, 0.97)

# Prevents false positives from tiny deviations in near-constant features.
MIN_RANGE_WIDTH = 0.25

# Down-weight messy or merely large models: they remain usable, unlike those with incorrect units
# or a stray component.
DAMPING = {"doubled_components": 0.25, "flat_components": 0.2, "many_components": 0.1}

# Smaller deviations contribute to the score but are not reported as a reason.
DEVIATION_THRESHOLD = 0.3

_EDGE_LENGTHS = ", ".join(edge_length("box", axis) for axis in AXES)
_NEAREST_DISTANCE = (
    f"array_min(transform(parts, (b, j) -> IF(i = j, NULL, {box_distance('a', 'b')})))"
)
_LONGEST_EDGE = f"array_max(transform(parts, box -> greatest({_EDGE_LENGTHS})))"

# (feature expression, reason if below the normal range, reason if above it)
ANOMALY_FEATURES = (
    (f"ln({_LONGEST_EDGE})", "too_small", "too_large"),
    (
        f"ln(array_max(transform(parts, box -> least({_EDGE_LENGTHS}))))",
        "too_thin",
        "too_thick",
    ),
    (
        f"log1p(coalesce(array_max(transform(parts, (a, i) -> {_NEAREST_DISTANCE})), 0) / {_LONGEST_EDGE})",
        None,
        "stray_component",
    ),
    (f"log1p(2 * {clash_volume('parts')} / volume)", None, "doubled_components"),
    ("ln(size(boxes) / size(parts))", None, "flat_components"),
    ("ln(size(parts))", None, "many_components"),
)


def rank_anomalous_models(models: DataFrame) -> DataFrame:
    """Rank all models, most anomalous first, as ``model_id, suspicion_rank, score, reason``.

    Each feature's normal range is estimated from the collection. A deviation is the distance
    outside that range divided by its width. ``score`` sums the deviations, with benign ones
    down-weighted, and ``reason`` names the largest contributor if its deviation exceeds
    ``DEVIATION_THRESHOLD``. Incorrect units appear as ``too_small`` or ``too_thin``. Models without
    volume cannot be scored: they get the reason ``no_volume`` and a null score, and rank last.
    """
    graph = ShapeGraph(models)
    features_sql = ", ".join(feature for feature, _, _ in ANOMALY_FEATURES)
    shape_features = (
        graph.shapes.where("volume > 0")
        .selectExpr("*", once(filter_solid_boxes("boxes"), "parts"))
        .selectExpr("shape", f"array({features_sql}) AS measures")
    )
    model_features = lookup_join(graph.members, shape_features, ["shape"], "left")
    deviations = []
    for i, ((low, high), (_, *reasons)) in enumerate(
        zip(_compute_normal_ranges(model_features), ANOMALY_FEATURES)
    ):
        width = max(high - low, MIN_RANGE_WIDTH)
        for reason, excess in zip(
            reasons, (f"{low}D - measures[{i}]", f"measures[{i}] - {high}D")
        ):
            if reason:
                deviation = f"greatest({excess}, 0) / {width}D"
                contribution = f"{deviation} * {DAMPING.get(reason, 1)}D"
                fields = {
                    "amount": contribution,
                    "widths": deviation,
                    "reason": f"'{reason}'",
                }
                deviations.append(struct_of(fields))
    scored = materialize(
        model_features.selectExpr(
            "*", once(f"array({', '.join(deviations)})", "deviations")
        )
        .selectExpr(
            "*",
            "aggregate(deviations.amount, 0D, (total, one) -> total + one) AS total",
            "array_max(deviations) AS worst",
        )
        .selectExpr(
            "0 AS everything",
            "model_id",
            "IF(measures IS NULL, NULL, total) AS score",
            f"""CASE WHEN measures IS NULL THEN 'no_volume'
                WHEN worst.widths > {DEVIATION_THRESHOLD} THEN worst.reason END AS reason""",
        )
    )
    order_by = ["score DESC", "model_id"]
    return add_row_index(
        scored, ["everything"], order_by, "n_ahead", graph.n_models
    ).selectExpr("model_id", "n_ahead + 1 AS suspicion_rank", "score", "reason")


def _compute_normal_ranges(model_features: DataFrame) -> list[tuple[float, float]]:
    """Compute exact percentiles of features binned to 0.01, leaving only a few thousand values."""
    bin_exprs = (f"floor(measures[{i}] * 100)" for i in range(len(ANOMALY_FEATURES)))
    percentile_exprs = (
        f"percentile({value}, array{NORMAL_QUANTILES})" for value in bin_exprs
    )
    ranges = (
        bounds or (0, 0)
        for bounds in model_features.agg(*exprs(*percentile_exprs)).first()
    )
    return [(low / 100, (high + 1) / 100) for low, high in ranges]
