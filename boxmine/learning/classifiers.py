"""Classifiers that predict names, keys and matches from geometry alone.

Models whose id ends in 0, 1 or 2 are held out of training, so their predictions show how well a
classifier generalizes to unseen data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxmine.functions.boxes import bounds, component_boxes
from boxmine.functions.scores import exceeds_threshold
from boxmine.functions.sql import exprs, once
from boxmine.learning.features import box_size_features, with_measures
from boxmine.learning.training import predict_class_probabilities
from boxmine.operators.checkpoints import materialize
from boxmine.operators.collection import select_per_model
from boxmine.operators.comparisons import BOTH_SOLID, Comparisons
from boxmine.operators.joins import Dimension, lookup_join
from boxmine.operators.weights import ShapeGraph
from boxmine.rules import DEFAULT_RULE, MatchRule


def is_held_out(model_id: str) -> str:
    """Check whether a model is in the holdout set."""
    return f"(right({model_id}, 1) IN ('0', '1', '2'))"


def component_name_classifier(models: DataFrame, n_names: int = 8) -> DataFrame:
    """Predict one of the most frequent names for each box that is held out or has no name.

    The features are the box's size, aspect ratios and vertical position within its model.
    """
    long, short, height = box_size_features("box").values()
    features = [
        *(long, short, height),
        *(f"{long} - {short}", f"{long} - {height}", f"{short} - {height}"),
        "log1p(box.z0 - hull.z0)",
        "log1p(hull.z1 - box.z1)",
        "log1p(hull.z1 - hull.z0)",
    ]
    boxes = materialize(
        select_per_model(
            models,
            f"{component_boxes('RootNode')} AS boxes",
            "RootNode.ChildNode.Name.name AS names",
        )
        .selectExpr("*", once(bounds("boxes"), "hull"))
        .selectExpr("model_id", "hull", "names", "posexplode(boxes) AS (box_no, box)")
        .where("box IS NOT NULL")
        .selectExpr(
            "model_id",
            "box_no",
            f"{is_held_out('model_id')} AS held_out",
            "names[box_no] AS name",
            f"array({', '.join(features)}) AS features",
        )
    )
    train_df = (
        boxes.where("NOT held_out AND name != ''").groupBy("features", "name").count()
    )
    inference_df = boxes.where("held_out OR name IS NULL OR name = ''")
    return _fit_predict(
        train_df, inference_df, "name", "predicted_name", n_names, n_trees=10, depth=8
    )


def model_key_classifier(models: DataFrame, n_keys: int = 20) -> DataFrame:
    """Predict one of the most frequent keys for each solid model that is held out or has no key."""
    graph = ShapeGraph(models)
    shapes = materialize(
        with_measures(graph.shapes).selectExpr("shape", "measures AS features")
    )
    members = graph.members.selectExpr("*", f"{is_held_out('model_id')} AS held_out")
    train_df = (
        members.where("NOT held_out AND key_value IS NOT NULL")
        .groupBy("shape", "key_value")
        .count()
        .join(shapes, "shape")
    )
    predictions = _fit_predict(
        train_df, shapes, "key_value", "predicted_key", n_keys, n_trees=30, depth=10
    )
    return lookup_join(
        members.where("held_out OR key_value IS NULL"), predictions, ["shape"]
    ).select("model_id", "held_out", "key_value", "predicted_key")


def similar_pair_classifier(
    pairs: DataFrame, models: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Predict the match probability of held-out pairs from per-model features.

    ``is_similar`` is the ground truth label. A pair is held out if its first model is.
    """
    distinct_pairs = pairs.select("id_a", "id_b").where("id_a != id_b").distinct()
    comparisons = Comparisons.of(distinct_pairs, models, BOTH_SOLID)
    shapes = comparisons.models.where("volume > 0").select("shape", "boxes", "volume")
    shape_features = Dimension(
        with_measures(shapes.dropDuplicates(["shape"])).drop("volume"), ["shape"]
    )
    labelled = (
        shape_features.attach_both(comparisons.with_best_placement(rule))
        .selectExpr(
            "*", "zip_with(measures_a, measures_b, (a, b) -> abs(a - b)) AS gaps"
        )
        .selectExpr(
            "id_a",
            "id_b",
            f"{exceeds_threshold(rule.threshold)} AS is_similar",
            "concat(gaps, array(array_max(gaps)), measures_a) AS features",
        )
    )
    train_df = (
        labelled.where(f"NOT {is_held_out('id_a')}")
        .groupBy(*exprs("features", "int(is_similar) AS label"))
        .agg(*exprs("count(*) AS weight"))
    )
    predictions = predict_class_probabilities(
        train_df, labelled.where(is_held_out("id_a")), 2, n_trees=30, depth=6
    )
    return predictions.selectExpr(
        "id_a", "id_b", "is_similar", "votes[1] AS probability"
    )


def _fit_predict(
    train_df: DataFrame,
    inference_df: DataFrame,
    target_col: str,
    prediction_col: str,
    n_classes: int,
    **forest_params: int,
) -> DataFrame:
    """Fit and predict the most frequent values of ``target_col``; ``train_df`` needs ``count``."""
    train_df = materialize(train_df)
    class_rarity = train_df.groupBy(target_col).agg(*exprs("-sum(count) AS rarity"))
    classes = F.lit(
        [
            row[target_col]
            for row in class_rarity.orderBy("rarity", target_col).take(n_classes)
        ]
    )
    classes = classes.cast(f"array<{dict(train_df.dtypes)[target_col]}>")
    # Weight by sqrt(count) so that a few heavily duplicated designs do not dominate training.
    labelled = (
        train_df.withColumn("classes", classes)
        .selectExpr(
            "*",
            f"array_position(classes, {target_col}) - 1 AS label",
            "sqrt(count) AS weight",
        )
        .where("label >= 0")
    )
    predicted_class = "get(classes, int(array_position(votes, array_max(votes))) - 1)"
    return (
        predict_class_probabilities(labelled, inference_df, n_classes, **forest_params)
        .withColumn("classes", classes)
        .selectExpr(
            "* EXCEPT (features, votes, classes)",
            f"{predicted_class} AS {prediction_col}",
        )
    )
