"""Reproducible training with Spark ML estimators."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxmine.operators.checkpoints import store_and_count

SEED = 17
EXAMPLES_PER_TASK = 5000


def prepare_training_set(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a ``vector`` column built from ``features``, and the row count.

    Spark ML estimators draw random numbers per partition, so rows are partitioned and sorted by
    value to make results independent of the input partitioning and cluster size.
    """
    df, n_rows = store_and_count(df)
    repartitioned = df.repartition(n_rows // EXAMPLES_PER_TASK + 1, "features")
    return with_feature_vector(repartitioned.sortWithinPartitions(df.columns)), n_rows


def with_feature_vector(df: DataFrame) -> DataFrame:
    """Add ``vector``, the ``features`` array converted to a Spark ML vector."""
    return df.withColumn("vector", array_to_vector("features"))


def predict_class_probabilities(
    train_df: DataFrame,
    inference_df: DataFrame,
    n_classes: int,
    n_trees: int,
    depth: int,
) -> DataFrame:
    """Add ``votes``, the class probabilities predicted from ``features``, to ``inference_df``.

    Fits a random forest on the ``features, label, weight`` columns of ``train_df``, with zero-based
    labels. If ``train_df`` is empty, all probabilities are 0.
    """
    training_set, n_examples = prepare_training_set(
        train_df.select("features", "label", "weight")
    )
    if not n_examples:
        return inference_df.selectExpr("*", f"array_repeat(0D, {n_classes}) AS votes")
    # In Spark 4.1 a binary classifier references its session and cannot be serialized for tasks.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(n_classes, 3)}}
    forest = RandomForestClassifier(
        featuresCol="vector",
        weightCol="weight",
        predictionCol="",
        rawPredictionCol="",
        numTrees=n_trees,
        maxDepth=depth,
        bootstrap=False,
        seed=SEED,
    ).fit(training_set.withMetadata("label", label_metadata))
    probabilities = F.slice(vector_to_array(F.col("probability")), 1, n_classes).alias(
        "votes"
    )
    return forest.transform(with_feature_vector(inference_df)).select(
        *inference_df.columns, probabilities
    )
