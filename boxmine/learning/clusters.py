"""K-means clustering of assemblies by size."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxmine.functions.boxes import AXES, bounds, edge_length, total_volume
from boxmine.functions.sql import exprs, once
from boxmine.learning.training import SEED, prepare_training_set
from boxmine.operators.checkpoints import materialize
from boxmine.operators.geometry import model_geometry
from boxmine.operators.joins import lookup_join


def model_size_clusters(models: DataFrame, n_clusters: int = 8) -> DataFrame:
    """Cluster solid models by k-means on the logarithms of their extents and volume.

    Returns ``model_id, cluster_no`` and the ``distance`` to the centroid of the cluster's models.
    """
    x, y, z = (edge_length("hull", axis) for axis in AXES)
    points = materialize(
        model_geometry(models)
        .selectExpr(
            "model_id",
            f"{bounds('boxes')} AS hull",
            once(total_volume("boxes"), "volume"),
        )
        .where("volume > 0")
        .selectExpr(
            "model_id",
            f"array(ln(greatest({x}, {y})), ln(least({x}, {y})), ln({z}), ln(volume)) AS features",
        )
    )
    assignments = materialize(
        _assign_clusters(points.groupBy("features").count(), n_clusters)
    )
    weighted_means = ", ".join(
        f"sum(features[{i}] * count) / sum(count)" for i in range(4)
    )
    centroids = assignments.groupBy("cluster_no").agg(
        *exprs(f"array({weighted_means}) AS centre")
    )
    squared_distance = " + ".join(
        f"pow(features[{i}] - centre[{i}], 2)" for i in range(4)
    )
    # Broadcast the centroids, which have only one row per cluster.
    distances = assignments.join(F.broadcast(centroids), "cluster_no").selectExpr(
        "features", "cluster_no", f"sqrt({squared_distance}) AS distance"
    )
    return lookup_join(points, distances, ["features"]).drop("features")


def _assign_clusters(points: DataFrame, n_clusters: int) -> DataFrame:
    """Add ``cluster_no`` to deduplicated points, weighted by their ``count``."""
    training_set, n_points = prepare_training_set(points)
    if n_points <= n_clusters:
        singleton_cluster_expr = (
            "row_number() OVER (ORDER BY features) - 1 AS cluster_no"
        )
        return training_set.selectExpr("features", "count", singleton_cluster_expr)
    # Each initialization step adds at least one centroid, and Spark fails if there are too few.
    kmeans = KMeans(
        k=n_clusters,
        featuresCol="vector",
        weightCol="count",
        predictionCol="cluster_no",
        initSteps=n_clusters - 1,
        tol=0.01,
        seed=SEED,
    )
    return kmeans.fit(training_set).transform(training_set).drop("vector")
