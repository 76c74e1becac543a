"""Small synthetic embedding tables and a pure-Python implementation of Lloyd's algorithm."""

import hashlib
import math
import random

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def clustered_rows(count, dimensions, stddev=0.05, seed=0):
    rng = random.Random(seed)
    centroids = [[rng.uniform(-1, 1) for _ in range(dimensions)] for _ in range(12)]
    return [
        (
            n,
            [rng.gauss(x, stddev) for x in rng.choice(centroids)],
            rng.choice([0, 1, 2, None]),
        )
        for n in range(count)
    ]


def lattice_rows(count, dimensions, step, seed=0):
    """Generate vectors on a coarse grid, so distance ties and duplicate vectors are common."""
    rng = random.Random(seed)
    return [
        (n, [step * rng.randint(-1, 1) for _ in range(dimensions)], 0)
        for n in range(count)
    ]


def edge_case_rows(dimensions):
    """Return rows with invalid vectors, then a null id, a duplicate row and a duplicate id."""
    tail = [0.25] * (dimensions - 1)
    valid_vector = [-0.5] * dimensions
    invalid_vectors = [None, [], tail, valid_vector * 2]
    invalid_vectors += [
        [first, *tail] for first in (None, math.nan, math.inf, -math.inf, 1e30)
    ]
    return [
        *((-1 - n, vector, 1) for n, vector in enumerate(invalid_vectors)),
        (None, [0.125, *tail], 1),
        (-20, valid_vector, None),
        (-20, valid_vector, None),
        (-20, [-900.0, *tail], 2),
    ]


def embeddings(spark, rows):
    conflicting_columns = (
        "row",
        "rows",
        "point",
        "state",
        "code",
        "error",
        "cluster",
        "distance",
        "a.b",
    )
    df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).coalesce(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in conflicting_columns))


def quantize_rows(rows, scale, dimensions):
    return [
        (vec_id, [math.floor(scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if len(vector or ()) == dimensions
        and all(x is not None and abs(x) < 1e9 for x in vector)
    ]


def nearest(point, centroids):
    """Return ``(squared distance, index)`` for the nearest centroid."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), index)
        for index, centroid in enumerate(centroids)
    )


def lloyd_kmeans(points, centroids, n_iterations):
    for _ in range(n_iterations):
        clusters = [[] for _ in centroids]
        for point in points:
            clusters[nearest(point, centroids)[1]].append(point)
        centroids = [
            [sum(column) // len(cluster) for column in zip(*cluster)] or centroid
            for cluster, centroid in zip(clusters, centroids)
        ]
    return centroids


def sha256(values):
    return hashlib.sha256(",".join(map(str, values)).encode()).hexdigest()
