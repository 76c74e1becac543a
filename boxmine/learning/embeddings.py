"""Low-dimensional embeddings in which shapes with high overlap are close together.

By Parseval's theorem, two shapes can only have high overlap if their Fourier spectra have similar
magnitudes, which are translation invariant. A box's spectrum has a closed form. The spectrum is
sampled at fixed wave vectors and averaged over the four rotations; principal component analysis
(PCA) then finds the directions of greatest variance among the collection's shapes.
"""

import math
import random

from pyspark.ml.feature import PCA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxmine.functions.boxes import AXES, edge_length, rotate_box
from boxmine.functions.sql import exprs, let
from boxmine.learning.training import SEED, prepare_training_set
from boxmine.operators.shapes import collection_shapes
from boxmine.session import task_count

N_WAVES = 96

# Ranges from the width of a structural column to that of a building.
WAVELENGTHS_MM = (600, 50_000)


def shape_embeddings(models: DataFrame, n_dimensions: int = 16) -> DataFrame:
    """Return ``shape_id, n_models, embedding`` per solid shape; compare by Euclidean distance."""
    shapes = collection_shapes(models).where("volume > 0")
    spectra, n_shapes = prepare_training_set(_compute_spectra(shapes))
    if n_shapes < 2:
        return spectra.selectExpr(
            "shape_id", "n_models", f"array_repeat(0D, {n_dimensions}) AS embedding"
        )
    pca_model = PCA(k=n_dimensions, inputCol="vector", outputCol="projected").fit(
        spectra
    )
    return pca_model.transform(spectra).select(
        "shape_id", "n_models", vector_to_array(F.col("projected")).alias("embedding")
    )


def _compute_spectra(shapes: DataFrame) -> DataFrame:
    """Compute each shape's spectrum as L2-normalized ``features``, using a single shuffle."""
    # The square root of k compensates for the denser sampling of long wavelengths.
    amplitude = " * ".join(
        f"sin(k.{axis} * {edge_length('box', axis)} / 2) / sqrt(abs(k.{axis}))"
        for axis in AXES
    )
    phase = " + ".join(f"k.{axis} * (box.{axis}0 + box.{axis}1) / 2" for axis in AXES)
    powers = "sort_array(collect_list(struct(wave, power))).power"
    magnitudes = f"transform({powers}, one -> sqrt(one / total))"
    return (
        shapes.repartition(task_count(shapes.sparkSession), "shape_id")
        .selectExpr("shape_id", "n_models", "explode(boxes) AS part")
        .selectExpr("*", "explode(sequence(0, 3)) AS turn")
        .selectExpr("* EXCEPT (part)", f"{rotate_box('part', 'turn')} AS box")
        .selectExpr("*", f"posexplode({_wave_vectors()}) AS (wave, k)")
        .selectExpr("*", f"{amplitude} AS amplitude", f"{phase} AS phase")
        .groupBy("shape_id", "n_models", "wave", "turn")
        .agg(
            *exprs(
                "sum(amplitude * cos(phase)) AS re", "sum(amplitude * sin(phase)) AS im"
            )
        )
        .groupBy("shape_id", "n_models", "wave")
        .agg(*exprs("sum(re * re + im * im) AS power"))
        .groupBy("shape_id", "n_models")
        .agg(*exprs(let("total", "sum(power)", magnitudes) + " AS features"))
    )


def _wave_vectors() -> str:
    rng = random.Random(SEED)

    def sample_wave_number() -> float:
        wavelength = math.exp(rng.uniform(*map(math.log, WAVELENGTHS_MM)))
        return rng.choice((-1, 1)) * math.tau / wavelength

    vectors = (
        "struct("
        + ", ".join(f"{sample_wave_number()}D AS {axis}" for axis in AXES)
        + ")"
        for _ in range(N_WAVES)
    )
    return f"array({', '.join(vectors)})"
