"""Queries for user-requested pairwise model comparisons."""

from pyspark.sql import DataFrame, SparkSession

from boxmine.functions.sweep import SweepMode
from boxmine.operators import pairs
from boxmine.operators.pairs import PLACEMENT
from boxmine.sources.datasets import read_table

_IDS = ("id_a", "id_b")


def align_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start offset and span of the placement sweep per request and rotation."""
    return pairs.align_pairs(*_load_requests_and_models(spark, data_dir)).drop(
        *_IDS, "n_box_pairs"
    )


def placement_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the placement grid size per request and rotation."""
    return pairs.grid_sizes(
        pairs.align_pairs(*_load_requests_and_models(spark, data_dir))
    ).select(
        "request_id",
        "turn",
        *("n_x", "n_y", "n_z"),
        *("last_dx", "last_dy", "last_dz"),
        *("n_placements", "n_box_tests"),
    )


def placement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap volume and score of each placement trial."""
    trials = read_table(spark, data_dir, "placement_trials")
    scores = pairs.placement_scores(trials, read_table(spark, data_dir, "models"))
    return scores.select("trial_id", "overlap_mm3", "score")


def pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each requested pair's maximum overlap over all rotations and grid offsets."""
    return pairs.pair_similarity(*_load_requests_and_models(spark, data_dir))


def similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested pairs above the threshold, flagging those that also match in reverse."""
    return pairs.similar_pairs(*_load_requests_and_models(spark, data_dir))


def best_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rotation and translation of model B that maximise its overlap with model A."""
    return pairs.best_placements(*_load_requests_and_models(spark, data_dir)).drop(
        *_IDS
    )


def approx_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each request's best placement and score by hill climbing."""
    placements = pairs.best_placements(
        *_load_requests_and_models(spark, data_dir), goal=SweepMode.GOOD
    )
    return placements.selectExpr("request_id", *PLACEMENT, "score AS est_similarity")


def matching_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all grid placements that score above the threshold for each request."""
    return pairs.matching_placements(*_load_requests_and_models(spark, data_dir)).drop(
        *_IDS
    )


def pair_component_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each component of A to the corresponding component of B at the best placement."""
    return pairs.pair_component_matches(
        *_load_requests_and_models(spark, data_dir)
    ).drop(*_IDS)


def pair_similarity_gridless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request's score at millimetre resolution with its grid search score."""
    return pairs.pair_similarity_gridless(
        *_load_requests_and_models(spark, data_dir)
    ).drop(*_IDS)


def _load_requests_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "pair_requests"), read_table(
        spark, data_dir, "models"
    )
