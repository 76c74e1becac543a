"""Cheaper approximations of the all-pairs search, for when a small error is acceptable."""

import math
from collections.abc import Mapping
from functools import reduce
from types import MappingProxyType

from pyspark.sql import DataFrame

from boxmine.functions.profiles import estimate_similarity
from boxmine.functions.sql import exprs
from boxmine.operators.checkpoints import stage
from boxmine.operators.joins import lookup_join
from boxmine.operators.matching import (
    Candidates,
    Profiles,
    generate_candidate_pairs,
    find_similar_shapes,
)
from boxmine.operators.shapes import collection_shapes
from boxmine.operators.weights import PARTNER_COUNT, ShapeGraph
from boxmine.rules import DEFAULT_RULE, MatchRule

# Maps a similarity threshold to the fraction of pairs above it that may be missed.
ALLOWED_MISS_RATES = MappingProxyType({0: 0.1, 0.95: 0.05})

# The pilot samples one in this many candidates, regardless of estimated similarity.
PILOT_THINNING = 6
SCORE_STEPS = 400

# Safety margin, in standard deviations, between the pilot's misses and the allowed misses.
SAFETY_DEVIATIONS = 3

# Factor by which the partner sampling rate grows in each round.
SAMPLE_GROWTH = 8

# Pseudocount of rare partners a sample may have missed; a sample with none would otherwise look exact.
UNSEEN_PARTNERS = 3


def approx_similar_shape_pairs(
    models: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    miss_rates: Mapping[float, float] = ALLOWED_MISS_RATES,
) -> DataFrame:
    """Find most pairs of distinct similar shapes, each with its exact similarity.

    A pilot search measures the distribution of profile-based similarity estimates among true
    matches. The remaining candidates with the lowest estimates are then pruned, as far as
    ``miss_rates`` allows. If the pilot is too small to set a cutoff, nothing is pruned.
    """
    pilot_matches, remaining_candidates = pilot_search(models, rule, miss_rates)
    pairs = pilot_matches.unionByName(_non_identical_pairs(remaining_candidates))
    return pairs.selectExpr(
        "shape_id_a AS shape_a", "shape_id_b AS shape_b", "similarity"
    )


def pilot_search(
    models: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    miss_rates: Mapping[float, float] = ALLOWED_MISS_RATES,
) -> tuple[DataFrame, Candidates]:
    """Return the matches in a pilot sample and the unsampled candidates that meet the cutoff."""
    score_expr = f"int({SCORE_STEPS} * least({estimate_similarity('a', 'b')}, 1))"
    candidates = (
        generate_candidate_pairs(
            collection_shapes(models).drop("shape", "n_models"), rule=rule
        )
        .hopeful()
        .with_column("lot", "xxhash64(fixed, moving)")
        .with_column("promise", score_expr)
    )
    in_pilot = f"pmod(lot, {PILOT_THINNING}) = 0"
    matches = stage(_non_identical_pairs(candidates.where(in_pilot)))
    cutoff = min(
        _candidate_score_cutoff(matches.where(f"similarity > {s}"), rate)
        for s, rate in miss_rates.items()
    )
    return matches, candidates.where(f"NOT {in_pilot} AND promise >= {cutoff}")


def approx_model_weights(graph: ShapeGraph, relative_error: float = 0.04) -> DataFrame:
    """Estimate every model's weight, with a relative standard error of at most ``relative_error``.

    Shapes are compared with progressively larger partner samples that favour frequent shapes, and
    each partner found is weighted by its inverse inclusion probability. Sampling stops for a shape
    once its estimate is precise enough. Shapes with many partners, which make the full search
    quadratic, converge early; those with few continue until the sample is the whole collection.
    Samples are nested, so no pair is compared twice, and they depend only on the shapes.
    """
    shapes = Profiles.of(graph.shapes.drop("shape_id"))
    pending, partner_counts, converged, in_previous_sample = shapes, None, [], "false"
    for sampling_factor in _candidate_sampling_factors(graph.n_models, relative_error):
        in_sample = (
            f"pmod(hash(shape), {2**30}) / {2**30} * {sampling_factor} < n_models"
        )
        newly_sampled = shapes.subset(
            lambda df: df.where(f"{in_sample} AND NOT {in_previous_sample}")
        )
        counts = _partner_counts_by_frequency(
            find_similar_shapes(pending, newly_sampled, graph.rule)
        )
        if partner_counts is not None:
            counts = counts.unionByName(
                partner_counts.join(converged[-1], "shape", "anti")
            )
        partner_counts, in_previous_sample = stage(counts), in_sample
        estimates = _estimate_weights(partner_counts, sampling_factor)
        if sampling_factor > 1:
            standard_error = (
                f"sqrt(variance + {UNSEEN_PARTNERS} * pow({sampling_factor}, 2))"
            )
            estimates = stage(
                estimates.where(f"{standard_error} <= {relative_error} * estimate")
            )
            pending = pending.subset(lambda df: df.join(estimates, "shape", "anti"))
        converged.append(estimates)
    return lookup_join(
        graph.members, reduce(DataFrame.union, converged), ["shape"], "left"
    ).selectExpr(
        "model_id", "key_value", "coalesce(bigint(round(estimate)), 0) AS est_weight"
    )


def _non_identical_pairs(candidates: Candidates) -> DataFrame:
    return candidates.similar().where("shape_id_a != shape_id_b")


def _candidate_score_cutoff(pilot_matches: DataFrame, miss_rate: float) -> int:
    """Return the highest score cutoff that stays under ``miss_rate`` with a safety margin.

    Rotated variants of a pair are sampled as one cluster, so the variance uses squared cluster sizes.
    """
    clusters = pilot_matches.groupBy("promise", "lot").count()
    histogram = clusters.groupBy("promise").agg(
        *exprs("sum(count) AS n", "sum(count * count) AS squares")
    )
    scores, counts, squares = (
        column.to_numpy() for column in histogram.toArrow().sort_by("promise")
    )
    stddev = math.sqrt(miss_rate * (1 - miss_rate) * squares.sum())
    allowed_misses = miss_rate * counts.sum() - SAFETY_DEVIATIONS * stddev
    return int(scores[counts.cumsum() - counts < allowed_misses].max(initial=0))


def _candidate_sampling_factors(n_models: int, relative_error: float) -> list[int]:
    """Return inverse sampling rates in descending order, ending at 1 (the full collection).

    With a sparser sample, even a weight of ``n_models`` could not meet the error bound.
    """
    factors = [1]
    while (
        math.sqrt(UNSEEN_PARTNERS) * factors[0] * SAMPLE_GROWTH
        <= relative_error * n_models
    ):
        factors.insert(0, factors[0] * SAMPLE_GROWTH)
    return factors


def _partner_counts_by_frequency(links: DataFrame) -> DataFrame:
    """Sum each shape's partners by partner shape frequency, which sets the inclusion probability."""
    sum_exprs = exprs(
        f"sum({PARTNER_COUNT}) AS total", f"sum(pow({PARTNER_COUNT}, 2)) AS squares"
    )
    return links.groupBy(*exprs("shape_a AS shape", "n_models_b AS frequency")).agg(
        *sum_exprs
    )


def _estimate_weights(partner_counts: DataFrame, sampling_factor: int) -> DataFrame:
    """Compute Horvitz-Thompson weight estimates and their variances.

    A partner's inclusion probability is ``frequency / sampling_factor``, capped at 1.
    """
    probability = f"least(frequency / {sampling_factor}, 1)"
    return partner_counts.groupBy("shape").agg(
        *exprs(
            f"round(sum(total / {probability}), 6) AS estimate",
            f"sum(squares * (1 - {probability}) / pow({probability}, 2)) AS variance",
        )
    )
