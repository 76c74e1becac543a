"""The mining job: weight each model by its number of similar models, and publish the lists."""

import logging
from typing import Literal

from pyspark.sql import DataFrame

from boxmine.operators.checkpoints import snapshot
from boxmine.operators.recommendations import build_recommendation_lists
from boxmine.operators.weights import ShapeGraph, model_weights
from boxmine.rules import DEFAULT_RULE, MatchRule
from boxmine.sources.list_store import ListSink

log = logging.getLogger(__name__)


def mine(
    source: DataFrame,
    destination: ListSink,
    rule: MatchRule = DEFAULT_RULE,
    mode: Literal["replace", "append"] = "replace",
) -> int:
    """Mine a collection, publish one list per key, and return the number of distinct models.

    ``replace`` is idempotent. ``append`` keeps history: every completed run prepends its entries
    to the lists. Geometry and payloads are read separately, so a source that is not a fixed list
    of files is snapshotted first. This ensures that weights and payloads come from the same
    version of each model.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    source = snapshot(source)
    graph = ShapeGraph(source, rule)
    log.info("mining %d distinct models", graph.n_models)
    lists = build_recommendation_lists(model_weights(graph), source, graph.n_models)
    if mode == "replace":
        destination.replace(lists)
    else:
        destination.prepend(lists)
    return graph.n_models
