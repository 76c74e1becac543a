"""Refresh weights and lists incrementally, without mining the whole collection again.

``Recommender`` owns a collection and receives changes as messages. ``SourceSync`` tracks an
external collection and detects the changes itself.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from boxmine.operators.checkpoints import store_and_count, materialize, snapshot, stage
from boxmine.operators.feed import IS_ACCEPTED
from boxmine.operators.joins import Dimension
from boxmine.operators.recommendations import build_recommendation_lists
from boxmine.plans.ingest import Collection, validate_feed
from boxmine.plans.weight_index import WeightIndex, WeightUpdate, to_shape_versions
from boxmine.rules import DEFAULT_RULE, MatchRule
from boxmine.session import run_concurrently
from boxmine.sources.list_store import ListSink, ListStore
from boxmine.sources.tables import Table

log = logging.getLogger(__name__)

# Looks up the documents for a DataFrame of ids. May return a superset.
FindDocuments = Callable[[DataFrame], DataFrame]

_LIST_KEY = "string(key_value) AS list_key"


class _Publisher:
    """Base class storing weights and lists under ``path``. ``lists`` overrides the list sink."""

    def __init__(
        self, spark: SparkSession, path: str, rule: MatchRule, lists: ListSink | None
    ):
        self.index = WeightIndex(spark, f"{path}/index", rule)
        self.lists = lists or ListStore(spark, f"{path}/lists")
        # Keys whose published list may be out of sync with the stored weights.
        self._stale = Table(spark, f"{path}/stale", "key_value int", ["key_value"])

    def _start(self, update: WeightUpdate, documents: DataFrame) -> None:
        """Publish and commit the initial update to an empty index."""

        def publish() -> None:
            weights = update.tallies.attach(update.revised).withColumnRenamed(
                "_id", "model_id"
            )
            self.lists.replace(
                build_recommendation_lists(weights, documents, update.n_revised)
            )

        self.index.commit(update, after=publish)

    def _republish(
        self,
        update: WeightUpdate,
        keys: DataFrame,
        changes: DataFrame,
        find_docs: FindDocuments,
    ) -> None:
        """Rewrite the lists for ``keys`` with ``changes`` applied, then commit the update."""

        def publish() -> None:
            unchanged = self.index.weights_under(keys).join(changes, "_id", "anti")
            members = unchanged.union(changes.select(unchanged.columns))
            self.lists.update(
                _build_lists(members, find_docs), keys.selectExpr(_LIST_KEY)
            )

        self.index.commit(update, after=publish)


class Recommender(_Publisher):
    """A collection, its weights and its published lists, updated incrementally per batch.

    All three are stored under ``path``, unless ``lists`` overrides the list sink. Weights are
    committed last in every update, so retrying an interrupted run detects the same changes and
    finishes applying them.

    Each payload embeds its weight, so one more copy of a common shape invalidates many entries.
    Frequent batches can ``defer`` that work: ``publish`` later rewrites each stale list once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: MatchRule = DEFAULT_RULE,
        lists: ListSink | None = None,
    ):
        super().__init__(spark, path, rule, lists)
        self.collection = Collection(spark, f"{path}/collection")
        if self.index.exists() and not self.collection.documents.exists():
            raise ValueError(f"{path} follows a source, and cannot take messages")

    def load(self, models: DataFrame) -> None:
        """Load and mine the initial collection, skipping steps that are already complete."""
        self.collection.load(models)
        if not self.index.exists():
            documents = self.collection.documents.read()
            self._start(self.index.prepare(to_shape_versions(documents)), documents)

    def merge(self, messages: DataFrame, defer: bool = False) -> DataFrame:
        """Merge staged ``validate_feed`` output, and return the resulting ``changed_models``."""
        with run_concurrently(
            messages.sparkSession, lambda: self.collection.merge(messages)
        ):
            update = self.index.prepare(to_shape_versions(messages.where(IS_ACCEPTED)))
            changes = materialize(self.index.changed_models(update))
        if update.n_revised:
            keys = _affected_keys(changes).distinct()
            if defer:
                self._stale.upsert(keys)
                self.index.commit(update)
            else:
                self._republish(
                    update, materialize(keys), changes, self.collection.find
                )
        return changes

    def publish(self) -> int:
        """Rewrite the lists marked stale by deferred batches, and return their count."""
        keys, n_keys = store_and_count(self._stale.read())
        if n_keys:
            self.lists.update(self.current_lists(keys), keys.selectExpr(_LIST_KEY))
            self._stale.replace(keys.limit(0))
        return n_keys

    def current_lists(self, keys: DataFrame) -> DataFrame:
        """Build the lists for a single column of keys from the stored weights, published or not."""
        return _build_lists(self.index.weights_under(keys), self.collection.find)

    def refresh(self, feed: DataFrame, defer: bool = False) -> DataFrame:
        """Merge a batch of messages, republish the lists it affects, and report changed weights.

        The report has ``model_id, key_value, in_feed, old_weight, new_weight``.
        """
        messages = stage(validate_feed(feed))
        feed_ids = (
            messages.where(IS_ACCEPTED).selectExpr("_id", "true AS in_feed").distinct()
        )
        return (
            self.merge(messages, defer)
            .where("weight IS DISTINCT FROM old_weight")
            .join(feed_ids, "_id", "left")
            .selectExpr(
                "_id AS model_id",
                "key_value",
                "in_feed IS NOT NULL AS in_feed",
                "old_weight",
                "weight AS new_weight",
            )
        )


class SourceSync(_Publisher):
    """Keeps weights and lists in sync with an external collection, such as one in a database.

    No documents are stored. Changes are detected by comparing digests, and only added, edited or
    deleted models are processed. The keys of rewritten lists stay marked stale until the weights
    are committed, so after an interruption the next run repairs them even if edits were reverted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: MatchRule = DEFAULT_RULE,
        lists: ListSink | None = None,
    ):
        super().__init__(spark, path, rule, lists)
        if Collection(spark, f"{path}/collection").documents.exists():
            raise ValueError(f"{path} takes messages, and cannot follow a source")

    def sync(self, models: DataFrame) -> DataFrame:
        """Update the lists to match a full mining run on ``models``, and report changed weights.

        The report has ``model_id, key_value, old_weight, new_weight``. New models have a null old
        weight. Deleted models have a null new weight and keep their previous key.
        """
        models = snapshot(models)
        update = self.index.prepare_snapshot(models)
        log.info("%d models were added, edited or deleted", update.n_revised)
        changes = self.index.changed_models(update)
        if self.index.exists():
            changes = materialize(changes)
            self._settle(update, changes, models)
        else:
            self._start(update, models)
        return changes.where("weight IS DISTINCT FROM old_weight").selectExpr(
            "_id AS model_id",
            "nvl2(weight, key_value, old_key) AS key_value",
            "old_weight",
            "weight AS new_weight",
        )

    def _settle(
        self, update: WeightUpdate, changes: DataFrame, models: DataFrame
    ) -> None:
        keys, n_keys = store_and_count(
            _affected_keys(changes).union(self._stale.read()).distinct()
        )
        if not n_keys:
            self.index.commit(update)
            return
        self._stale.replace(keys)
        self._republish(
            update, keys, changes, lambda ids: Dimension(ids, ["_id"]).prefilter(models)
        )
        self._stale.replace(keys.limit(0))


def _build_lists(weights: DataFrame, find_docs: FindDocuments) -> DataFrame:
    """Build list entries from the ``_id, key_value, weight`` of all models for a set of keys."""
    eligible, n_eligible = store_and_count(
        weights.where("weight > 0 AND key_value IS NOT NULL")
    )
    documents = find_docs(eligible.select("_id"))
    return build_recommendation_lists(
        eligible.withColumnRenamed("_id", "model_id"), documents, n_eligible
    )


def _affected_keys(changes: DataFrame) -> DataFrame:
    """Return the ``key_value`` of each list holding a changed model before or after the update."""
    keys_expr = (
        "array(IF(weight > 0, key_value, NULL), IF(old_weight > 0, old_key, NULL))"
    )
    return changes.selectExpr(f"explode({keys_expr}) AS key_value").dropna()
