"""An incremental index of model weights. Update cost scales with the change, not the collection.

Weights are stored once per shape and joined to the models on read. Each batch is reduced to a model
count delta per shape, and only the incoming links of those shapes are traversed. A batch therefore
writes rows for its own models and for adjacent shapes, however many models those shapes have. New
shapes are compared with active shapes of similar volume in one scan of the stored profiles, and
counts are read only for the matches. A shape is deleted when its last model is removed; its
outgoing links are deleted lazily, the next time they are traversed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from boxmine.files import Folder
from boxmine.functions.sql import exprs
from boxmine.operators.checkpoints import store_and_count, materialize, observe_metrics
from boxmine.operators.collection import KEY_VALUE
from boxmine.operators.feed import get_latest_versions, filter_newer_versions
from boxmine.operators.joins import Dimension, lookup_join
from boxmine.operators.matching import Profiles, find_new_links, find_shape_links
from boxmine.operators.shapes import with_shape, with_volume
from boxmine.operators.weights import PARTNER_COUNT
from boxmine.plans.index_rows import (
    LINK,
    LISTING,
    MEMBER,
    MODEL,
    PROFILE,
    SHAPE_STATS,
    IndexRows,
)
from boxmine.plans.ingest import as_initial_versions
from boxmine.rules import DEFAULT_RULE, MatchRule
from boxmine.session import ROWS_PER_TASK, limit

_LINK_ENDS = ("shape_a", "shape_b", "n_models_b")

# Hashing the struct directly would skip nulls and miss a value that moves to the next field.
_DIGEST = "xxhash64(to_json(RootNode)) AS digest"


def to_shape_versions(versions: DataFrame) -> DataFrame:
    """Reduce ``_id, RootNode, message_id, sent_at`` to the columns needed to compute weights."""
    return with_shape(versions, "_id", KEY_VALUE, "message_id", "sent_at")


@dataclass(frozen=True)
class WeightUpdate:
    """The uncommitted index changes for one batch.

    Attributes:
        revised: ``_id, key_value, shape, old_key, old_shape`` of the changed models. ``old_shape``
            is null for inserts and ``shape`` is null for deletes.
        tallies: ``shape, n_models, weight, old_weight`` of these models' current and previous
            shapes, and of the shapes that link to them. ``old_weight`` is null for new shapes.
    """

    revised: DataFrame
    n_revised: int
    tallies: Dimension
    written: list[DataFrame]
    removed: list[DataFrame]


class WeightIndex:
    """The weights stored under ``path``. Valid for one rule only; opening with another fails."""

    def __init__(self, spark: SparkSession, path: str, rule: MatchRule = DEFAULT_RULE):
        _record_or_validate_rule(Folder(spark, f"{path}/rule"), rule)
        self.rule = rule
        self._rows = IndexRows(spark, path)

    def exists(self) -> bool:
        """Return whether the first batch has been committed."""
        return self._rows.exists()

    def weights(self) -> DataFrame:
        """Return ``_id, key_value, weight`` for every model."""
        return _join_weights(self._rows.read(MODEL), self._rows.read(SHAPE_STATS))

    def weights_of(self, ids: DataFrame) -> DataFrame:
        """Look up ``weights`` for a single column of model ids, without a full scan."""
        candidates = self._rows.read(MODEL, self._rows.owners(ids))
        return self._few_weighed(candidates.join(ids.toDF("_id"), "_id", "semi"))

    def weights_under(self, keys: DataFrame) -> DataFrame:
        """Look up ``weights`` for a single column of keys, without a full scan."""
        keys = keys.toDF("key_value")
        candidates = self._rows.read(
            LISTING, self._rows.owners(keys.selectExpr(LISTING.owner))
        )
        return self._few_weighed(candidates.join(keys, "key_value", "semi"))

    def apply(self, versions: DataFrame) -> None:
        """Apply new model versions to the stored weights."""
        self.commit(self.prepare(versions))

    def commit(
        self, update: WeightUpdate, after: Callable[[], None] | None = None
    ) -> None:
        """Commit the most recently prepared update. A replayed batch writes nothing.

        ``after`` is a pre-commit hook: it always runs, and the update commits only if it succeeds.
        """
        if update.n_revised or not self.exists():
            is_small = update.n_revised <= limit(
                update.revised.sparkSession, ROWS_PER_TASK
            )
            self._rows.write(update.written, update.removed, is_small, after)
        elif after:
            after()

    def prepare(self, versions: DataFrame) -> WeightUpdate:
        """Prepare an update from the ``to_shape_versions`` rows that are newer than stored ones."""
        return self._update(self._revisions(versions))

    def prepare_snapshot(self, models: DataFrame) -> WeightUpdate:
        """Prepare an update to match a full ``_id, RootNode`` snapshot, ignoring version order."""
        return self._update(
            self._differences(models) if self.exists() else _initial_diff(models)
        )

    def changed_models(self, update: WeightUpdate) -> DataFrame:
        """Return the models that an uncommitted update upserts, deletes or reweights.

        Rows have ``_id``, ``key_value, weight`` (null for deleted models) and ``old_key,
        old_weight`` (null for new models).
        """
        reweighted_shapes = update.tallies.table.where("weight != old_weight").select(
            "shape"
        )
        members = self._rows.read(MEMBER, self._rows.owners(reweighted_shapes))
        unrevised = update.tallies.attach(members.join(update.revised, "_id", "anti"))
        revised = update.revised.withColumnRenamed("old_shape", "shape_was")
        cols = "_id", "key_value", "weight"
        return (
            update.tallies.attach(
                update.tallies.attach(revised, "left"), "left", "_was"
            )
            .selectExpr(*cols, "old_key", "old_weight_was AS old_weight")
            .union(
                unrevised.where("weight != old_weight").select(
                    *cols, "key_value", "old_weight"
                )
            )
        )

    def _update(self, revisions: DataFrame) -> WeightUpdate:
        revised, n_revised = store_and_count(revisions)
        changes = revised.selectExpr(
            "stack(2, shape, 1, boxes, old_shape, -1, NULL) AS (shape, n, boxes)"
        ).where("shape IS NOT NULL")
        owners = self._rows.owners(changes.select("shape"))
        deltas, new_shapes = _compute_shape_deltas(
            changes, self._rows.read(SHAPE_STATS, owners)
        )
        stored_links = deltas.attach(self._rows.read(LINK, owners), suffix="_b")
        links = stored_links.selectExpr(
            *_LINK_ENDS, "false AS is_new", "delta_b AS gain"
        )
        links = materialize(
            links.union(self._links_of(new_shapes, deltas)) if new_shapes else links
        )
        shape_stats = self._tallies(deltas.table, links)
        is_valid = (
            "n_models_a > 0 AND n_models_b > 0 AND (is_new OR old_weight_a IS NOT NULL)"
        )
        links = shape_stats.attach(links, suffix="_a").selectExpr(
            "*", f"{is_valid} AS holds"
        )

        deleted_shapes = shape_stats.table.where(
            "n_models = 0 AND old_weight IS NOT NULL"
        )
        upserted_models = revised.where("shape IS NOT NULL")
        shape_changed = revised.where(
            "old_shape IS NOT NULL AND old_shape IS DISTINCT FROM shape"
        )
        key_changed = revised.where(
            "old_key IS NOT NULL AND old_key IS DISTINCT FROM key_value"
        )
        upserts = [
            MODEL.whole(upserted_models),
            MEMBER.whole(upserted_models),
            LISTING.whole(upserted_models.where("key_value IS NOT NULL")),
            SHAPE_STATS.whole(shape_stats.table.where("n_models > 0")),
        ]
        if new_shapes:
            upserts += [
                PROFILE.whole(new_shapes.rows),
                LINK.whole(links.where("is_new AND holds")),
            ]
        deletes = [
            MODEL.keys(revised.where("shape IS NULL")),
            MEMBER.keys(shape_changed.selectExpr("_id", "old_shape AS shape")),
            LISTING.keys(key_changed.selectExpr("_id", "old_key AS key_value")),
            SHAPE_STATS.keys(deleted_shapes),
            PROFILE.keys(deleted_shapes),
            LINK.keys(links.where("NOT is_new AND NOT holds")),
        ]
        return WeightUpdate(
            revised.drop("boxes"), n_revised, shape_stats, upserts, deletes
        )

    def _few_weighed(self, models: DataFrame) -> DataFrame:
        models = materialize(models)
        return _join_weights(
            models,
            self._rows.read(SHAPE_STATS, self._rows.owners(models.select("shape"))),
        )

    def _revisions(self, versions: DataFrame) -> DataFrame:
        """Return each model's latest version if newer than stored, with its old shape and key."""
        stored = self._rows.read(MODEL, self._rows.owners(versions.select("_id")))
        return filter_newer_versions(get_latest_versions(versions), stored).selectExpr(
            "* EXCEPT (stored)",
            "stored.shape AS old_shape",
            "stored.key_value AS old_key",
            "bigint(NULL) AS digest",
        )

    def _differences(self, models: DataFrame) -> DataFrame:
        """Like ``_revisions``, but for models that are new, deleted or have a changed digest.

        Only ids and digests are joined to the stored rows; geometry is computed for changed models.
        """
        stored = self._rows.read(MODEL).selectExpr(
            "_id", "shape AS old_shape", "key_value AS old_key", "digest AS old_digest"
        )
        digests = models.selectExpr("_id", _DIGEST).dropDuplicates(["_id"])
        mismatches = digests.join(stored, "_id", "full").where(
            "(digest = old_digest) IS NOT TRUE"
        )
        changed = Dimension(mismatches.drop("old_digest"), ["_id"])
        incoming = to_shape_versions(as_initial_versions(changed.prefilter(models)))
        return changed.table.join(incoming.dropDuplicates(["_id"]), "_id", "left")

    def _links_of(self, new_shapes: Profiles, deltas: Dimension) -> DataFrame:
        """Find all links to and from new shapes, with each link's weight contribution."""
        if self.exists():
            pairs = materialize(
                find_new_links(self._rows.read(PROFILE), new_shapes, self.rule)
            )
            stored = self._rows.read(
                SHAPE_STATS, self._rows.owners(pairs.select("shape_b"))
            )
            counts = (
                stored.selectExpr("shape AS shape_b", "n_models")
                .union(deltas.table.select("shape", "delta"))
                .groupBy("shape_b")
                .agg(*exprs("sum(n_models) AS n_models_b"))
            )
            links = lookup_join(pairs, counts, ["shape_b"])
        else:
            links = find_shape_links(new_shapes, rule=self.rule)
        return links.selectExpr(
            *_LINK_ENDS, "true AS is_new", f"{PARTNER_COUNT} AS gain"
        )

    def _tallies(self, deltas: DataFrame, links: DataFrame) -> Dimension:
        """Add the deltas to the stored shape stats, ignoring stale links from deleted shapes."""
        gains = links.selectExpr("shape_a AS shape", "0L AS delta", "is_new", "gain")
        changes = gains.unionByName(
            deltas.select("shape", "delta"), allowMissingColumns=True
        )
        stored = self._rows.read(
            SHAPE_STATS, self._rows.owners(changes.select("shape"))
        )
        agg_exprs = exprs(
            "sum(coalesce(n_models, delta)) AS n_models",
            "nvl2(max(weight), sum(coalesce(weight, gain)), sum(IF(is_new, gain, 0))) AS weight",
            "max(weight) AS old_weight",
        )
        combined = changes.unionByName(stored, allowMissingColumns=True)
        return Dimension(combined.groupBy("shape").agg(*agg_exprs), ["shape"])


def _initial_diff(models: DataFrame) -> DataFrame:
    """Return the diff against an empty index, computing digests and geometry in a single scan."""
    cols = "_id", KEY_VALUE, "message_id", "sent_at", _DIGEST
    incoming = with_shape(as_initial_versions(models), *cols).dropDuplicates(["_id"])
    return incoming.selectExpr("*", "binary(NULL) AS old_shape", "int(NULL) AS old_key")


def _compute_shape_deltas(
    changes: DataFrame, stored: DataFrame
) -> tuple[Dimension, Profiles | None]:
    """Return updated ``shape, delta, n_models`` and profiles of new shapes with positive volume."""
    summed = changes.groupBy("shape").agg(
        *exprs("sum(n) AS delta", "first(boxes, true) AS boxes")
    )
    shapes = summed.join(stored, "shape", "left").selectExpr(
        "shape",
        "delta",
        "coalesce(n_models, 0) + delta AS n_models",
        "IF(n_models IS NULL, boxes, NULL) AS boxes",
    )
    shapes, metrics = observe_metrics(
        with_volume(shapes), "count_if(volume > 0) AS n_unseen"
    )
    deltas = Dimension(shapes, ["shape"])
    new_shapes = (
        Profiles.of(deltas.table.drop("delta")) if metrics.get["n_unseen"] else None
    )
    return deltas.select("shape", "delta", "n_models"), new_shapes


def _join_weights(models: DataFrame, shape_stats: DataFrame) -> DataFrame:
    projected = models.select("_id", "key_value", "shape")
    return lookup_join(projected, shape_stats.drop("n_models"), ["shape"]).drop("shape")


def _record_or_validate_rule(folder: Folder, rule: MatchRule) -> None:
    settings = (float(rule.threshold), *sorted(rule.turns), rule.exclude, *rule.steps)
    marker = "-".join(map(str, settings))
    existing_markers = folder.names()
    if not existing_markers:
        folder.touch(marker)
    elif existing_markers != [marker]:
        raise ValueError(
            f"the index was built with the rule {existing_markers[0]}, not {marker}"
        )
