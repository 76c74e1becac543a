"""Deduplicate requested model pairs into the distinct shape pairs that need a placement search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from boxmine.functions.sql import exprs
from boxmine.functions.sweep import SweepMode
from boxmine.operators.checkpoints import materialize, observe_metrics
from boxmine.operators.joins import Dimension, lookup_join
from boxmine.operators.search import search_placements_parallel, search_placements
from boxmine.operators.shapes import model_shapes, with_volume
from boxmine.rules import MatchRule
from boxmine.session import task_count

SHAPES = ["shape_a", "shape_b"]
BOTH_SOLID = "volume_a > 0 AND volume_b > 0"

# Split a shape pair's search across multiple tasks if it has more box pairs than this.
BOX_PAIRS_PER_TASK = 20_000
MOST_LANES = 8


def filter_requested_models(pairs: DataFrame, models: DataFrame) -> DataFrame:
    """Return the models referenced by at least one pair."""
    requested_ids = pairs.selectExpr("explode(array(id_a, id_b)) AS _id").distinct()
    return models.join(requested_ids, "_id", "semi")


class Comparisons:
    """Pairs of ``id_a`` and ``id_b``, joined once with the attributes of both models.

    Args:
        shapes: ``model_id, shape, boxes`` and any other columns, one row per model.
        condition: SQL predicate used to filter the pairs.

    Attributes:
        models: ``shapes`` with ``volume`` added and ``model_id`` renamed to ``id``.
        rows: The pairs with both models' columns as ``*_a`` and ``*_b``, excluding ``boxes``.
    """

    def __init__(self, pairs: DataFrame, shapes: DataFrame, condition: str = "true"):
        enriched = with_volume(shapes).selectExpr("*", "bigint(size(boxes)) AS n_boxes")
        self._models = Dimension(enriched.withColumnRenamed("model_id", "id"), ["id"])
        self.models = self._models.table
        metadata = self._models.select(
            *(name for name in self.models.columns if name != "boxes")
        )
        rows, metrics = observe_metrics(
            metadata.attach_both(pairs).where(condition),
            "coalesce(max(n_boxes_a * n_boxes_b), 0) AS most",
        )
        self.rows = materialize(rows)
        self._has_large_pairs = metrics.get["most"] > BOX_PAIRS_PER_TASK

    @classmethod
    def of(
        cls, pairs: DataFrame, models: DataFrame, condition: str = "true"
    ) -> "Comparisons":
        """Build comparisons from a collection, computing shapes only for the referenced models."""
        shapes = model_shapes(filter_requested_models(pairs, models))
        return cls(pairs, shapes.drop("key_value"), condition)

    def shape_pairs(self) -> DataFrame:
        """Return distinct shape pairs with their volumes and boxes, evenly partitioned.

        Repartitions on a hash because Spark would skip a second shuffle on the same columns and
        coalesce the first shuffle's partitions.
        """
        columns = (
            f"{name}{side}"
            for name in ("id", "shape", "volume")
            for side in ("_a", "_b")
        )
        distinct_pairs = self.rows.select(*columns).dropDuplicates(SHAPES)
        with_boxes = self._models.select("id", "boxes").attach_both(distinct_pairs)
        partition_exprs = exprs(f"xxhash64({', '.join(SHAPES)})")
        return with_boxes.repartition(
            task_count(self.rows.sparkSession), *partition_exprs
        )

    def search(
        self,
        work: DataFrame,
        keep: Sequence[str],
        rule: MatchRule,
        goal: SweepMode = SweepMode.BEST,
        target: str | None = None,
    ) -> DataFrame:
        """Run ``search_placements`` on ``shape_pairs`` rows, splitting large pairs across tasks."""
        if not self._has_large_pairs:
            return search_placements(work, keep, rule, goal, target)
        n_tasks = f"ceil(bigint(size(boxes_a)) * size(boxes_b) / {BOX_PAIRS_PER_TASK})"
        work = materialize(
            work.selectExpr("*", f"int(least({n_tasks}, {MOST_LANES})) AS n_lanes")
        )
        small_results = search_placements(
            work.where("n_lanes <= 1"), keep, rule, goal, target
        )
        return small_results.union(
            search_placements_parallel(
                work.where("n_lanes > 1"), keep, rule, goal, target
            )
        )

    def with_best_placement(
        self, rule: MatchRule, goal: SweepMode = SweepMode.BEST
    ) -> DataFrame:
        """Return ``rows`` with each pair's best placement: ``turn, dx, dy, dz, overlap_mm3``."""
        return lookup_join(
            self.rows, self.search(self.shape_pairs(), SHAPES, rule, goal), SHAPES
        )
