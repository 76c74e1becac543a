"""Standardize component names by majority vote across the copies of an assembly.

Boxes are grouped by their model's shape and their position within it. Each box with a non-null,
non-empty name casts one vote, and names are compared by exact match. A name with more than half of
the votes is applied to the whole group; otherwise the names are left unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxmine.functions.boxes import AXES, component_boxes, fingerprint, translate_box
from boxmine.functions.sql import exprs, let, once, struct_of
from boxmine.operators.collection import select_per_model
from boxmine.operators.joins import Dimension

_NAMES = "RootNode.ChildNode.Name.name AS names"


def count_name_votes(models: DataFrame) -> Dimension:
    """For each ``shape``, build a ``votes`` map from position to ``n_votes`` and ``winner``, if any.

    Votes are aggregated before the shuffle, so additional copies only add scan cost.
    """
    component_names = (
        _with_component_positions(models, _NAMES)
        .selectExpr("shape", "inline(arrays_zip(places, names)) AS (place, name)")
        .where("place IS NOT NULL AND name != ''")
    )
    vote_results = (
        component_names.groupBy("shape", "place", "name")
        .count()
        .groupBy("shape", "place")
        .agg(
            *exprs(
                "IF(2 * max(count) > sum(count), max_by(name, count), NULL) AS winner",
                "sum(count) AS n_votes",
            )
        )
    )
    votes_expr = "map_from_entries(collect_list(struct(place, struct(winner, n_votes)))) AS votes"
    return Dimension(vote_results.groupBy("shape").agg(*exprs(votes_expr)), ["shape"])


def apply_name_votes(models: DataFrame, votes: Dimension) -> DataFrame:
    """Return one ``_id, RootNode`` row per document, changed only by applying the majority names."""

    def rename_component(component: Column, majority_name: Column) -> Column:
        renamed = component.withField("Name", F.struct(majority_name.alias("name")))
        return F.when(majority_name.isNotNull(), renamed).otherwise(component)

    majority_names = F.expr(
        "transform(places, place -> try_element_at(votes, place).winner)"
    )
    components = F.zip_with("RootNode.ChildNode", majority_names, rename_component)
    return votes.attach(_with_component_positions(models, "RootNode"), "left").select(
        F.col("model_id").alias("_id"),
        F.col("RootNode").withField("ChildNode", components).alias("RootNode"),
    )


def report_name_changes(models: DataFrame, votes: Dimension) -> DataFrame:
    """Return ``model_id, box_no, name, new_name, n_votes, action`` per box, including flat boxes.

    The action is ``kept``, ``filled`` (the name was null or empty), or ``renamed``.
    """
    component_votes = "transform(places, place -> try_element_at(votes, place))"
    return (
        votes.attach(_with_component_positions(models, _NAMES), "left")
        .selectExpr(
            "model_id", "places AS place", "names AS name", f"{component_votes} AS vote"
        )
        .selectExpr(
            "model_id", "posexplode(arrays_zip(place, name, vote)) AS (box_no, box)"
        )
        .where("box.place IS NOT NULL")
        .selectExpr(
            "model_id",
            "box_no",
            "box.name",
            "coalesce(box.vote.winner, box.name) AS new_name",
            "coalesce(box.vote.n_votes, 0) AS n_votes",
        )
        .selectExpr(
            "*",
            """CASE WHEN new_name <=> name THEN 'kept'
                    WHEN name != '' THEN 'renamed' ELSE 'filled' END AS action""",
        )
    )


def _with_component_positions(models: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each model's ``shape`` and component positions (``places``, null for missing boxes)."""
    origin = struct_of({axis: f"array_min(boxes.{axis}0)" for axis in AXES})
    relative_box = translate_box("box", *(f"-origin.{axis}" for axis in AXES))
    positions = let(
        "origin",
        origin,
        f"transform(boxes, box -> IF(box IS NULL, NULL, {relative_box}))",
    )
    positions = let("boxes", component_boxes("RootNode"), positions)
    shape = f"{fingerprint('sort_array(array_compact(places))')} AS shape"
    return select_per_model(
        models.selectExpr("*", once(positions, "places")), *extra_cols, "places", shape
    )
