"""Reading, compacting and auditing published lists, given as ``entry_no, list_key, payload``.

Within a list, an entry with a higher ``entry_no`` was pushed later and is closer to the head.
"""

from math import inf

from pyspark.sql import DataFrame

from boxmine.functions.boxes import (
    extract_boxes,
    fingerprint,
    normalize_shape,
    total_volume,
)
from boxmine.functions.documents import content_digest, parse_payload
from boxmine.functions.sql import exprs, once
from boxmine.functions.text import is_owned
from boxmine.operators.checkpoints import store_and_count, materialize
from boxmine.operators.geometry import model_geometry
from boxmine.operators.joins import lookup_join
from boxmine.operators.matching import find_similar_shapes
from boxmine.operators.ranking import add_row_index
from boxmine.operators.shapes import distinct_shapes
from boxmine.operators.weights import shape_weights
from boxmine.rules import DEFAULT_RULE, MatchRule


def add_list_index(entries: DataFrame, max_rows: float = inf) -> DataFrame:
    """Add ``list_index``, which is 0 at the head of each list."""
    return add_row_index(
        entries, ["list_key"], ["entry_no DESC"], "list_index", max_rows
    )


def parse_entries(entries: DataFrame) -> DataFrame:
    """Filter to lists owned by the job and parse each payload into ``content``, null on failure."""
    owned_entries = entries.where(is_owned("list_key"))
    return owned_entries.selectExpr("*", once(parse_payload("payload"), "content"))


def read_published_lists(entries: DataFrame) -> DataFrame:
    """Return each entry of the job's lists with its index and, if readable, its weight and size."""
    summaries = parse_entries(entries).selectExpr(
        "entry_no",
        "list_key",
        "content IS NOT NULL AS readable",
        "content.WeightValue AS weight",
        "array_size(content.ChildNode) AS n_components",
        f"IF(content IS NULL, NULL, {total_volume(extract_boxes('content'))}) AS volume_mm3",
    )
    return add_list_index(*store_and_count(summaries)).select(
        "entry_no",
        "list_key",
        "list_index",
        "readable",
        "weight",
        "n_components",
        "volume_mm3",
    )


def compact_entries(parsed_entries: DataFrame) -> DataFrame:
    """Deduplicate each list by assembly, keeping the latest entry, and reorder by weight.

    Expects parsed entries with a ``list_index``. Entries are duplicates if their components are
    equal by value; ``n_merged`` is the size of each group. Unreadable entries are dropped.
    """
    latest_entries, n_entries = store_and_count(
        parsed_entries.where("content IS NOT NULL")
        .groupBy("list_key", *exprs(content_digest("content.ChildNode")))
        .agg(
            *exprs(
                "min(list_index) AS old_index",
                "min_by(struct(entry_no, model_id, content.WeightValue AS weight, payload),"
                " list_index) AS entry",
                "count(*) AS n_merged",
            )
        )
        .select("list_key", "old_index", "entry.*", "n_merged")
    )
    ranked = add_row_index(
        latest_entries,
        ["list_key"],
        ["weight DESC", "old_index"],
        "list_index",
        n_entries,
    )
    return ranked.drop("old_index")


def audit_published_lists(
    entries: DataFrame, models: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Classify each readable entry as current, outdated, withdrawn or orphaned.

    Payloads have no model id, so an entry maps to the lowest model id with the same key and boxes.
    """
    members = materialize(
        model_geometry(models)
        .selectExpr(
            "model_id",
            "string(key_value) AS list_key",
            f"{fingerprint('sort_array(boxes)')} AS site",
            f"{normalize_shape('boxes')} AS boxes",
        )
        .selectExpr("*", f"{fingerprint('boxes')} AS shape")
    )
    weights = shape_weights(find_similar_shapes(distinct_shapes(members), rule=rule))
    source_models = (
        members.where("list_key IS NOT NULL")
        .groupBy("list_key", "site", "shape")
        .agg(*exprs("min(model_id) AS model_id"))
    )
    source_models = lookup_join(source_models, weights, ["shape"], "left").selectExpr(
        "list_key", "site", "model_id", "coalesce(weight, 0) AS current_weight"
    )
    stored_boxes = f"sort_array({extract_boxes('content')})"
    readable_entries = parse_entries(entries).where("content IS NOT NULL")
    stored_entries = readable_entries.selectExpr(
        "entry_no",
        "list_key",
        "content.WeightValue AS stored_weight",
        f"{fingerprint(stored_boxes)} AS site",
    )
    status = """CASE
        WHEN model_id IS NULL THEN 'orphaned'
        WHEN current_weight = 0 THEN 'withdrawn'
        WHEN current_weight = stored_weight THEN 'current'
        ELSE 'outdated' END"""
    return lookup_join(
        stored_entries, source_models, ["list_key", "site"], "left"
    ).selectExpr(
        "entry_no",
        "list_key",
        "model_id",
        "stored_weight",
        "current_weight",
        f"{status} AS status",
    )
