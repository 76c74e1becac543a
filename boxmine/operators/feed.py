"""Validate raw JSON messages from collectors and order each model's versions."""

from pyspark.sql import DataFrame

from boxmine.functions.boxes import AXES, extract_boxes, fingerprint, normalize_shape
from boxmine.functions.documents import (
    is_blank,
    is_json_object,
    parse_document,
    parse_plain_document,
)
from boxmine.functions.scores import similarity
from boxmine.functions.sql import exprs, let, once, struct_of
from boxmine.operators.checkpoints import store_and_count, materialize
from boxmine.operators.comparisons import Comparisons
from boxmine.operators.ranking import add_row_index
from boxmine.operators.shapes import with_volume
from boxmine.rules import DEFAULT_RULE, MatchRule

IS_ACCEPTED = "status = 'accepted'"

# Sort key for a model's versions: the greatest is the latest, regardless of arrival order.
VERSION = "struct(sent_at, message_id)"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``status, model_id, RootNode`` to a batch or stream with a JSON ``body``.

    The status is ``empty``, ``malformed`` (not a single JSON object), ``invalid`` (no root node, or
    a value of the wrong type) or ``accepted``; the other two columns are null unless accepted.
    A missing document id defaults to the SHA-256 of the body. Bad messages never fail the job.
    """

    def build_result(status: str, model_id: str = "NULL", root: str = "NULL") -> str:
        return struct_of(
            {"status": f"'{status}'", "model_id": model_id, "RootNode": root}
        )

    accepted = build_result(
        "accepted", "coalesce(document._id, sha2(body, 256))", "document.RootNode"
    )
    fast_path = let(
        "document",
        parse_plain_document("body"),
        f"IF(document.RootNode IS NULL, NULL, {accepted})",
    )
    validated = let(
        "document",
        parse_document("body"),
        f"IF(document.RootNode IS NULL, {build_result('invalid')}, {accepted})",
    )
    fallback = f"""CASE
        WHEN {is_blank("body")} THEN {build_result("empty")}
        WHEN NOT {is_json_object("body")} THEN {build_result("malformed")}
        ELSE {validated} END"""
    return messages.selectExpr("*", f"inline(array(coalesce({fast_path}, {fallback})))")


def filter_accepted_documents(feed: DataFrame) -> DataFrame:
    """Return accepted messages without their bodies. Redeliveries are not deduplicated."""
    return parse_messages(feed).where(IS_ACCEPTED).drop("body", "status")


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row for each ``_id``."""
    latest_expr = f"max_by(struct(* EXCEPT (_id)), {VERSION}) AS newest"
    return versions.groupBy("_id").agg(*exprs(latest_expr)).select("_id", "newest.*")


def filter_newer_versions(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep versions that have a new ``_id`` or supersede the stored row, attached as ``stored``."""
    return versions.join(
        stored.selectExpr("_id", "struct(* EXCEPT (_id)) AS stored"), "_id", "left"
    ).where(f"stored IS NULL OR {VERSION} > struct(stored.sent_at, stored.message_id)")


def model_revision_history(
    accepted: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Number each model's versions and compare each with the previous version.

    ``change_kind`` is ``first``, ``same``, ``moved`` or ``reshaped``. Consecutive versions are
    paired by a self-join on version number, so a model with many versions is spread across tasks.
    """
    min_corner = struct_of({axis: f"array_min(stored.{axis}0)" for axis in AXES})
    raw_boxes = once(extract_boxes("RootNode"), "stored")
    versions, n_versions = store_and_count(
        accepted.selectExpr("model_id", "message_id", "sent_at", raw_boxes)
        .selectExpr(
            "* EXCEPT (stored)",
            f"{min_corner} AS corner",
            f"{normalize_shape('stored')} AS boxes",
        )
        .dropDuplicates(["message_id"])
        .selectExpr("*", f"{fingerprint('boxes')} AS shape")
        .transform(with_volume)
    )
    order_by = ["sent_at", "message_id"]
    versions = materialize(
        add_row_index(versions, ["model_id"], order_by, "nth", n_versions)
    )
    version_pairs = versions.selectExpr(
        "model_id", "nth + 1 AS nth", "message_id AS id_a"
    ).join(
        versions.selectExpr("model_id", "nth", "message_id AS id_b"),
        ["model_id", "nth"],
    )
    geometry = versions.selectExpr("message_id AS model_id", "corner", "boxes", "shape")
    changes = (
        Comparisons(version_pairs, geometry)
        .with_best_placement(rule)
        .selectExpr(
            "model_id",
            "nth",
            """CASE WHEN shape_a != shape_b THEN 'reshaped'
            WHEN corner_a <=> corner_b THEN 'same' ELSE 'moved' END AS change_kind""",
            f"{similarity()} AS similarity",
        )
    )
    end_times = versions.selectExpr("model_id", "nth - 1 AS nth", "sent_at AS valid_to")
    return (
        versions.join(end_times, ["model_id", "nth"], "left")
        .join(changes, ["model_id", "nth"], "left")
        .selectExpr(
            "model_id",
            "int(nth + 1) AS version_no",
            "message_id",
            "sent_at AS valid_from",
            "valid_to",
            "coalesce(change_kind, 'first') AS change_kind",
            "volume AS volume_mm3",
            "similarity",
        )
    )
