import re

import numpy as np

from tests.support import plain_geometry as geo
from tests.support.compare import normalize_value
from tests.support.plain_data import group_by
from tests.support.plain_documents import parse_payload


def recommend_models(data):
    return data.stored.recommendations()


def recommendation_payloads(data):
    return data.stored.recommendations()


def recommend_models_legacy(data):
    volumes = np.array([geo.volume(boxes) for boxes in data.stored.boxes.values()])
    adjacency = data.stored.partners(turns=(0, 2)) & (volumes[:, None] != volumes)
    return data.stored.recommendations(adjacency)


def publish_lists_append(data):
    return _store_after_publish(data, _entries_newest_first(data))


def publish_lists_replace(data):
    return _store_after_publish(
        data,
        [entry for entry in _entries_newest_first(data) if not _has_managed_key(entry)],
    )


def read_published_lists(data):
    for key, entries in _managed_lists(data).items():
        for index, entry in enumerate(entries):
            parsed = parse_payload(entry["payload"])
            details = (
                (parsed["WeightValue"], *geo.summarize_root(parsed)[1:])
                if parsed
                else [None] * 3
            )
            yield entry["entry_no"], key, index, bool(parsed), *details


def compact_published_lists(data):
    for key, entries in _managed_lists(data).items():
        valid_entries = [
            e | parsed for e in entries if (parsed := parse_payload(e["payload"]))
        ]
        assembly_groups = group_by(
            valid_entries, lambda entry: repr(normalize_value(entry["ChildNode"]))
        ).values()
        for index, duplicates in enumerate(
            sorted(assembly_groups, key=lambda group: -group[0]["WeightValue"])
        ):
            latest = duplicates[0]
            weight = latest["WeightValue"]
            payload = latest["payload"]
            yield latest["entry_no"], key, index, weight, len(duplicates), payload


def audit_published_lists(data):
    models = data.stored
    weights = data.stored.weights()
    ids_by_key_and_boxes = group_by(
        models.ids, lambda i: (str(models.key[i]), *sorted(models.boxes[i]))
    )
    for entry in filter(_has_managed_key, data.table("store_entries")):
        if not (parsed := parse_payload(entry["payload"])):
            continue
        model_id = ids_by_key_and_boxes.get(
            (entry["list_key"], *sorted(geo.boxes(parsed))), [None]
        )[0]
        stored_weight = parsed["WeightValue"]
        current_weight = weights.get(model_id)
        status = {stored_weight: "current", 0: "withdrawn", None: "orphaned"}.get(
            current_weight, "outdated"
        )
        yield entry["entry_no"], entry[
            "list_key"
        ], model_id, stored_weight, current_weight, status


def _has_managed_key(entry):
    return re.fullmatch("-?[0-9]+", entry["list_key"])


def _entries_newest_first(data):
    return sorted(data.table("store_entries"), key=lambda entry: -entry["entry_no"])


def _managed_lists(data):
    return group_by(
        filter(_has_managed_key, _entries_newest_first(data)),
        lambda entry: entry["list_key"],
    )


def _store_after_publish(data, retained_entries):
    new_rows = [
        (key, None, i, weight, payload)
        for i, key, weight, payload in data.stored.recommendations()
    ]
    old_rows = [
        (entry["list_key"], entry["entry_no"], None, None, entry["payload"])
        for entry in retained_entries
    ]
    for key, entries in group_by(new_rows + old_rows, lambda entry: entry[0]).items():
        yield from ((key, index, *entry[1:]) for index, entry in enumerate(entries))
