from collections import Counter

from tests.support import plain_geometry as geo
from tests.support.plain_data import group_by


def model_scan(data):
    for row in data.table("models"):
        yield row["_id"], *geo.summarize_root(row["RootNode"])[:2]


def model_sql_view(data):
    for key, ids in group_by(data.stored.ids, data.stored.key.get).items():
        parts = [geo.components(data.stored.roots[i]) for i in ids]
        n_set = sum(
            geo.get_field(part, "IsSet", "set") is True
            for model in parts
            for part in model
        )
        yield key, len(ids), sum(map(len, parts)), max(map(len, parts)), n_set


def model_distinct(data):
    row_counts = Counter(row["_id"] for row in data.table("models"))
    for model_id, root in data.stored.roots.items():
        yield model_id, *geo.summarize_root(root)[:2], row_counts[model_id]


def model_count(data):
    yield len(data.table("models")), len(data.stored.ids)


def model_corners(data):
    for model_id, root in data.stored.roots.items():
        parts = geo.get_field(root, "ChildNode")
        corners = (
            parts and [geo.get_field(p, field) for p in parts]
            for field in ("HighPt", "LowPt")
        )
        yield model_id, *corners


def model_json(data):
    yield from data.stored.roots.items()


def export_models_json(data):
    for model_id, root in data.stored.roots.items():
        yield model_id, *geo.summarize_root(root), root


def validate_models(data):
    for model_id, root in data.stored.roots.items():
        key, n_components, volume = geo.summarize_root(root)
        valid_corners = [
            corners
            for part in geo.components(root)
            if (corners := geo.raw_corners(part))
        ]
        status_conditions = {
            "no_root": root is None,
            "no_components": not n_components,
            "no_volume": not volume,
            "no_key": key is None,
            "ok": True,
        }
        yield (
            model_id,
            next(status for status in status_conditions if status_conditions[status]),
            n_components,
            n_components - len(valid_corners),
            sum(any(value % 1 for value in corners) for corners in valid_corners),
            sum(
                any(int(c[axis]) > int(c[axis + 3]) for axis in range(3))
                for c in valid_corners
            ),
            sum(0 in geo.edge_lengths(box) for box in geo.boxes(root)),
        )


def harmonise_component_names(data):
    models, boxes = data.stored, []
    for model_id, root in models.roots.items():
        for box_no, box in geo.numbered_boxes(root).items():
            relative_box = geo.translate(
                [box], [-low for low in geo.hull(models.boxes[model_id])[:3]]
            )
            name = geo.get_field(geo.components(root)[box_no], "Name", "name")
            boxes.append(
                ((models.shape[model_id], relative_box), model_id, box_no, name)
            )
    for matching_boxes in group_by(boxes, lambda box: box[0]).values():
        votes = Counter(name for *_, name in matching_boxes if name)
        for _, model_id, box_no, name in matching_boxes:
            new_name = next(
                (candidate for candidate, n in votes.items() if 2 * n > votes.total()),
                name,
            )
            action = "kept" if new_name == name else "renamed" if name else "filled"
            yield model_id, box_no, name, new_name, votes.total(), action
