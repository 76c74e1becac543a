from tests.support import plain_geometry as geo
from tests.support.plain_data import group_by


def import_model_documents(data):
    for message in data.messages:
        summary = (
            geo.summarize_root(message["root"])
            if message["root"]
            else (None, None, None)
        )
        yield message["message_id"], message["status"], message["model_id"], *summary


def merge_feed_into_models(data):
    for model_id, root in data.merged.roots.items():
        message_id = geo.get_field(data.winners, model_id, "message_id")
        action = "replaced" if model_id in data.stored.roots else "inserted"
        yield model_id, (
            "kept" if message_id is None else action
        ), message_id, *geo.summarize_root(root)


def recommend_from_json_files(data):
    for model_id, *entry in data.fed.recommendations():
        yield model_id, data.winners[model_id]["message_id"], *entry


def refresh_weights_incremental(data):
    old_weights = data.stored.weights()
    for model_id, new_weight in data.merged.weights().items():
        if old_weights.get(model_id) != new_weight:
            yield model_id, data.merged.key[
                model_id
            ], model_id in data.winners, old_weights.get(model_id), new_weight


def roll_back_feed(data):
    restored_weights = data.stored.weights()
    keys = data.merged.key | data.stored.key
    for model_id, old_weight in data.merged.weights().items():
        if restored_weights.get(model_id) != old_weight:
            yield model_id, keys[model_id], old_weight, restored_weights.get(model_id)


def recommendation_backtest(data):
    entries_by_key = group_by(
        data.stored.recommendations(), lambda entry: int(entry[1])
    )
    for model_id in data.fed.roots.keys() - data.stored.roots.keys():
        key, actual_shape = data.fed.key[model_id], data.fed.shape[model_id]
        recommended = [
            (entry[0], data.stored.shape[entry[0]])
            for entry in entries_by_key.get(key, [])
        ]
        hits = [
            (rank, entry_id, geo.score(overlap, shape, actual_shape))
            for rank, (entry_id, shape) in enumerate(recommended, 1)
            if (overlap := geo.passing_overlap(shape, actual_shape))
        ]
        yield model_id, key, len(recommended), len(hits), *min(hits, default=[None] * 3)


def model_revision_history(data):
    for model_id, versions in group_by(
        data.accepted, lambda message: message["model_id"]
    ).items():
        windows = zip([None, *versions], versions, [*versions[1:], None])
        for revision_no, (prev_version, version, next_version) in enumerate(windows, 1):
            boxes = geo.boxes(version["root"])
            change_type = "first"
            score = None
            if prev_version:
                prev_boxes = geo.boxes(prev_version["root"])
                change_type = (
                    "moved" if geo.shape(prev_boxes) == geo.shape(boxes) else "reshaped"
                )
                change_type = (
                    "same" if sorted(prev_boxes) == sorted(boxes) else change_type
                )
                score = geo.score(
                    geo.best_overlap(prev_boxes, boxes), prev_boxes, boxes
                )
            validity_period = version["sent_at"], geo.get_field(next_version, "sent_at")
            yield model_id, revision_no, version[
                "message_id"
            ], *validity_period, change_type, geo.volume(boxes), score
