from collections import Counter
from datetime import timedelta

from tests.support import plain_geometry as geo
from tests.support.plain_data import group_by


def stream_order_topic(data):
    def decode_utf8(raw):
        return None if raw is None else raw.decode(errors="replace")

    return {
        (
            r["topic_partition"],
            r["topic_offset"],
            r["sent_at"],
            decode_utf8(r["msg_key"]),
            decode_utf8(r["msg_value"]),
        )
        for r in data.table("topic_messages")
        if r["topic"] == "order"
    }


def stream_triggered_refresh(data):
    return _list_entries(
        data.stored.recommendations() if stream_order_topic(data) else []
    )


def stream_published_lists(data):
    return _list_entries(data.merged.recommendations())


def _list_entries(recommendations):
    for key, rows in group_by(recommendations, lambda row: row[1]).items():
        yield from ((key, index, row[0], *row[2:]) for index, row in enumerate(rows))


def stream_trigger_bursts(data):
    for sender, event_times in _trigger_times(data).items():
        bursts = []
        for event_time in event_times:
            if not bursts or event_time - bursts[-1][-1] > timedelta(seconds=300):
                bursts.append([])
            bursts[-1].append(event_time)
        yield from ((sender, burst[0], burst[-1], len(burst)) for burst in bursts)


def stream_untriggered_uploads(data):
    trigger_times = _trigger_times(data)
    for upload in data.accepted:
        start, end = upload["sent_at"], upload["sent_at"] + timedelta(seconds=600)
        if not any(
            start <= event_time <= end
            for event_time in trigger_times.get(upload["sender"], [])
        ):
            yield upload["message_id"], upload["model_id"], upload["sender"], start


def stream_model_upsert(data):
    n_versions = Counter(message["model_id"] for message in data.accepted)
    for model_id, latest in data.winners.items():
        key, _, volume = geo.summarize_root(latest["root"])
        yield model_id, latest["message_id"], latest["sent_at"], n_versions[
            model_id
        ], key, volume


def stream_model_weights(data):
    yield from (
        (i, data.merged.key[i], weight)
        for i, weight in data.merged.weights().items()
        if weight
    )


def stream_probe_alerts(data):
    messages_by_shape = group_by(
        data.accepted, lambda message: geo.shape(geo.boxes(message["root"]))
    )
    for shape, messages in messages_by_shape.items():
        for probe_id, score in data.probe_scores(shape).items():
            for message in messages:
                yield message["message_id"], probe_id, message["model_id"], message[
                    "sender"
                ], score


def stream_hourly_intake(data):
    def get_window_start(message):
        return message["sent_at"].replace(minute=0, second=0, microsecond=0)

    for window_start, messages in group_by(data.messages, get_window_start).items():
        yield (
            window_start,
            len(messages),
            sum(m["status"] != "accepted" for m in messages),
            sum(
                m["received_at"] - m["sent_at"] > timedelta(seconds=600)
                for m in messages
            ),
            sum(len(geo.components(m["root"])) for m in messages),
            sum(geo.volume(geo.boxes(m["root"])) for m in messages),
        )


def _trigger_times(data):
    keyed_rows = (row for row in stream_order_topic(data) if row[3] is not None)
    return {
        key: sorted(r[2] for r in rows)
        for key, rows in group_by(keyed_rows, lambda r: r[3]).items()
    }
