"""Explicit input schemas. The library never uses schema inference."""


def component_type(number: str = "double", text: str = "string") -> str:
    """Return the DDL struct type of a component.

    A component has two opposite corners, a flag, a name, an origin and an orientation in degrees.
    The leaf types can be overridden so that JSON validation can inspect values before casting.
    """
    point = f"struct<x: {number}, y: {number}, z: {number}>"
    return f"""struct<
        HighPt: {point},
        IsSet: struct<set: boolean>,
        LowPt: {point},
        Name: struct<name: {text}>,
        Origin: {point},
        YPRangle: struct<pitch: {number}, roll: {number}, yaw: {number}>>"""


ROOT_NODE = f"struct<ChildNode: array<{component_type()}>, KeyValue: int>"

MODELS = f"_id string, RootNode {ROOT_NODE}"
PROBES = f"probe_id bigint, RootNode {ROOT_NODE}"
FEED = "message_id bigint, sender string, sent_at timestamp, received_at timestamp, body string"
TOPIC_RECORDS = (
    "topic_offset bigint, topic string, topic_partition int, sent_at timestamp, "
    "msg_key binary, msg_value binary"
)
STORE_ENTRIES = "entry_no bigint, list_key string, payload string"
PAIR_REQUESTS = "request_id bigint, id_a string, id_b string"
PLACEMENT_TRIALS = "trial_id bigint, id_a string, id_b string, turn int, dx bigint, dy bigint, dz bigint"
MOVES = (
    "move_id bigint, model_id string, dx bigint, dy bigint, dz bigint, angle_deg double, "
    "pivot_x bigint, pivot_y bigint"
)
