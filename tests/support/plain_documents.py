"""JSON parsing and schema validation using the Python standard library."""

import hashlib
import json

POINT_SCHEMA = {"x": float, "y": float, "z": float}
COMPONENT_SCHEMA = {
    "HighPt": POINT_SCHEMA,
    "IsSet": {"set": bool},
    "LowPt": POINT_SCHEMA,
    "Name": {"name": str},
    "Origin": POINT_SCHEMA,
    "YPRangle": {"pitch": float, "roll": float, "yaw": float},
}
ROOT_NODE_SCHEMA = {"ChildNode": [COMPONENT_SCHEMA], "KeyValue": range(-(2**31), 2**31)}
PAYLOAD_SCHEMA = {
    "ChildNode": [COMPONENT_SCHEMA],
    "WeightValue": range(-(2**63), 2**63),
}


def parse_json_object(text):
    """Parse ``text`` into a dict, or return None if it is not exactly one JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def conform_to_schema(value, schema):
    """Return ``value`` with exactly the fields in ``schema``; raise TypeError on a mismatch."""
    if value is None:
        return None
    if isinstance(schema, dict) and isinstance(value, dict):
        return {
            name: conform_to_schema(value.get(name), field_schema)
            for name, field_schema in schema.items()
        }
    if isinstance(schema, list) and isinstance(value, list):
        return [conform_to_schema(item, schema[0]) for item in value]
    if isinstance(schema, range) and type(value) is int and value in schema:
        return value
    if schema is float and (
        type(value) is int or value in ("NaN", "Infinity", "-Infinity")
    ):
        return float(value)
    if type(value) is schema:
        return value
    raise TypeError(f"{value!r} is not a {schema}")


def parse_message(body):
    """Parse a feed message body into ``(status, model_id, root)``."""
    if body is None or not body.strip(" \t\r\n"):
        return "empty", None, None
    document = parse_json_object(body)
    if document is None:
        return "malformed", None, None
    raw_id = document.get("_id")
    if isinstance(raw_id, dict) and isinstance(raw_id.get("$oid"), str):
        raw_id = raw_id["$oid"]
    try:
        model_id, root = conform_to_schema(raw_id, str), conform_to_schema(
            document.get("RootNode"), ROOT_NODE_SCHEMA
        )
    except TypeError:
        root = None
    if root is None:
        return "invalid", None, None
    if model_id is None:
        model_id = hashlib.sha256(body.encode()).hexdigest()
    return "accepted", model_id, root


def parse_payload(text):
    """Return the payload's components and weight, or None if the payload is invalid."""
    try:
        payload = conform_to_schema(parse_json_object(text), PAYLOAD_SCHEMA)
    except TypeError:
        return None
    return payload if payload and None not in payload.values() else None
