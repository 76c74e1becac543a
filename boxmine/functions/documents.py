"""Strict JSON parsing and serialization of model documents and list payloads.

``from_json`` alone is too permissive to decide which records to quarantine: it ignores text after
the first value, coerces any value into a string field, and accepts unquoted ``NaN`` or ``"+INF"``
as numbers. These expressions add the missing validation and run entirely in the JVM.
"""

from boxmine.functions.sql import let, struct_of
from boxmine.schema import component_type

# Infinity literals that Spark parses as numbers but that are invalid in documents.
_NONSTANDARD_INFINITIES = ("+INF", "-INF", "+Infinity")

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"

_DOCUMENT_FIELDS = "_id variant, RootNode struct<ChildNode: array<{}>, KeyValue: int>"

_NUMBER_FIELDS = (
    *(f"{point}.{axis}" for point in ("HighPt", "LowPt", "Origin") for axis in "xyz"),
    *(f"YPRangle.{angle}" for angle in ("pitch", "roll", "yaw")),
)


def is_blank(text: str) -> str:
    """Check whether the text is null or contains only JSON whitespace."""
    return rf"coalesce({text} NOT RLIKE r'[^ \t\r\n]', true)"


def is_json_object(text: str) -> str:
    """Check whether the text is exactly one well-formed JSON object.

    The text is parsed as the first of two array elements. The second is a sentinel holding a hash
    of the text. The input cannot forge it, so finding it there rules out trailing content.
    """
    sentinel = f"string(xxhash64({text}))"
    items = f"""from_json(
        concat('[', {text}, ',{{"seal":"', {sentinel}, '"}}]'),
        'array<struct<seal: string>>',
        map({_STRICT_JSON_OPTIONS}))"""
    return let(
        "items",
        items,
        f"get(items, 0) IS NOT NULL AND get(items, 1).seal <=> {sentinel}",
    )


def unwrap_id(variant: str) -> str:
    """Extract the string from an exported ``{"$oid": ...}`` id; return other values unchanged."""
    oid = f"""try_variant_get({variant}, '$["$oid"]', 'variant')"""
    return f"IF(schema_of_variant({oid}) = 'STRING', {oid}, {variant})"


def parse_document(text: str) -> str:
    """Parse a well-formed JSON object as ``struct<_id, RootNode>``; null on a type mismatch.

    The id may be a string or ``{"$oid": string}``, and is null if the document has none.
    """
    return _parse_with_schema(
        text, _DOCUMENT_FIELDS, "RootNode.ChildNode", _document_struct()
    )


def parse_plain_document(text: str) -> str:
    """Combine ``is_json_object`` and ``parse_document`` in one pass, for unambiguous input.

    Returns null for anything they reject, and also for string-encoded numbers such as ``"NaN"``.
    The text is wrapped in two sentinels, as it could otherwise inject a duplicate enclosing field.
    """
    fields = _DOCUMENT_FIELDS.format(component_type(text="variant"))
    envelope = f"""from_json(
        concat('{{"items":[{{"seal":"', seal, '"}},', {text}, ',{{"seal":"', seal, '"}}]}}'),
        'items array<struct<{fields}, seal string>>, _misfit string',
        map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', '_misfit'))"""
    has_sentinels = " AND ".join(f"get(sealed.items, {i}).seal = seal" for i in (0, 2))
    validated = (
        f"IF({_has_valid_names('RootNode.ChildNode')}, {_document_struct()}, NULL)"
    )
    document = let("doc", "get(sealed.items, 1)", validated)
    parsed = let(
        "sealed",
        envelope,
        f"IF(sealed._misfit IS NULL AND {has_sentinels}, {document}, NULL)",
    )
    return let("seal", f"string(xxhash64({text}))", parsed)


def parse_payload(text: str) -> str:
    """Parse a list entry as ``struct<ChildNode, WeightValue>``; null if invalid or incomplete."""
    payload = struct_of(
        {
            "ChildNode": _cast_names_to_string("doc.ChildNode"),
            "WeightValue": "doc.WeightValue",
        }
    )
    validated = f"IF(doc.ChildNode IS NULL OR doc.WeightValue IS NULL, NULL, {payload})"
    parsed = _parse_with_schema(
        text, "ChildNode array<{}>, WeightValue bigint", "ChildNode", validated
    )
    return f"IF({is_json_object(text)}, {parsed}, NULL)"


def payload_json(root: str, weight: str) -> str:
    """Serialize a model's components and weight to JSON for publishing, omitting its key."""
    return f"to_json({struct_of({'ChildNode': f'{root}.ChildNode', 'WeightValue': weight})})"


def content_digest(components: str) -> str:
    """Compute a SHA-256 digest that matches if and only if the components are equal by value.

    Their JSON is canonical except for negative zero, which is normalized here. Quotes inside a name
    are escaped, so a letter followed by a quote and a colon always ends a field name.
    """
    canonical = (
        rf"""regexp_replace(to_json({components}), r'(?<=[a-z]":)-(?=0\.0[,}}])', '')"""
    )
    return f"sha2({canonical}, 256)"


def _parse_with_schema(
    text: str, fields: str, components_path: str, result: str
) -> str:
    """Parse the text as ``doc`` and evaluate ``result``, or return null on a schema mismatch.

    ``fields`` is a schema template with a placeholder for the component type, and
    ``components_path`` is the path of the component array.
    """
    schema = fields.format(component_type(text="variant"))
    options = "map('columnNameOfCorruptRecord', '_misfit')"
    doc = f"from_json({text}, '{schema}, _misfit string', {options})"
    is_valid = (
        f"doc._misfit IS NULL AND {_has_valid_names(components_path)}"
        f" AND {_has_nonstandard_infinity(text, fields, components_path)} IS NOT TRUE"
    )
    return let("doc", doc, f"IF({is_valid}, {result}, NULL)")


def _document_struct() -> str:
    """Build ``struct<_id, RootNode>`` from the parsed ``doc``; null if it has a non-string id."""
    doc_id = unwrap_id("doc._id")
    root = struct_of(
        {
            "ChildNode": _cast_names_to_string("doc.RootNode.ChildNode"),
            "KeyValue": "doc.RootNode.KeyValue",
        }
    )
    document = struct_of(
        {
            "_id": f"string({doc_id})",
            "RootNode": f"IF(doc.RootNode IS NULL, NULL, {root})",
        }
    )
    return f"IF({_is_string_or_null(doc_id)}, {document}, NULL)"


def _has_valid_names(components_path: str) -> str:
    return f"forall(doc.{components_path}.Name.name, name -> {_is_string_or_null('name')}) IS NOT FALSE"


def _has_nonstandard_infinity(text: str, fields: str, components_path: str) -> str:
    """Detect nonstandard infinities, reparsing numbers as strings only if a prefilter matches."""
    prefilter = " OR ".join(
        f"contains({text}, r'{token}')" for token in ("INF", "+Inf", r"\u00")
    )
    reparsed = f"from_json({text}, '{fields.format(component_type(number='string'))}').{components_path}"
    numbers = ", ".join(f"part.{field}" for field in _NUMBER_FIELDS)
    is_nonstandard = f"arrays_overlap(array({numbers}), array{_NONSTANDARD_INFINITIES})"
    return f"IF({prefilter}, exists({reparsed}, part -> {is_nonstandard}), false)"


def _is_string_or_null(variant: str) -> str:
    return f"coalesce(schema_of_variant({variant}) IN ('STRING', 'VOID'), true)"


def _cast_names_to_string(components: str) -> str:
    return f"CAST({components} AS array<{component_type()}>)"
