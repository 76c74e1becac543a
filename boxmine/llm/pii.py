"""Anchor-based detection and redaction of personally identifiable information (PII).

A single Aho-Corasick pass locates candidate anchors: at-signs, digits, URL schemes and keywords
that precede an identifier. A small parser for each kind of PII then finds the boundaries around
its anchor and validates the candidate. Text without anchors needs no further processing.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from boxmine.llm.texts import map_texts


class Span(NamedTuple):
    """A PII match. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class ParseResult(NamedTuple):
    """A parsed candidate. Scanning for its kind resumes at ``end``, whether or not it is valid."""

    start: int
    end: int
    valid: bool


# Takes the text, the anchor offset (at) and the earliest offset a match may start at (floor).
Parser = Callable[[str, int, int], ParseResult | None]

_MAILBOX_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_NUMBERS = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_COLON_GROUPS = re.compile(r"[0-9A-Fa-f:]++")
_HOUSE_AND_NAME = re.compile(r"(?<![\w.])[0-9]{1,5}[a-z]?(?: [A-Z][\w'-]{1,19}){1,3}\Z")
_STREET_TYPE = re.compile(r" (?:Street|Avenue|Road|Boulevard|Lane)\b")
_STREET_LOOKBACK_CHARS = 72


def _parse_email(text: str, at: int, floor: int) -> ParseResult | None:
    start = _find_run_start(text, at, floor, _MAILBOX_CHARS)
    domain = _DOMAIN.match(text, at)
    return ParseResult(start, domain.end(), True) if domain and start < at else None


def _parse_ipv4(text: str, at: int, _floor: int) -> ParseResult:
    match = _DOTTED_NUMBERS.match(text, at)
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    valid = bool(match[1]) and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )
    return ParseResult(at, match.end(), valid)


def _parse_ipv6(text: str, at: int, floor: int) -> ParseResult:
    start = _find_run_start(text, at, floor, _IPV6_CHARS)
    end = _COLON_GROUPS.match(text, at).end()
    is_delimited = not (
        text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()
    )
    return ParseResult(start, end, is_delimited and _is_ipv6(text[start:end]))


def _parse_street_address(text: str, at: int, floor: int) -> ParseResult | None:
    street_type = _STREET_TYPE.match(text, at)
    house_and_name = street_type and _HOUSE_AND_NAME.search(
        text, max(floor, at - _STREET_LOOKBACK_CHARS), at
    )
    return (
        ParseResult(house_and_name.start(), street_type.end(), True)
        if house_and_name
        else None
    )


def _make_regex_parser(pattern: str, is_valid: Callable[[str], bool] = bool) -> Parser:
    """Build a parser that matches ``pattern`` at the anchor and returns the span of group 1."""
    regex = re.compile(pattern)

    def parse(text: str, at: int, _floor: int) -> ParseResult | None:
        match = regex.match(text, at)
        return ParseResult(*match.span(1), is_valid(match[1])) if match else None

    return parse


def _make_keyword_parser(
    keywords: Sequence[str], value_pattern: str, is_valid: Callable[[str], bool] = bool
) -> tuple[Sequence[str], Parser]:
    """Return the anchors and parser for a value that follows one of the keywords."""
    keyword_pattern = "|".join(map(re.escape, keywords))
    return keywords, _make_regex_parser(
        rf"(?<![^\W_])(?i:{keyword_pattern}){value_pattern}", is_valid
    )


def _find_run_start(text: str, at: int, floor: int, chars: frozenset[str]) -> int:
    while at > floor and text[at - 1] in chars:
        at -= 1
    return at


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= sum(map(str.isdigit, value)) <= max_digits


def _is_card(value: str) -> bool:
    """Return whether the value has 16 to 19 digits and passes the Luhn check."""
    digits = value.replace(" ", "").replace("-", "")
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ipv6(value: str) -> bool:
    """Return whether the value is an IPv6 address with at least three groups.

    Shorter matches are usually source code.
    """
    if sum(map(bool, value.split(":"))) < 3:
        return False
    try:
        ipaddress.IPv6Address(value)
    except ipaddress.AddressValueError:
        return False
    return True


_NUMBER_PREFIX = r"(?i: ?(?:number|no\.?|nr\.?))?[ :#]{1,3}"

# Maps each kind of PII to its lower-case anchors and parser. Matches are returned in this order.
PII_PARSERS: dict[str, tuple[Sequence[str], Parser]] = {
    "email": (["@"], _parse_email),
    "ip": (list(string.digits), _parse_ipv4),
    "card": (
        list(string.digits),
        _make_regex_parser(r"([0-9](?:[ -]?[0-9])++)", _is_card),
    ),
    "phone": (
        ["+"],
        _make_regex_parser(
            r"(\+[0-9][ ().0-9-]+[0-9])", _make_digit_count_validator(8, 15)
        ),
    ),
    "ipv6": ([":"], _parse_ipv6),
    "url_login": (["://"], _make_regex_parser(r"://([^\s/?#@:]++:[^\s/?#@]++)@\w")),
    "street": (
        [" street", " avenue", " road", " boulevard", " lane"],
        _parse_street_address,
    ),
    "local_phone": _make_keyword_parser(
        ["telephone", "tel", "phone", "mobile", "fax"],
        rf"\.?{_NUMBER_PREFIX}(\(?[0-9][ ().0-9/-]{{5,22}}[0-9])",
        _make_digit_count_validator(7, 15),
    ),
    "iban": _make_keyword_parser(
        ["iban"],
        rf"{_NUMBER_PREFIX}([A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?)\b",
        _is_iban,
    ),
    "account": _make_keyword_parser(
        ["account", "acct", "konto", "compte", "cuenta"],
        rf"{_NUMBER_PREFIX}([0-9](?:[ -]?[0-9])++)",
        _make_digit_count_validator(6, 20),
    ),
    "ssn": _make_keyword_parser(
        ["ssn", "social security"],
        rf"{_NUMBER_PREFIX}((?!000|666|9)[0-9]{{3}}-?(?!00)[0-9]{{2}}-?(?!0000)[0-9]{{4}})\b",
    ),
    "secret": _make_keyword_parser(
        ["password", "passwd", "secret", "token", "api_key", "apikey"],
        r"""["']? ?[:=] ?["']?([^\s"',;]{8,})""",
        lambda value: any(map(str.isdigit, value)),
    ),
    "access_key": (["akia"], _make_regex_parser(r"\b(AKIA[A-Z0-9]{16})\b")),
}


class PiiScanner:
    """Scans a text for all supported kinds of PII in linear time."""

    def __init__(self):
        parsers_by_anchor = defaultdict(list)
        for kind, (anchors, parse) in PII_PARSERS.items():
            for anchor in anchors:
                parsers_by_anchor[anchor].append((kind, parse))
        self._anchors = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._anchors.add_word(anchor, (len(anchor), parsers))
        self._anchors.make_automaton()

    def spans(self, data: bytes) -> list[Span]:
        """Return the PII spans in a UTF-8 text, ordered by kind and then by start offset."""
        text = data.decode(errors="replace")
        resume_at = dict.fromkeys(PII_PARSERS, 0)
        spans_by_kind = {kind: [] for kind in PII_PARSERS}
        # Lower-casing the bytes affects only A to Z, so all offsets are preserved.
        for last_index, (length, parsers) in self._anchors.iter(
            data.lower().decode(errors="replace")
        ):
            at = last_index + 1 - length
            for kind, parse in parsers:
                if at >= resume_at[kind] and (
                    parsed := parse(text, at, resume_at[kind])
                ):
                    resume_at[kind] = parsed.end
                    if parsed.valid:
                        spans_by_kind[kind].append(Span(kind, parsed.start, parsed.end))
        return [span for spans in spans_by_kind.values() for span in spans]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Detect PII in each row's full text and return ``doc_id, spans``.

    Each span is ``kind, start, end``. Matches of the same kind are leftmost and non-overlapping,
    and a candidate that fails validation is skipped entirely; matches of different kinds may
    overlap. Null text has no matches. No shuffle is needed, and duplicate rows are preserved.
    """

    def find_spans(texts: list[bytes]) -> list[list]:
        return [list(map(PiiScanner().spans, texts))]

    schema = "spans array<struct<kind: string, start: int, end: int>>"
    return map_texts(docs.select("doc_id", "text"), find_spans, schema)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII match with a tag such as ``[EMAIL]`` and return ``doc_id, text`` per row.

    Overlapping matches are merged and replaced with the tag of the first. Null text stays null.
    """

    def redact(texts: list[bytes]) -> list[list[str]]:
        scanner = PiiScanner()
        return [
            [
                _redact_spans(text.decode(errors="replace"), scanner.spans(text))
                for text in texts
            ]
        ]

    texts = docs.selectExpr("doc_id", "text IS NULL AS missing", "text")
    return map_texts(texts, redact, "redacted string").selectExpr(
        "doc_id", "if(missing, NULL, redacted) AS text"
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
