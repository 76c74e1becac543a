"""Check anchor-based PII detection against a full-text regex search.

All addresses, numbers and credentials here are synthetic.
"""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxmine.llm import pii
from tests.llm.corpus import (
    clean_rows,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)

SCANNER = pii.PiiScanner()
FRAGMENTS = [
    *"@@..+- ()a%é😀\n1",
    "0",
    "25",
    "256",
    "b.c",
    "1.2.3",
    "4111111111111111",
    "5550123",
]


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card_number(text):
    luhn_terms = [
        2 * d - 9 * (d > 4) if i % 2 else d
        for i, d in enumerate(extract_digits(text)[::-1])
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(extract_digits(m)) <= 15),
}


def find_pii(text):
    return [
        (kind, text[start:end]) for kind, start, end in SCANNER.spans(text.encode())
    ]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_main_pii_kinds_match_leftmost_regex_search(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [
        span for span in SCANNER.spans(text.encode()) if span.kind in PATTERNS
    ] == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("İ😀 mailto:ada.b@example.org.", [("email", "ada.b@example.org")]),
        ("a@b.c_d@e.f", [("email", "a@b.c"), ("email", "_d@e.f")]),
        ("at 192.0.2.1, not 300.1.2.3.4", [("ip", "192.0.2.1")]),
        (
            "4111 1111 1111 1111 or 4111 1111 1111 1112",
            [("card", "4111 1111 1111 1111")],
        ),
        ("call +1 (202) 555-0123.", [("phone", "+1 (202) 555-0123")]),
        ("via 2001:db8::7 at 12:30:45, std::abc", [("ipv6", "2001:db8::7")]),
        ("ftp://ada:pw!@host/x and http://host:80/a", [("url_login", "ada:pw!")]),
        ("at 12 Old Mill Road, not the road", [("street", "12 Old Mill Road")]),
        ("Tel: (202) 555-0123, hotel 5550123", [("local_phone", "(202) 555-0123")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32.",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83WEST12345698765432", []),
        ("Account no. 00123456, account 12", [("account", "00123456")]),
        ("SSN 123-45-6789, SSN 000-45-6789", [("ssn", "123-45-6789")]),
        (
            'db_password = "hunter2hunter2", token: anything',
            [("secret", "hunter2hunter2")],
        ),
        (f"key AKIA{'X' * 16}.", [("access_key", f"AKIA{'X' * 16}")]),
    ],
)
def test_boundaries_and_validation(text, expected):
    assert find_pii(text) == expected


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a@", "a", "+1 ", ":", "token=", "://a", " Road"]
)
def test_long_runs_of_partial_matches_are_not_rescanned(unit):
    assert {kind for kind, _ in find_pii(unit * 100_000 + "@")} <= {"ip"}


def test_detects_pii_at_end_of_long_text_without_false_positives(spark):
    rows = (
        clean_rows(20)
        + edge_case_rows()
        + [(7, "é " * 500_000 + "ada@example.org", None, None)]
    )
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0 AS spans"
    )
    actual = [
        (doc_id, *map(tuple, spans))
        for doc_id, spans in pii.find_personal_data(docs).collect()
    ]
    assert actual == [row[:1] for row in rows[:-1]] + [
        (7, ("email", 1_000_000, 1_000_015))
    ]


def test_redaction_covers_overlapping_spans(spark):
    texts = ["é ada@example.org, +192.168.100.200 x", "plain", "", None]
    docs = documents(spark, [(n, text, None, None) for n, text in enumerate(texts)])
    redacted = [row.text for row in pii.redact_personal_data(docs).collect()]
    assert redacted == ["é [EMAIL], [PHONE] x", "plain", "", None]


def test_empty_input(spark):
    assert pii.find_personal_data(documents(spark, [])).collect() == []
