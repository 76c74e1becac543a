"""Test the item index and bit-parallel edit distance against a dynamic-programming reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxmine.llm import decontamination
from boxmine.llm.decontamination import (
    ItemIndex,
    MatchTolerance,
    drop_contaminated,
    find_leaks,
)
from boxmine.llm.edit_distance import EditDistanceFilter, least_distance
from tests.llm.corpus import (
    clean_rows,
    documents,
    edge_case_rows,
    generate_text,
    sorted_tuples,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"

# Synthetic prompt written for these tests.
PROMPT = "the following is a multiple choice question about high school biology. give one letter."


def reference_edit_distance(pattern, text):
    offsets = np.arange(len(text) + 1)
    code_points = np.array(list(map(ord, text)), int)
    row = np.zeros_like(offsets)
    for i, char in enumerate(pattern, 1):
        row = np.concatenate(
            [[i], np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def reference_match_distance(item, text, tolerance):
    item, text = (" ".join((value or "").lower().split()) for value in (item, text))
    if not item:
        return None
    distance = reference_edit_distance(item, text)
    return distance if distance <= int(len(item) * tolerance.error_rate) else None


def match_distances(index, text):
    return {item_no: distance for _, item_no, _, distance in index.matches([text])}


def edited(rng, text, n_edits):
    """Apply ``n_edits`` random insertions, deletions and substitutions to the text."""
    for _ in range(n_edits):
        pos, (inserted, n_deleted) = rng.randrange(len(text)), rng.choice(
            [("#", 0), ("", 1), ("#", 1)]
        )
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


@given(st.text("ab😀", max_size=90), st.text("abc😀", max_size=60))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert least_distance(pattern, text) == reference_edit_distance(pattern, text)


@settings(max_examples=1000, deadline=None)
@given(
    st.text("ab", min_size=1, max_size=30),
    st.text("ab", max_size=60),
    st.floats(0, 0.6),
)
def test_index_finds_every_match_with_minimum_distance(item, text, error_rate):
    tolerance = MatchTolerance(error_rate)
    actual = match_distances(ItemIndex({0: item.encode()}, tolerance), text)
    assert actual.get(0) == reference_match_distance(item, text, tolerance)


@given(
    st.lists(st.text("ab😀", min_size=1, max_size=64), min_size=1),
    st.integers(0, 30),
    st.data(),
)
def test_prefilter_is_exact_for_single_chunk_patterns(patterns, max_edits, data):
    text = f"c{data.draw(st.text('ab😀', max_size=60))}c"
    indices = np.arange(len(patterns))
    prefilter = EditDistanceFilter(patterns, [max_edits] * len(patterns))
    expected = [
        reference_edit_distance(pattern, text) <= max_edits for pattern in patterns
    ]
    assert prefilter.hopeful(text, indices, 0 * indices).tolist() == expected


def test_finds_items_when_only_shared_prompt_is_intact():
    rng = random.Random(8)
    questions = [
        generate_text(rng, "en", rng.randint(1, 30)).lower() for _ in range(150)
    ]
    items = [f"{PROMPT} {question} answer:" for question in questions]
    index = ItemIndex(dict(enumerate(map(str.encode, items))), MatchTolerance())
    n_matched = 0
    for item_no in range(30):
        question = edited(
            rng, f" {questions[item_no]} answer: ", len(items[item_no]) // 11
        )
        text = " ".join(
            f"{PROMPT[item_no % 3 :]}{question}{PROMPT[: 3 * item_no]}".split()
        )
        expected = {
            n: reference_match_distance(item, text, MatchTolerance())
            for n, item in enumerate(items)
        }
        assert match_distances(index, text) == {
            n: d for n, d in expected.items() if d is not None
        }
        n_matched += expected[item_no] is not None
    assert 5 < n_matched < 30


@pytest.mark.parametrize("n_items", [100, 2000])
def test_shared_prompt_does_not_require_verifying_every_item(monkeypatch, n_items):
    rng, compared_patterns = random.Random(9), []
    items = [f"{PROMPT} {generate_text(rng, 'en', 20).lower()}" for _ in range(n_items)]
    text = " ".join(
        [
            *(f"{PROMPT} {generate_text(rng, 'en', 50).lower()}" for _ in range(5)),
            items[7],
        ]
    )

    def spy_least_distance(pattern, passage):
        compared_patterns.append(pattern)
        return least_distance(pattern, passage)

    monkeypatch.setattr(decontamination, "least_distance", spy_least_distance)
    index = ItemIndex(dict(enumerate(map(str.encode, items))), MatchTolerance())
    assert match_distances(index, text) == {7: 0}
    assert sum(len(pattern) > 50 for pattern in compared_patterns) < 30


@pytest.mark.parametrize(
    ("session", "block_bytes"), [("spark", 2**22), ("cramped", 500)]
)
def test_finds_edited_items_within_tolerance(request, session, block_bytes):
    spark = request.getfixturevalue(session)
    rng = random.Random(3)
    items = [(n, generate_text(rng, "en", 12 + 6 * n)) for n in range(6)]
    rows = []
    for n, (_, text, *rest) in enumerate(clean_rows(60, n_words=40)):
        passage = edited(rng, items[n % 6][1], n // 3).upper().replace(" ", " \n", 2)
        pos = (0, 90, len(text))[n % 3]
        rows.append((n, text[:pos] + passage + text[pos:], *rest))
    items += [items[0], (None, items[1][1]), (7, None), (8, ""), (9, "th")]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text, *_ in rows
        for item_id, item in set(items)
        if (distance := reference_match_distance(item, text, MatchTolerance()))
        is not None
    ]
    assert 20 < len({row[0] for row in expected if row[1] != 9}) < 55
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA)
    docs = documents(spark, rows)
    n_read = spark.sparkContext.accumulator(0)
    instrumented_docs = docs.mapInArrow(
        lambda batches: (n_read.add(len(b)) or b for b in batches), docs.schema
    )
    leaks = find_leaks(instrumented_docs, benchmark, block_bytes=block_bytes)
    assert sorted_tuples(
        leaks.drop("text_hash", "item_chars").collect()
    ) == sorted_tuples(expected)
    assert n_read.value == len(rows), "the corpus is scanned once"


def test_finds_short_items_and_applies_removal_predicate(spark):
    question = "下列哪一种气体在空气中所占体积最大？"
    items = spark.createDataFrame([(1, question), (2, "Yes"), (3, " \n")], ITEM_SCHEMA)
    docs = documents(
        spark, [(1, f"一、{question}", "zh", None), (2, "Oh yes.", "en", None)]
    )
    leaks = find_leaks(docs, items).drop("text_hash")
    assert sorted_tuples(leaks.collect()) == [(1, 1, 18, 0), (2, 2, 3, 0)]
    assert drop_contaminated(docs, items).collect() == []
    clean_docs = drop_contaminated(docs, items, removes="item_chars > 3")
    assert [row.doc_id for row in clean_docs.collect()] == [2]


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    rows = clean_rows(10) + edge_case_rows()
    contaminated_rows = [rows[15], rows[20], rows[21]]
    items = [(n, row[1][-200:]) for n, row in enumerate(contaminated_rows)]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_docs = drop_contaminated(docs, spark.createDataFrame(items, ITEM_SCHEMA))
    assert clean_docs.dtypes == docs.dtypes
    expected = [row for row in rows if row not in contaminated_rows]
    assert sorted_tuples(row[:4] for row in clean_docs.collect()) == sorted_tuples(
        expected
    )


def test_handles_empty_benchmark_or_corpus(spark):
    docs = documents(spark, clean_rows(3))
    benchmark = spark.createDataFrame([], ITEM_SCHEMA)
    assert drop_contaminated(docs, benchmark).count() == 3
    items = docs.selectExpr("doc_id AS item_id", "text")
    assert find_leaks(documents(spark, []), items).collect() == []
