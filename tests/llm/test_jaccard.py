"""Test the Jaccard similarity join against a brute-force comparison of all shingle set pairs."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from boxmine.llm import jaccard, queries, texts
from boxmine.llm.jaccard import (
    ShingleIndex,
    join_distinct_texts,
    shingle_set,
    find_similar_groups,
    find_similar_pairs,
)
from boxmine.session import BROADCAST_BYTES
from tests.llm.corpus import (
    document_rows,
    documents,
    edge_case_rows,
    sorted_tuples,
    with_conflicting_columns,
)


def reference_shingles(text, width=5):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def least(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def reference_similar_pairs(rows, threshold, width):
    """Return document ids by shingle set, and the pairs of distinct sets meeting the threshold."""
    ids_by_set = {}
    for doc_id, text, *_ in rows:
        ids_by_set.setdefault(reference_shingles(text, width), []).append(doc_id)
    ids_by_set.pop(frozenset(), None)
    min_similarity = Fraction(str(threshold))
    pairs = (
        pair for pair in combinations(ids_by_set, 2) if not pair[0].isdisjoint(pair[1])
    )
    return ids_by_set, [
        (a, b) for a, b in pairs if len(a & b) >= min_similarity * len(a | b)
    ]


def reference_clusters(rows, threshold=0.8, width=5):
    ids_by_set, links = reference_similar_pairs(rows, threshold, width)
    components = {shingles: {shingles} for shingles in ids_by_set}
    for a, b in links:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    for doc_id, text, *_ in rows:
        doc_shingles = reference_shingles(text, width)
        ids = [
            other_id
            for member in components.get(doc_shingles, ())
            for other_id in ids_by_set[member]
        ]
        yield doc_id, len(doc_shingles), least([doc_id, *ids])


def generate_text_variants(
    rng, n_groups, group_size, word_count_range, max_edits, vocabulary=10**6
):
    """Generate document rows, each made by randomly editing an earlier text in its group."""
    variants = []
    for _ in range(n_groups):
        group = [
            [
                f"w{rng.randrange(vocabulary)}"
                for _ in range(rng.randint(*word_count_range))
            ]
        ]
        for _ in range(group_size):
            words = list(rng.choice(group))
            for _ in range(rng.randint(0, max_edits)):
                pos = rng.randint(0, len(words))
                replacement = [f"W{rng.randrange(vocabulary)}"] * rng.randint(0, 1)
                words[pos : pos + rng.randint(0, 2)] = replacement
            group.append(words)
        variants += group[1:]
    rng.shuffle(variants)
    return [(n, " ".join(words), "en", "src") for n, words in enumerate(variants)]


@given(st.text("aAbÉé \t\n\x0b\x1c\x85\xa0", max_size=40), st.integers(1, 5))
def test_counts_distinct_shingles(text, width):
    assert len(shingle_set(text.encode(), width)) == len(
        reference_shingles(text, width)
    )


@pytest.mark.parametrize(
    ("session", "threshold", "width"),
    [("spark", 0.8, 5), ("cramped", 0.8, 1), ("spark", 0.3, 2)],
)
def test_groups_match_reference_on_variants_and_edge_cases(
    request, session, threshold, width, monkeypatch
):
    monkeypatch.setattr(texts, "TEXT_BYTES_AT_ONCE", 5000)
    monkeypatch.setattr(jaccard, "PAIRS_PER_LANE", 3)
    rng = random.Random(width)
    rows = generate_text_variants(rng, 8, 25, (60, 300), 4) + edge_case_rows()
    rows += [
        (500 + n, *rest)
        for n, *rest in generate_text_variants(rng, 30, 8, (1, 20), 2, vocabulary=40)
    ]
    rows += [
        (None, f"{edge_case_rows()[5][1]} Ende", None, None),
        (9001, "TH", None, None),
    ]
    docs = with_conflicting_columns(documents(request.getfixturevalue(session), rows))
    actual = find_similar_groups(
        docs.selectExpr("*", "1 AS size", "2 AS set_no"), threshold, width
    )
    assert sorted_tuples(actual.collect()) == sorted_tuples(
        reference_clusters(rows, threshold, width)
    )


@pytest.mark.parametrize(
    ("threshold", "width", "vocabulary"), [(0.8, 5, 10**6), (0.6, 1, 30)]
)
def test_returns_each_similar_pair_once_with_overlap(
    spark, threshold, width, vocabulary
):
    rows = generate_text_variants(random.Random(3), 12, 25, (8, 90), 2, vocabulary)
    ids_by_set, links = reference_similar_pairs(rows, threshold, width)
    expected = [
        (
            *sorted([least(ids_by_set[a]), least(ids_by_set[b])]),
            len(a & b),
            len(a & b) / len(a | b),
        )
        for a, b in links
    ]
    assert threshold in {link[-1] for link in expected}
    actual = find_similar_pairs(documents(spark, rows), threshold, width)
    assert sorted_tuples(actual.links.collect()) == sorted_tuples(expected)
    n_links = {shingles: len(ids) - 1 for shingles, ids in ids_by_set.items()}
    for a, b in links:
        n_links[a] += len(ids_by_set[b])
        n_links[b] += len(ids_by_set[a])
    assert sorted_tuples(actual.members.collect()) == sorted_tuples(
        (doc_id, len(shingles), least(ids), n_links[shingles])
        for shingles, ids in ids_by_set.items()
        for doc_id in ids
    )


def test_many_duplicates_and_shared_boilerplate_yield_few_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(5)
    base, boilerplate = ([f"{prefix}{n}" for n in range(150)] for prefix in "bp")
    near_duplicates = [
        [*base[:pos], f"x{n}", *base[pos + 1 :]]
        for n in range(2000)
        if (pos := n % 149 + 1)
    ]
    boilerplate_texts = [
        boilerplate + [f"q{n}.{k}" for k in range(rng.randint(40, 90))]
        for n in range(2000)
    ]
    corpus = near_duplicates + near_duplicates[:1] * 999 + boilerplate_texts
    rows = [(n, " ".join(words), "en", "src") for n, words in enumerate(corpus)]
    pair_counts = []
    original_links = ShingleIndex.links

    def spy_links(index, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_links(index, pairs)

    monkeypatch.setattr(ShingleIndex, "links", spy_links)
    actual = find_similar_groups(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert sorted(actual.collect()) == [(n, n * (n >= 2999)) for n in range(len(rows))]
    assert sum(pair_counts) < 15 * len(near_duplicates) and pair_counts[1] == 0


def test_query_matches_reference_on_generated_corpus(spark, medium_data):
    actual = queries.jaccard_groups(spark, medium_data.folder)
    assert actual.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id")
    ]
    expected = reference_clusters(document_rows(medium_data))
    assert sorted_tuples(actual.collect()) == sorted_tuples(expected)


def test_handles_empty_input(spark):
    assert find_similar_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_deduplicates_before_shuffle_and_handles_hash_collisions(request, session):
    spark = request.getfixturevalue(session)
    duplicates = spark.range(9000).selectExpr(
        "id % 3 div 2 AS text_hash", "string(id % 3) AS text"
    )
    actual = join_distinct_texts(
        duplicates, spark.sql("SELECT 0L AS text_hash, 7 AS set_no")
    )
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, actual.collect())) == [(0, 7, "0"), (0, 7, "1")]
    before_first_shuffle = plan[: plan.index("Range (0, 9000")].rpartition("Exchange")[
        2
    ]
    assert "Aggregate" in before_first_shuffle


def test_prefilters_texts_before_shuffle_when_lookup_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, 20_000)
    corpus = session.range(9000).selectExpr(
        "xxhash64(id) AS text_hash", "string(id) AS text"
    )
    lookup = session.range(0, 9000, 10).selectExpr(
        "xxhash64(id) AS text_hash", "id AS set_no"
    )
    actual = join_distinct_texts(corpus, lookup).select("set_no", "text")
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, actual.collect())) == [
        (n, str(n)) for n in range(0, 9000, 10)
    ]
    before_first_shuffle = plan[: plan.index("Range (0, 9000")].rpartition("Exchange")[
        2
    ]
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" in before_first_shuffle
