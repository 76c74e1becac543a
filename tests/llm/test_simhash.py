"""Check SimHash fingerprints and near-duplicate clusters against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from boxmine.llm import simhash
from tests.llm.corpus import (
    clean_rows,
    documents,
    edge_case_rows,
    sorted_tuples,
    with_conflicting_columns,
)

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_clusters(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    edges = (
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    )
    return connected_components(fingerprints, edges)


def corpus():
    """Build originals, chains of incrementally edited copies, exact duplicates and edge cases."""
    rows = clean_rows(30, n_words=600)
    for n in range(40):
        words = rows[-1 if n % 10 else n // 10][1].split()
        words[7 * n] = "edited"
        rows.append((500 - n, " ".join(words), "en", "src1"))
    rows += [(1000 + n, rows[9][1].upper(), "en", "src2") for n in range(40)]
    return rows + edge_case_rows() + [(None, rows[12][1], "en", "src3")]


@given(st.text("aB É\t\n\x0b\x1c \u0085😀", max_size=40))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) & ALL_BITS == reference_fingerprint(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert simhash.fingerprint(b"la " * 200_000) == simhash.fingerprint(b"la la la")


@pytest.mark.parametrize("distance", range(8))
def test_every_pair_within_distance_shares_a_posting_list(distance):
    index_positions = simhash.index_positions(8 - distance)
    for shared in combinations(range(8), 8 - distance):
        assert any(set(positions) <= set(shared) for positions in index_positions)


@pytest.mark.parametrize(
    ("distance", "longest_list"), [(3, 512), (3, 16), (1, 16), (5, 64)]
)
def test_reduced_edge_set_preserves_connected_components(spark, distance, longest_list):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64)] * 40 + [rng.getrandbits(64) for _ in range(30)]
    fingerprints = {
        (
            rng.choice(centres)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
        - 2**63
        for _ in range(700)
    }
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    edges = simhash.link_fingerprints(df, distance, longest_list).collect()
    assert connected_components(fingerprints, edges) == reference_clusters(
        fingerprints, distance
    )
    assert len(edges) < len(fingerprints) * 4 * spark.sparkContext.defaultParallelism


@pytest.mark.parametrize(("session", "longest_list"), [("spark", 1), ("cramped", 200)])
def test_splits_oversized_posting_lists_without_losing_pairs(
    request, session, longest_list
):
    rng = random.Random(4)
    varying_bits = [1 << bit for bit in rng.sample(range(63), 10)] + [-(2**63)]
    fingerprints = {
        sum(bit for bit in varying_bits if rng.random() < 0.4) ^ 12345
        for _ in range(500)
    }
    rows = [(fp,) for fp in fingerprints] + [(min(fingerprints),)] * 300
    df = request.getfixturevalue(session).createDataFrame(rows, "fingerprint long")
    posting_lists = [
        sorted(row.members)
        for row in simhash.build_posting_lists(df, 3, longest_list).collect()
    ]
    assert max(map(len, posting_lists)) <= max(longest_list, 2**3) < len(fingerprints)
    candidate_pairs = {
        pair for members in posting_lists for pair in combinations(members, 2)
    }
    pairs = combinations(sorted(fingerprints), 2)
    assert {
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= 3
    } <= candidate_pairs


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_labels_documents_with_min_id_in_cluster(request, session):
    rows = corpus()
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    clusters = reference_clusters([fp for _, fp in fingerprints])
    assert (
        max(map(len, clusters.values())) > 3
    ), "some different fingerprints should be linked"
    expected = [
        (
            i,
            fp,
            min(
                (
                    j
                    for j, other in fingerprints
                    if other in clusters[fp] and j is not None
                ),
                default=None,
            ),
        )
        for i, fp in fingerprints
    ]
    docs = with_conflicting_columns(documents(request.getfixturevalue(session), rows))
    actual = simhash.near_duplicate_groups(docs).collect()
    assert sorted_tuples(
        (i, fp & ALL_BITS, min_id) for i, fp, min_id in actual
    ) == sorted_tuples(expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = corpus()
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    clusters = reference_clusters(fingerprints)
    representatives = {}
    for row, fp in sorted(
        zip(rows, fingerprints), key=lambda r: (r[0][0] is None, r[0][0] or 0)
    ):
        representatives.setdefault(min(clusters[fp]), row)
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted_tuples(row[:4] for row in deduped_df.collect()) == sorted_tuples(
        representatives.values()
    )


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
