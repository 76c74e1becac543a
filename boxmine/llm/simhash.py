"""Near-duplicate detection with SimHash (Charikar, 2002) and count filtering on fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` byte positions. An inverted
index on positional bytes generates candidate pairs, and the exact distance is computed only for
pairs with enough matching bytes.

A posting list for a single positional byte would hold 1/256 of the corpus, so the index stores
pre-intersected lists for just enough sets of four positions to cover every qualifying pair.
Oversized lists, e.g. from large clusters of near duplicates, are split further on individual bits.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from boxmine.functions.forests import union_edges
from boxmine.functions.sql import exprs
from boxmine.llm.texts import map_texts, row_key, filter_by_keys
from boxmine.operators.checkpoints import stage, stage_and_count
from boxmine.operators.graphs import connected_components
from boxmine.operators.joins import Dimension, lookup_join
from boxmine.session import task_count

HASH_SEED = 42
N_BYTES = 8
POSITIONS_PER_LIST = 4
SHINGLE_BATCH_SIZE = 2**15
LINK_BATCH_SIZE = 2**20

# A posting list holds all fingerprints for which fingerprint & mask == bits.
_POSTING_LIST_KEY = ["mask", "bits"]


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 of more than half the word shingles. Only ASCII letters
    are lowercased. Text with fewer than ``shingle_words`` words forms a single shingle, and text
    with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(8 * N_BYTES, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, len(bit_counts)
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum id in each connected component. Null text is treated as empty,
    and all texts with no words are linked. ``component_id`` is null only if the component has no
    non-null id. Duplicate rows are preserved.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    min_ids = _min_per_group(fingerprints, "doc_id", max_distance)
    return lookup_join(fingerprints, min_ids, ["fingerprint"], "left").selectExpr(
        "doc_id", "fingerprint", "coalesce(least, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash.
    """
    nulls_last = "doc_id IS NULL AS unnamed"
    hashed = _compute_fingerprints(docs, shingle_words).selectExpr(
        "fingerprint", f"{row_key(nulls_last, 'doc_id', 'text_hash')} AS key"
    )
    grouped = lookup_join(
        hashed, _min_per_group(hashed, "key", max_distance), ["fingerprint"]
    )
    keys = stage(grouped.groupBy("key", *exprs("key = least AS stays")).count())
    key = row_key(nulls_last, "doc_id", "text")
    unique = filter_by_keys(
        docs, key, keys.where("NOT stays OR count > 1").select("key"), "anti"
    )
    tied_keys, n_tied_keys = stage_and_count(
        keys.where("stays AND count > 1").select("key")
    )
    if not n_tied_keys:
        return unique
    ties = filter_by_keys(docs, key, tied_keys, "semi").selectExpr(
        "struct(*) AS doc", f"{key} AS key"
    )
    deduplicated = ties.groupBy("key").agg(*exprs("min_by(doc, string(doc)) AS doc"))
    return unique.union(deduplicated.select("doc.*"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_list_size: int = 1024
) -> DataFrame:
    """Return edges ``a, b`` that span the connected components of near-duplicate fingerprints.

    Each task emits only a spanning forest of the links it finds, so the edge count is roughly
    linear in the size of a near-duplicate cluster.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                _spanning_forest(batch["members"], max_distance), names=["a", "b"]
            )

    return build_posting_lists(fingerprints, max_distance, max_list_size).mapInArrow(
        find_edges, "a long, b long"
    )


def build_posting_lists(
    fingerprints: DataFrame, max_distance: int, max_list_size: int
) -> DataFrame:
    """Build ``members`` arrays such that any two fingerprints within ``max_distance`` share one.

    List size is capped at ``max(max_list_size, 2 ** max_distance)``. The varying bits of an
    oversized list are assigned round-robin to ``max_distance + 1`` bands, and the list is split on
    each band. By the pigeonhole principle, a linked pair matches on at least one band. Each pass
    fixes a constant fraction of the varying bits, so the pass count is bounded regardless of skew.
    """
    if not 0 <= max_distance < N_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {N_BYTES - 1}, not {max_distance}"
        )
    masks = ", ".join(
        f"{_byte_mask(subset)}L" for subset in index_positions(N_BYTES - max_distance)
    )
    postings = _build_postings(fingerprints, f"array({masks})")
    finalized = []
    while not (
        oversized := _find_oversized_lists(postings, max_distance + 1, max_list_size)
    ).is_empty:
        finalized.append(oversized.attach(postings, "anti"))
        postings = stage(
            _build_postings(oversized.attach(postings), "finer_masks").distinct()
        )
    return (
        reduce(DataFrame.unionByName, finalized, postings)
        .repartition(task_count(fingerprints.sparkSession), *_POSTING_LIST_KEY)
        .groupBy(*_POSTING_LIST_KEY)
        .agg(*exprs("collect_set(fingerprint) AS members"))
        .where("size(members) > 1")
        .select("members")
    )


def index_positions(min_shared: int) -> list[tuple[int, ...]]:
    """Greedily select byte position sets so that any ``min_shared`` positions contain one."""
    candidates = list(combinations(range(N_BYTES), min(POSITIONS_PER_LIST, min_shared)))
    uncovered, selected = list(map(set, combinations(range(N_BYTES), min_shared))), []
    while uncovered:
        best = max(
            candidates, key=lambda subset: sum(s.issuperset(subset) for s in uncovered)
        )
        uncovered = [shared for shared in uncovered if not shared.issuperset(best)]
        selected.append(best)
    return selected


def _byte_mask(positions: tuple[int, ...]) -> int:
    return int.from_bytes([255 * (i in positions) for i in range(N_BYTES)], signed=True)


def _build_postings(fingerprints: DataFrame, masks: str) -> DataFrame:
    masked = fingerprints.selectExpr("fingerprint", f"explode({masks}) AS mask")
    return masked.selectExpr("*", "fingerprint & mask AS bits")


def _find_oversized_lists(
    postings: DataFrame, n_bands: int, max_list_size: int
) -> Dimension:
    """Find lists to split, with ``finer_masks`` that each cover the constant bits and one band."""
    list_stats = postings.groupBy(*_POSTING_LIST_KEY).agg(
        *exprs(
            "count(*) AS n_members",
            "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying",
        )
    )
    varying_positions = "filter(sequence(0, 63), place -> getbit(varying, place) = 1)"
    finer_masks = f"""transform(sequence(0, {n_bands - 1}), part -> aggregate(
        filter({varying_positions}, (place, i) -> i % {n_bands} = part),
        ~varying, (so_far, place) -> so_far | shiftleft(1L, place))) AS finer_masks"""
    oversized = list_stats.where(
        f"n_members > {max_list_size} AND bit_count(varying) >= {n_bands}"
    )
    return Dimension(
        oversized.selectExpr(*_POSTING_LIST_KEY, finer_masks), _POSTING_LIST_KEY
    )


def _spanning_forest(
    posting_lists: pa.ListArray, max_distance: int
) -> list[np.ndarray]:
    """Return the two edge endpoint arrays of a spanning forest over the links within each list."""
    members = posting_lists.flatten().to_numpy()
    sizes = posting_lists.value_lengths().to_numpy()
    nodes, node_indices = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    list_ends = np.repeat(sizes.cumsum(), sizes)
    indices = np.arange(len(members))
    links = []
    n_links = 0
    for offset in range(1, sizes.max() + 1):
        indices = indices[indices + offset < list_ends[indices]]
        diff_bits = (members[indices] ^ members[indices + offset]).view(np.uint64)
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= N_BYTES - max_distance)
        verified = indices[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        links.append(node_indices[np.stack([verified, verified + offset])])
        n_links += len(verified)
        if n_links > LINK_BATCH_SIZE or not len(indices):
            roots = union_edges(roots, *np.hstack(links))
            links = []
            n_links = 0
    is_non_root = roots != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[roots[is_non_root]]]


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return stage(
        map_texts(
            docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text"),
            lambda texts: [[fingerprint(text, shingle_words) for text in texts]],
            "fingerprint long",
        )
    )


def _min_per_group(df: DataFrame, column: str, max_distance: int) -> DataFrame:
    """Return ``fingerprint, least``: the minimum of ``column`` in each multi-row group."""
    fingerprint_stats = stage(
        df.groupBy("fingerprint").agg(
            *exprs(f"min({column}) AS least", "count(*) AS n_rows")
        )
    )
    labels = connected_components(link_fingerprints(fingerprint_stats, max_distance))
    members = stage(
        fingerprint_stats.join(
            labels.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .where("n_rows > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "least", "coalesce(component, fingerprint) AS component"
        )
    )
    component_mins = members.groupBy("component").agg(*exprs("min(least) AS least"))
    return lookup_join(members.drop("least"), component_mins, ["component"]).drop(
        "component"
    )
