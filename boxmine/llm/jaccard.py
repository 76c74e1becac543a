"""Exact Jaccard similarity join on word shingles, using vertical partitioning (Rong et al., 2017).

Shingles are globally ordered by their 64-bit hash, and the hash range is split into fragments.
A pair's overlap is counted per fragment and then summed. Three steps reduce the number of
candidate pairs without introducing false negatives:

1. Documents with identical shingle sets are deduplicated, regardless of the number of copies.
2. The leading part of the hash range is shuffled first. Most sets have too many singleton shingles
   there (found in no other set) to reach the threshold, so their other shingles are never shuffled.
3. The remaining sets are joined on their rarest shingles, provided enough shingles follow to match
   a set of the other's size (prefix and positional filtering; Xiao et al., 2008).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boxmine.functions.scores import as_fraction
from boxmine.functions.sql import exprs, suffix_columns
from boxmine.llm.texts import map_texts, filter_by_keys
from boxmine.operators.checkpoints import stage, stage_and_count, staged
from boxmine.operators.graphs import connected_components
from boxmine.operators.joins import Dimension, TiledJoin, lookup_join

FRAGMENT_BITS = 3
SKETCH_BITS = 9
PAIRS_PER_LANE = 256

# Width of the leading hash range, as a multiple of the fraction of singletons a set may contain.
LEAD_FACTOR = Fraction(3, 2)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_WORDS = 2**SKETCH_BITS // 64

# Schema of a shingle set in the join. The sketch has one parity bit per hash bucket, set if the
# bucket holds an odd number of the set's shared shingles. The prefix holds the rarest shared ones.
_SETS = pa.schema(
    {
        "set_no": pa.int64(),
        "size": pa.int64(),
        "n_private": pa.int64(),
        "company": pa.float64(),
        "sketch": pa.list_(pa.int64()),
        "segments": pa.list_(pa.list_(pa.int64())),
        "prefix": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarPairs:
    """All similarity links between equivalence classes of documents with identical shingle sets.

    Each class is identified by its minimum ``doc_id``.

    Attributes:
        members: ``doc_id, n_shingles, class_id`` for each document, and ``n_links``, the number of
            other documents similar to it, including those in its own class.
        links: ``class_a, class_b, n_shared, jaccard``, one row per pair with the smaller id first.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets whose Jaccard similarity is at least ``threshold``.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` words is one shingle.
    A null or blank text has no shingles and forms its own class with no links. A null id is used as
    a class id only if the class has no other id. Duplicate rows are preserved, and empty input
    yields empty output.
    """
    index = ShingleIndex(docs, threshold, shingle_words)
    class_aggs = exprs("min(doc_id) AS class_id", "count(*) AS n_rows")
    classes = Dimension(index.members.groupBy("set_no").agg(*class_aggs), ["set_no"])
    links = index.links(
        index.candidates(index.postings.selectExpr("*", "set_no AS component"))
    )
    links = stage(classes.attach_both(links))
    endpoints = links.selectExpr(
        "stack(2, set_no_a, n_rows_b, set_no_b, n_rows_a) AS (set_no, n)"
    )
    link_counts = endpoints.groupBy("set_no").agg(*exprs("sum(n) AS n_others"))
    members = lookup_join(
        classes.attach(index.members), link_counts, ["set_no"], "left"
    )
    return SimilarPairs(
        members.selectExpr(
            "doc_id",
            "n_shingles",
            "class_id",
            "n_rows - 1 + coalesce(n_others, 0) AS n_links",
        ),
        links.withColumn(
            "ids", F.sort_array(F.array("class_id_a", "class_id_b"))
        ).selectExpr(
            "ids[0] AS class_a",
            "ids[1] AS class_b",
            "n_shared",
            "n_shared / n_union AS jaccard",
        ),
    )


def find_similar_groups(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Group documents into the connected components of the ``find_similar_pairs`` graph.

    Returns ``doc_id, n_shingles, component_id``, where the component id is its minimum ``doc_id``.

    Pairs already known to be connected are skipped. The sets in each posting list are first
    compared only with the list's centre, so a cluster of near-duplicates costs about one comparison
    per set. All candidate pairs that still span different components are then verified.

    A null or blank text forms its own component. A null id is used as a component id only if the
    component has no other id. Duplicate rows are preserved, and empty input yields empty output.
    """
    index = ShingleIndex(docs, threshold, shingle_words)
    star_links = stage(index.links(index.spokes()))
    labels = _find_components(star_links)
    cross_component_pairs = index.candidates(
        _with_component_labels(index.postings, labels)
    )
    cross_links, n_cross_links = stage_and_count(index.links(cross_component_pairs))
    if n_cross_links:
        labels = _find_components(star_links.union(cross_links))
    members = stage(_with_component_labels(index.members, labels))
    min_ids = members.groupBy("component").agg(
        *exprs("min(doc_id) AS least", "count(*) AS n_rows")
    )
    return lookup_join(
        members, min_ids.where("n_rows > 1"), ["component"], "left"
    ).selectExpr("doc_id", "n_shingles", "coalesce(least, doc_id) AS component_id")


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted hashes of the distinct shingles in a UTF-8 text."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - shingle_words + 1, 1)
    shingles = hashes[:n_shingles].copy()
    for offset in range(1, min(shingle_words, len(words))):
        shingles *= _GOLDEN_RATIO
        shingles ^= shingles >> 29
        shingles += hashes[offset : offset + n_shingles]
    ordered = np.sort(shingles.view(np.int64))
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


def join_distinct_texts(texts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join each row of ``lookup`` to every distinct ``text`` with the same ``text_hash``.

    Texts are deduplicated within each task before the shuffle, so heavily duplicated texts cause no
    skew. If ``lookup`` is small enough to broadcast, only matching texts are shuffled. Otherwise, a
    Bloom filter removes most non-matching texts, until it becomes saturated.
    """
    texts = texts.select("text_hash", "text")
    lookup = Dimension(lookup, ["text_hash"])
    if lookup.is_small:
        return lookup.attach(texts).select(*lookup.table.columns, "text").distinct()
    deduplicated = (
        lookup.prefilter(texts)
        .groupBy("text_hash")
        .agg(*exprs("collect_set(text) AS texts"))
    )
    joined = deduplicated.join(lookup.table.hint("merge"), "text_hash")
    return joined.selectExpr(*lookup.table.columns, "explode(texts) AS text")


class ShingleIndex:
    """An index of the distinct shingle sets that may have a match, partitioned into fragments.

    Attributes:
        members: ``doc_id, n_shingles, set_no`` for each document.
        postings: ``shingle, set_no, size, reach, company`` for each set's rarest shingles.
            ``reach`` is the maximum size of a matching set if this is their rarest common shingle.
            ``company`` is the mean frequency, in sets, of this set's shared shingles.
    """

    def __init__(self, docs: DataFrame, threshold: float, shingle_words: int):
        self._threshold = as_fraction(threshold)
        self._shingle_words = shingle_words
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words positive"
            )
        texts = docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text")
        self.members, candidate_sets = self._screen(texts)
        self._sets = self._cut_into_fragments(texts, candidate_sets)
        self.postings = stage(_deduplicate_posting_lists(self._prefix_postings()))

    def spokes(self) -> DataFrame:
        """Return ``set_no_a, set_no_b`` pairing size-compatible sets with their list's centre.

        The centre of a posting list is the set with the largest slack, ``reach - size``.
        """
        centres = self.postings.groupBy("shingle").agg(
            *exprs("max(struct(reach - size, company, set_no, size, reach)) AS centre")
        )
        return (
            lookup_join(self.postings, centres, ["shingle"])
            .where(
                "set_no != centre.set_no AND size <= centre.reach AND centre.size <= reach"
            )
            .selectExpr("set_no AS set_no_a", "centre.set_no AS set_no_b")
        )

    def candidates(self, postings: DataFrame) -> DataFrame:
        """Return ``set_no_a, set_no_b`` candidates that share a posting list but not a component.

        Pairs within a list's largest ``component`` are never generated. The smaller set of a pair
        must have ``reach >= size``, and the Hamming distance between the sketches is a lower bound
        on the size of the sets' symmetric difference.
        """
        component_counts = postings.groupBy("shingle", "component").count()
        list_stats = component_counts.groupBy("shingle").agg(
            *exprs(
                "max(struct(count, component)).component AS largest",
                "count(*) AS n_components",
            )
        )
        members = stage(
            lookup_join(postings, list_stats.where("n_components > 1"), ["shingle"])
            .join(self._sets.select("set_no", "n_private", "sketch"), "set_no")
            .withColumn("lane", F.expr("int(component = largest)"))
        )
        columns = ("set_no", "size", "reach", "component", "n_private", "sketch")
        smaller_sets = members.where("reach >= size").selectExpr(
            "shingle", "lane", *suffix_columns(columns, "_a")
        )
        larger_sets = members.selectExpr(
            "shingle",
            "explode(sequence(0, 1 - lane)) AS lane",
            *suffix_columns(columns, "_b"),
        )
        hamming_terms = (
            f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(_SKETCH_WORDS)
        )
        max_overlap = f"(size_a + size_b - n_private_a - n_private_b - {' - '.join(hamming_terms)}) div 2"
        return (
            TiledJoin(smaller_sets, larger_sets, ["shingle", "lane"])
            .rows()
            .where(
                "component_a != component_b AND size_a <= reach_b AND size_b <= reach_a"
            )
            .where("size_a < size_b OR (size_a = size_b AND set_no_a < set_no_b)")
            .where(self._suffices(max_overlap, "size_a + size_b"))
            .select("set_no_a", "set_no_b")
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with total ``n_shared`` and ``n_union``.

        Overlap is counted per fragment and summed. The join is salted to handle skew: the pairs of
        a hot ``set_no_b`` are spread across ``lane`` values, and that set is replicated to each.
        """
        pairs = stage(pairs.distinct())
        salt_count_expr = f"ceil(count(*) / {PAIRS_PER_LANE}) AS n_lanes"
        salt_counts = stage(pairs.groupBy("set_no_b").agg(*exprs(salt_count_expr)))
        salted_pairs = lookup_join(pairs, salt_counts, ["set_no_b"]).selectExpr(
            *pairs.columns, "pmod(xxhash64(set_no_a), n_lanes) AS lane"
        )

        def explode_segments(suffix: str) -> DataFrame:
            return self._sets.selectExpr(
                *suffix_columns(("set_no", "size"), suffix),
                f"posexplode(segments) AS (fragment, held{suffix})",
            )

        all_salts = F.expr("explode(sequence(0, n_lanes - 1))")
        replicated = (
            explode_segments("_b")
            .join(salt_counts, "set_no_b")
            .withColumn("lane", all_salts)
        )
        return (
            stage(salted_pairs)
            .join(explode_segments("_a"), "set_no_a")
            .hint("merge")
            .join(replicated, ["set_no_b", "lane", "fragment"])
            .groupBy("set_no_a", "set_no_b", *exprs("size_a + size_b AS sizes"))
            .agg(*exprs("sum(size(array_intersect(held_a, held_b))) AS n_shared"))
            .where(self._suffices("n_shared", "sizes"))
            .selectExpr(
                "set_no_a", "set_no_b", "n_shared", "sizes - n_shared AS n_union"
            )
        )

    def _suffices(self, overlap_expr: str, total_size_expr: str) -> str:
        p, q = self._threshold.as_integer_ratio()
        return f"{p + q} * ({overlap_expr}) >= {p} * ({total_size_expr})"

    def _screen(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the members, and ``set_no, text_hash, digest`` for sets that may have a match."""
        p, q = self._threshold.as_integer_ratio()
        lead_fraction = min(LEAD_FACTOR * (1 - self._threshold), 1)
        shingle_fn = partial(
            _compute_digests_and_prefixes,
            self._shingle_words,
            int(lead_fraction * (2**64 - 1)) - 2**63,
        )
        shingled = map_texts(
            texts, shingle_fn, "digest binary, size long, lead array<long>"
        )
        with staged(
            shingled.withColumn("row_no", F.monotonically_increasing_id())
        ) as rows:
            digest_counts = (
                rows.where("size > 0")
                .groupBy("digest")
                .agg(*exprs("min(row_no) AS first_row", "count(*) AS n_rows"))
            )
            joined = lookup_join(
                rows.drop("lead"), digest_counts.where("n_rows > 1"), ["digest"], "left"
            )
            set_no_expr = "coalesce(first_row, row_no) AS set_no"
            members = stage(
                joined.selectExpr("doc_id", "size AS n_shingles", set_no_expr, "row_no")
            )
            duplicates = members.where("row_no != set_no").select("row_no")
            sets = filter_by_keys(rows.where("size > 0"), "row_no", duplicates, "anti")
            singleton_counts = (
                sets.selectExpr("row_no", "explode(lead) AS shingle")
                .groupBy("shingle")
                .agg(*exprs("min(row_no) AS row_no", "count(*) AS n_sets"))
                .where("n_sets = 1")
                .groupBy("row_no")
                .count()
            )
            candidate_sets = (
                sets.join(singleton_counts, "row_no", "left")
                .where(f"{q} * (size - coalesce(count, 0)) >= {p} * size")
                .selectExpr("row_no AS set_no", "text_hash", "digest")
            )
            return members.drop("row_no"), stage(candidate_sets)

    def _cut_into_fragments(
        self, texts: DataFrame, candidate_sets: DataFrame
    ) -> DataFrame:
        """Return the candidate sets that have enough shared shingles, in the ``_SETS`` schema.

        Shingle counts are pre-aggregated per block of sets, and each block receives the global
        counts of its own shingles. Even the most frequent shingle thus has one row per block rather
        than one per set.
        """
        candidate_texts = join_distinct_texts(texts, candidate_sets)
        shingle_fn = partial(_compute_shingle_sets, self._shingle_words)
        prune_fn = partial(_drop_singleton_shingles, self._threshold)
        full_sets = map_texts(
            candidate_texts,
            shingle_fn,
            "found binary, block long, shingles array<long>",
        )
        with staged(
            full_sets.where("found = digest").select("set_no", "block", "shingles")
        ) as sets:
            block_counts = sets.mapInArrow(
                _count_per_block, "asking long, shingle long, n long"
            )
            shared = block_counts.selectExpr(
                "asking", "shingle", "sum(n) OVER (PARTITION BY shingle) AS n_sets"
            ).where("n_sets > 1")
            blocks = sets.groupBy("block").cogroup(shared.groupBy("asking"))
            schema = from_arrow_schema(_SETS)
            return stage(
                blocks.applyInArrow(
                    lambda block, counts: prune_fn(block, counts), schema
                )
            )

    def _prefix_postings(self) -> DataFrame:
        p, q = self._threshold.as_integer_ratio()
        return self._sets.selectExpr(
            "*", "posexplode(prefix) AS (place, shingle)"
        ).selectExpr(
            "shingle",
            "set_no",
            "size",
            f"({p + q} * (size - n_private - place)) div {p} - size AS reach",
            "company",
        )


def _compute_digests_and_prefixes(
    shingle_words: int, last: int, texts: list[bytes]
) -> tuple[list, ...]:
    sets = [shingle_set(text, shingle_words) for text in texts]
    prefixes = [shingles[: shingles.searchsorted(last, "right")] for shingles in sets]
    return list(map(xxhash.xxh3_128_digest, sets)), list(map(len, sets)), prefixes


def _compute_shingle_sets(shingle_words: int, texts: list[bytes]) -> tuple[list, ...]:
    """Return each text's digest, block id and shingle set. All the texts share one block id."""
    digests, _, sets = _compute_digests_and_prefixes(shingle_words, 2**63 - 1, texts)
    return digests, [int.from_bytes(digests[0][:7])] * len(texts), sets


def _count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id in batch["block"].unique():
            sets = batch["shingles"].filter(pc.equal(batch["block"], block_id))
            shingles, counts = np.unique(sets.flatten().to_numpy(), return_counts=True)
            block_ids = pa.repeat(block_id, len(counts))
            yield pa.record_batch(
                {"asking": block_ids, "shingle": shingles, "n": counts}
            )


def _drop_singleton_shingles(
    threshold: Fraction, sets: pa.Table, shared: pa.Table
) -> pa.Table:
    """Drop singleton shingles and build a ``_SETS`` row for each set that can still match."""
    shared = shared.sort_by("shingle")
    vocabulary = shared["shingle"].to_numpy()
    frequencies = shared["n_sets"].to_numpy()
    rows = []
    for set_no, shingles in zip(
        sets["set_no"].to_pylist(), sets["shingles"].to_numpy()
    ):
        indices = vocabulary.searchsorted(shingles)
        indices = indices[indices < vocabulary.searchsorted(shingles, "right")]
        slack = len(indices) - math.ceil(threshold * len(shingles))
        if slack < 0:
            continue
        shared_shingles = vocabulary[indices]
        buckets = (shared_shingles >> 64 - SKETCH_BITS) + 2 ** (SKETCH_BITS - 1)
        bucket_counts = np.bincount(buckets, minlength=2**SKETCH_BITS)
        fragment_ends = bucket_counts.reshape(2**FRAGMENT_BITS, -1).sum(axis=1).cumsum()
        rows.append(
            {
                "set_no": set_no,
                "size": len(shingles),
                "n_private": len(shingles) - len(shared_shingles),
                "company": frequencies[indices].mean(),
                "sketch": np.packbits(bucket_counts & 1).view(np.int64),
                "segments": np.split(shared_shingles, fragment_ends[:-1]),
                "prefix": shared_shingles[
                    np.argsort(frequencies[indices], kind="stable")[: slack + 1]
                ],
            }
        )
    return pa.Table.from_pylist(rows, _SETS)


def _deduplicate_posting_lists(postings: DataFrame) -> DataFrame:
    """Deduplicate posting lists with the same members, and drop postings that fail size bounds."""
    list_stats = postings.groupBy("shingle").agg(
        *exprs(
            "struct(min(set_no), bit_xor(xxhash64(set_no))) AS membership",
            "count(*) AS n_sets",
            "sum(reach) AS room",
            "min(size) AS least_size",
            "max(reach) AS most_reach",
        )
    )
    distinct_lists = (
        list_stats.where("n_sets > 1 AND least_size <= most_reach")
        .groupBy("membership")
        .agg(*exprs("max(struct(room, shingle, least_size, most_reach)) AS list"))
    )
    joined = lookup_join(postings, distinct_lists.select("list.*"), ["shingle"])
    return joined.where("reach >= least_size AND size <= most_reach").select(
        postings.columns
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.select("set_no_a", "set_no_b")).toDF(
        "set_no", "label"
    )


def _with_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = lookup_join(rows, labels, ["set_no"], "left")
    return labelled.selectExpr(
        "* EXCEPT (label)", "coalesce(label, set_no) AS component"
    )
