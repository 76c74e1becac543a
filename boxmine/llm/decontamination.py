"""Detect benchmark contamination in documents using approximate string matching.

If an item is split into k + 1 pieces, any match with at most k edits contains one piece unchanged.
The corpus is therefore searched for exact pieces, and only the text around each hit is compared
with the item, using Myers' bit-parallel edit distance. Hierarchical verification (Navarro and
Baeza-Yates, 1999) checks a hit against progressively longer spans of pieces, rejecting false
positives after a few characters. Hits in a prompt shared by many items first go through a
vectorized prefilter that checks all of those items at once.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from urllib.parse import unquote

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxmine.llm.edit_distance import EditDistanceFilter, least_distance
from boxmine.llm.texts import (
    broadcast_with_code,
    resolve_file_system,
    slice_batches,
    row_key,
    filter_by_keys,
    text_bytes,
)
from boxmine.operators.checkpoints import observe_metrics, stage
from boxmine.operators.joins import lookup_join

REMEMBERED_COMPARISONS = 4096

# A piece is considered frequent if it occurs more than this many times across the items.
RARE_OCCURRENCES = 8
LEAST_SIEVED, SIEVED_AT_ONCE = 128, 2**17

# When the benchmark is read in blocks, each task buffers this many document bytes per block byte.
TEXT_PER_BLOCK = 16

_ITEM_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class MatchTolerance:
    """Tolerance for matching a benchmark item. Case and whitespace are always normalized.

    Attributes:
        error_rate: Insertions, deletions and substitutions allowed per character of the item.
    """

    error_rate: float = 0.08

    def __post_init__(self):
        if not 0 <= self.error_rate < 1:
            raise ValueError("error_rate must be from 0 to below 1")


def normalize_text(text: bytes) -> str:
    """Decode UTF-8 text, lowercase it, and trim and collapse whitespace."""
    return " ".join(text.decode(errors="replace").lower().split())


class ItemIndex:
    """An Aho-Corasick index over the pieces of a set of benchmark items."""

    def __init__(self, items: dict[int, bytes], tolerance: MatchTolerance):
        self._numbers = defaultdict(list)
        self._cuts = []
        postings = defaultdict(list)
        for item_no, item in zip(items, map(normalize_text, items.values())):
            self._numbers[item].append(item_no)
        self._items = list(filter(None, self._numbers))
        for item_idx, item in enumerate(self._items):
            n_pieces = int(len(item) * tolerance.error_rate) + 1
            offsets = [len(item) * piece // n_pieces for piece in range(n_pieces + 1)]
            self._cuts.append(offsets)
            for piece in range(n_pieces):
                postings[item[offsets[piece] : offsets[piece + 1]]].append(
                    (item_idx, piece, offsets[piece + 1])
                )
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_no, piece in enumerate(postings):
            self._pieces.add_word(piece, piece_no)
        self._pieces.make_automaton()
        self._owners = list(postings.values())
        counts = Counter(
            piece_no for item in self._items for _, piece_no in self._pieces.iter(item)
        )
        frequent = (piece_no for piece_no, n in counts.items() if n > RARE_OCCURRENCES)
        self._crowds = {
            piece_no: np.array(self._owners[piece_no]) for piece_no in frequent
        }

    def matches(self, texts: Iterable[str]) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, item number, item length and minimum edit distance for each item
        found in each normalized text.
        """
        distance_fn = lru_cache(REMEMBERED_COMPARISONS)(least_distance)
        for text_idx, text in enumerate(texts if self._items else ()):
            min_distances, visited = {}, set()
            for item_idx, piece, item_start in self._hits(text):
                if min_distances.get(item_idx) != 0:
                    distance = self._verify(
                        text, item_idx, piece, item_start, visited, distance_fn
                    )
                    if distance is not None:
                        min_distances[item_idx] = min(
                            distance, min_distances.get(item_idx, distance)
                        )
            for item_idx, distance in min_distances.items():
                for item_no in self._numbers[self._items[item_idx]]:
                    yield text_idx, item_no, len(self._items[item_idx]), distance

    @cached_property
    def _sieve(self) -> EditDistanceFilter:
        return EditDistanceFilter(
            self._items, [len(offsets) - 2 for offsets in self._cuts]
        )

    def _hits(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the item index, piece index and implied item start offset of each candidate hit."""
        frequent_hits = []
        for last_pos, piece_no in self._pieces.iter(text):
            if piece_no in self._crowds:
                frequent_hits.append((last_pos + 1, self._crowds[piece_no]))
            else:
                for item_idx, piece, end in self._owners[piece_no]:
                    yield item_idx, piece, last_pos + 1 - end
        for batch in _batch_by_size(
            frequent_hits, lambda hit: len(hit[1]), SIEVED_AT_ONCE
        ):
            hits = np.concatenate(
                [postings * (1, 1, -1) + (0, 0, end) for end, postings in batch]
            )
            yield from (
                self._sieved(text, hits) if len(hits) >= LEAST_SIEVED else hits
            ).tolist()

    def _sieved(self, text: str, hits: np.ndarray) -> np.ndarray:
        keys, inverse = np.unique(
            hits[:, 2] * len(self._items) + hits[:, 0], return_inverse=True
        )
        item_starts, item_indices = np.divmod(keys, len(self._items))
        return hits[self._sieve.hopeful(text, item_indices, item_starts)[inverse]]

    def _verify(
        self,
        text: str,
        item_idx: int,
        piece: int,
        item_start: int,
        visited: set,
        distance_fn: Callable,
    ) -> int | None:
        """Return the item's edit distance around a hit, or None if too large or already checked.

        If a span has fewer edits than pieces, so does one of its halves. Every true match therefore
        has an exact piece whose enclosing aligned spans of 2, 4, 8, ... pieces all pass this check.
        """
        item = self._items[item_idx]
        offsets = self._cuts[item_idx]
        n_pieces, width, distance = len(offsets) - 1, 1, 0
        if len(visited) > REMEMBERED_COMPARISONS:
            visited.clear()
        while width < n_pieces:
            width *= 2
            first = piece - piece % width
            if (item_idx, item_start, first, width) in visited:
                return None
            visited.add((item_idx, item_start, first, width))
            stop = min(first + width, n_pieces)
            max_edits = stop - first - 1
            window = text[
                max(item_start + offsets[first] - max_edits, 0) : item_start
                + offsets[stop]
                + max_edits
            ]
            distance = distance_fn(item[offsets[first] : offsets[stop]], window)
            if distance > max_edits:
                return None
        return distance


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = 2**22,
) -> DataFrame:
    """Return ``doc_id, text_hash, item_id, item_chars, distance`` for each document-item match.

    ``benchmark`` must have ``item_id`` and ``text``. Every non-blank item is searched for, however
    short. The corpus is scanned once and never shuffled. A benchmark of up to ``block_bytes`` is
    broadcast; a larger one stays in shared storage, where tasks read it one block at a time.

    Null texts, blank texts and empty tables produce no matches. Benchmark items are deduplicated,
    while duplicate documents produce duplicate rows.
    """
    distinct_items = benchmark.where("text != ''").select("item_id", "text").distinct()
    items, metrics = observe_metrics(
        distinct_items.withColumn("item_no", F.monotonically_increasing_id()),
        f"coalesce(sum(octet_length(text) + {_ITEM_OVERHEAD_BYTES}), 0) AS n_bytes",
    )
    items = stage(items)
    texts = docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text")
    if metrics.get["n_bytes"] <= block_bytes:
        broadcast_index = broadcast_with_code(
            docs.sparkSession, _build_item_index(items.toArrow(), tolerance)
        )
        leaks = _scan_texts(texts, lambda: [broadcast_index.value], 0)
        broadcast_index.destroy()
    else:
        files = list(map(unquote, items.inputFiles()))
        leaks = _scan_texts(
            texts,
            lambda: (
                _build_item_index(block, tolerance)
                for block in _read_blocks(files, block_bytes)
            ),
            TEXT_PER_BLOCK * block_bytes,
        )
    leaks_with_ids = lookup_join(leaks, items.select("item_no", "item_id"), ["item_no"])
    return leaks_with_ids.select(
        "doc_id", "text_hash", "item_id", "item_chars", "distance"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    removes: str = "true",
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns.

    ``removes`` is a SQL predicate on the output of ``find_leaks`` that selects which matches count,
    e.g. ``item_chars >= 20``. Use it for benchmarks with items such as "yes" that match by chance.
    """
    leaks = find_leaks(docs, benchmark, tolerance).where(removes)
    keys = leaks.selectExpr(row_key("doc_id", "text_hash")).distinct()
    return filter_by_keys(docs, row_key("doc_id", "text"), keys, "anti")


def _build_item_index(items: pa.Table, tolerance: MatchTolerance) -> ItemIndex:
    return ItemIndex(
        dict(zip(items["item_no"].to_pylist(), text_bytes(items))), tolerance
    )


def _read_blocks(files: list[str], block_bytes: int) -> Iterator[pa.Table]:
    def read_batches() -> Iterator[pa.RecordBatch]:
        for fs, path in map(resolve_file_system, files):
            with pq.ParquetFile(path, filesystem=fs) as file:
                yield from file.iter_batches(
                    1024, columns=["item_no", "text"], use_threads=False
                )

    slices = slice_batches(read_batches(), block_bytes)
    return map(
        pa.Table.from_batches,
        _batch_by_size(slices, lambda batch: batch.nbytes, block_bytes),
    )


def _scan_texts(
    texts: DataFrame, load_indexes: Callable[[], Iterable[ItemIndex]], buffer_bytes: int
) -> DataFrame:
    """Search the texts against every index, buffering ``buffer_bytes`` of text at a time."""
    column_types = {
        "item_no": pa.int64(),
        "item_chars": pa.int32(),
        "distance": pa.int32(),
    }

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer in _batch_by_size(
            slice_batches(batches), lambda batch: batch.nbytes, buffer_bytes
        ):
            normalized = [
                normalize_text(text) for batch in buffer for text in text_bytes(batch)
            ]
            doc_keys = pa.Table.from_batches(buffer).drop_columns("text")
            for index in load_indexes():
                if matches := list(index.matches(normalized)):
                    row_indices, *values = zip(*matches)
                    leaks = doc_keys.take(list(row_indices))
                    for (name, dtype), column in zip(column_types.items(), values):
                        leaks = leaks.append_column(name, pa.array(column, dtype))
                    yield from leaks.to_batches()

    schema = f"{texts.drop('text').schema.toDDL()}, item_no long, item_chars int, distance int"
    return stage(texts.mapInArrow(search_partition, schema))


def _batch_by_size(elements: Iterable, size: Callable, max_size: int) -> Iterator[list]:
    """Batch consecutive elements up to ``max_size``. An oversized element gets its own batch."""
    batch, batch_size = [], 0
    for element in elements:
        if batch and batch_size + size(element) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(element)
        batch_size += size(element)
    if batch:
        yield batch
