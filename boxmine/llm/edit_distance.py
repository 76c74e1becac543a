"""Myers' bit-parallel edit distance (1999): an exact version and a vectorized lower bound."""

from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np

CHUNK_CHARS = 64

# Characters in the same class compare as equal, which can only underestimate the distance.
CHAR_CLASSES = 32


def least_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text.

    Bit vectors use the standard notation: ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative
    vertical and horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    char_masks = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        x = char_masks[char] | vn
        d0 = (((x & vp) + vp) ^ vp) | x
        hp, hn = vn | ~(d0 | vp), vp & d0
        if hp & high_bit:
            distance += 1
        elif hn & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return min_distance


class EditDistanceFilter:
    """A vectorized prefilter that prunes thousands of candidate matches in a few array operations.

    Patterns are split into chunks that fit in a machine word. The sum of the chunk distances is a
    lower bound on the pattern's distance. The least frequent chunks are evaluated first.
    """

    def __init__(self, patterns: Sequence[str], max_edits: Sequence[int]):
        chunks = [
            (pattern_id, start, pattern[start : start + CHUNK_CHARS])
            for pattern_id, pattern in enumerate(patterns)
            for start in range(0, len(pattern), CHUNK_CHARS)
        ]
        chunk_counts = Counter(chars for *_, chars in chunks)
        chunks.sort(
            key=lambda chunk: (chunk[0], chunk_counts[chunk[2]], -len(chunk[2]))
        )
        pattern_ids, starts, chunk_texts = zip(*chunks)
        self._budgets = np.array(max_edits)
        self._starts = np.array(starts)
        self._first = np.searchsorted(pattern_ids, np.arange(len(patterns) + 1))
        self._lengths = np.array(list(map(len, chunk_texts)), np.uint64)
        classes = _encode_char_classes(
            "".join(chars.ljust(CHUNK_CHARS) for chars in chunk_texts)
        )
        masks = [
            np.packbits(classes == class_id, bitorder="little")
            for class_id in range(CHAR_CLASSES)
        ]
        self._places = np.column_stack([bits.view("<u8") for bits in masks]).ravel()

    def hopeful(
        self, text: str, pattern_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the patterns that may match near their offset within the edit limit."""
        max_edits = self._budgets[pattern_ids]
        lower_bounds = np.zeros(len(pattern_ids), np.uint64)
        classes = _encode_char_classes(text)
        active = np.arange(len(pattern_ids))
        chunk_ids = self._first[pattern_ids]
        while len(active):
            starts = offsets[active] + self._starts[chunk_ids] - max_edits[active]
            width = CHUNK_CHARS + 2 * max_edits[active].max()
            lower_bounds[active] += self._least_distances(
                chunk_ids, classes, starts, width
            )
            has_more = chunk_ids + 1 < self._first[pattern_ids[active] + 1]
            still_active = has_more & (lower_bounds[active] <= max_edits[active])
            active = active[still_active]
            chunk_ids = chunk_ids[still_active] + 1
        return lower_bounds <= max_edits

    def _least_distances(
        self, chunk_ids: np.ndarray, classes: np.ndarray, starts: np.ndarray, width: int
    ) -> np.ndarray:
        """Compute a vectorized ``least_distance`` between each chunk and its own text window."""
        min_distance = distance = self._lengths[chunk_ids]
        high_bit_pos = distance - 1
        mask_offsets = chunk_ids * CHAR_CLASSES
        vn = np.zeros_like(distance)
        vp = ~vn
        for step in range(width):
            x = (
                self._places[mask_offsets + classes.take(starts + step, mode="clip")]
                | vn
            )
            d0 = (((x & vp) + vp) ^ vp) | x
            hp, hn = vn | ~(d0 | vp), vp & d0
            distance = distance + (hp >> high_bit_pos & 1) - (hn >> high_bit_pos & 1)
            min_distance = np.minimum(min_distance, distance)
            vp, vn = hn << 1 | ~(d0 | hp << 1), hp << 1 & d0
        return min_distance


def _encode_char_classes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4") % CHAR_CLASSES
