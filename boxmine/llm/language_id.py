"""Language identification with a string kernel.

Text similarity is the normalised overlap of byte n-grams of all lengths up to a given order: the
normalised blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014). One kernel ridge
regression is fitted per language, using a Nystroem approximation with a small set of landmarks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxmine.functions.sql import exprs
from boxmine.llm.texts import (
    broadcast_with_code,
    byte_ngrams,
    validate_ngram_order,
    map_texts,
    text_bytes,
)
from boxmine.operators.checkpoints import stage, stage_and_count
from boxmine.operators.ranking import top_per_group
from boxmine.session import task_count

UNDETERMINED = "und"
MAX_LANGUAGES = 2048

# Size limits for a presence matrix, which has one row per text and one column per n-gram.
BLOCK_TEXTS, BLOCK_GRAMS = 64, 2**18
GRAMS_PER_PRODUCT = 2**14

_HAS_LETTER = r"coalesce(text RLIKE r'\p{L}', false)"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier whose size is bounded by its landmarks.

    Attributes:
        grams: The sorted n-grams of the landmarks.
        weights: For each n-gram and language, the summed coefficients of the landmarks containing
            the n-gram. Multiplying by this matrix applies the kernel and regression in one step.
    """

    languages: tuple[str, ...]
    order: int
    grams: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the regression score for each text and language."""
        score_blocks = [
            presence @ _lookup_ngram_rows(grams, self.grams, self.weights)
            for presence, grams in _presence_blocks(texts, self.order)
        ]
        return np.concatenate(score_blocks)


class Landmarks:
    """The kernel's reference texts, stored as a bitmap with one bit per landmark and n-gram."""

    def __init__(self, texts: list[bytes], order: int):
        grams_per_text = [extract_ngrams(text, order) for text in texts]
        self.order = order
        self.grams = _distinct(np.concatenate(grams_per_text))
        self._members = [np.searchsorted(self.grams, grams) for grams in grams_per_text]
        self._scale = 1 / np.sqrt([len(grams) for grams in grams_per_text])
        self._bits = np.zeros((len(self.grams), (len(texts) + 7) // 8), np.uint8)
        for landmark_idx, gram_indices in enumerate(self._members):
            self._bits[gram_indices, landmark_idx // 8] |= 128 >> landmark_idx % 8

    def kernel(self, texts: list[bytes]) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        kernel_blocks = []
        for presence, grams in _presence_blocks(texts, self.order):
            overlap = np.zeros((len(presence), len(self._scale)))
            for start in range(0, len(grams), GRAMS_PER_PRODUCT):
                chunk = slice(start, start + GRAMS_PER_PRODUCT)
                bits = _lookup_ngram_rows(grams[chunk], self.grams, self._bits)
                membership = np.unpackbits(bits, axis=1, count=len(self._scale)).astype(
                    np.float32
                )
                overlap += np.sign(presence[:, chunk], dtype=np.float32) @ membership
            kernel_blocks.append(
                overlap * presence.max(axis=1, keepdims=True) * self._scale
            )
        return np.concatenate(kernel_blocks)

    def weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to per-n-gram weights."""
        weights = np.zeros((len(self.grams), coefficients.shape[1]), np.float32)
        for gram_indices, row, scale in zip(self._members, coefficients, self._scale):
            weights[gram_indices] += row * scale
        return weights


def extract_ngrams(text: bytes, order: int) -> np.ndarray:
    """Return the distinct n-grams of 1 to ``order`` bytes in the lower-cased, space-padded text."""
    padded = b" " + text.decode(errors="replace").lower().encode() + b" " * (order - 1)
    longest = _distinct(
        np.concatenate([_distinct(grams) for grams in byte_ngrams(padded, order)])
    )
    by_width = [longest]
    for _ in range(order - 1):
        by_width.append(_deduplicate_sorted(by_width[-1] >> 8))
    return np.concatenate(by_width)


def train_language_model(
    labelled: DataFrame,
    order: int = 4,
    n_landmarks: int = 256,
    texts_per_language: int = 1000,
    ridge: float = 0.1,
) -> LanguageModel:
    """Train the classifier on the ``text`` and ``lang`` columns.

    Training uses at most ``texts_per_language`` distinct full texts per language, sampled by hash.
    Rows with a null language or no letters are ignored; if none remain, the model is empty.
    Landmarks are full texts from the sample, selected round-robin across languages.
    """
    validate_ngram_order(order)
    sample, languages = _sample_per_language(labelled, texts_per_language)
    if not languages:
        return LanguageModel((), order, np.empty(0, np.int64), np.empty((0, 0)))
    ranked = top_per_group(sample, ["lang"], ["lot"], n_landmarks, "turn")
    landmark_texts = text_bytes(
        ranked.orderBy("turn", "lang").limit(n_landmarks).toArrow()
    )
    landmarks = Landmarks(landmark_texts, order)
    gram_matrix, targets = np.hsplit(
        _normal_equations(sample, landmarks, languages, len(landmark_texts)),
        [len(landmark_texts)],
    )
    regularised = gram_matrix + ridge * landmarks.kernel(landmark_texts)
    coefficients = np.linalg.lstsq(regularised, targets, rcond=1e-12)[0]
    return LanguageModel(
        languages, order, landmarks.grams, landmarks.weights(coefficients)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row and return ``doc_id, lang_pred, score``.

    Each prediction uses only the row's full text, so no shuffle is needed. ``score`` is the highest
    regression score, clipped to [0, 1]; ties go to the language that sorts first. The result is
    ``und`` with score 0 if the text is null or has no letters, or if the model is empty.
    """
    if not model.languages:
        return docs.selectExpr(
            "doc_id", f"'{UNDETERMINED}' AS lang_pred", "0D AS score"
        )
    model_bc = broadcast_with_code(docs.sparkSession, model)

    def predict(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        scores = model_bc.value.scores(texts).round(9)
        return np.take(model_bc.value.languages, scores.argmax(axis=1)), scores.max(
            axis=1
        ).clip(0, 1)

    texts = docs.selectExpr("doc_id", f"{_HAS_LETTER} AS has_letter", "text")
    return map_texts(texts, predict, "best string, score double").selectExpr(
        "doc_id",
        f"if(has_letter, best, '{UNDETERMINED}') AS lang_pred",
        "if(has_letter, score, 0D) AS score",
    )


def _sample_per_language(
    labelled: DataFrame, size: int
) -> tuple[DataFrame, tuple[str, ...]]:
    """Sample up to ``size`` distinct texts per language, taking those with the smallest hashes.

    Returns the sample as ``lang, lot, text``, where ``lot`` is the hash, and the sorted languages.
    To avoid sorting the hashes, the cutoff comes from a log-scale histogram of a few thousand buckets.
    """
    eligible = labelled.where(f"lang IS NOT NULL AND {_HAS_LETTER}").selectExpr(
        "lang", "shiftrightunsigned(xxhash64(text), 1) AS lot", "text"
    )
    bucket = "int(64 * log2(lot + 1D))"
    grouped = (
        eligible.select("lang", "lot")
        .distinct()
        .groupBy("lang", *exprs(f"{bucket} AS step"))
    )
    cutoffs, n_languages = stage_and_count(
        grouped.count()
        .selectExpr("*", "sum(count) OVER (PARTITION BY lang ORDER BY step) AS n_drawn")
        .where(f"n_drawn <= {size}")
        .groupBy("lang")
        .agg(*exprs("max(step) AS last"))
    )
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} values; at most {MAX_LANGUAGES} can be learned"
        )
    sample = (
        eligible.join(F.broadcast(cutoffs), "lang")
        .where(f"{bucket} <= last")
        .drop("last")
    )
    languages = tuple(sorted(cutoffs.toArrow()["lang"].to_pylist()))
    return stage(sample.distinct()), languages


def _normal_equations(
    sample: DataFrame,
    landmarks: Landmarks,
    languages: tuple[str, ...],
    n_landmarks: int,
) -> np.ndarray:
    """Compute ``[K'K | K'Y]`` from the sample's kernel matrix ``K`` and one-hot labels ``Y``."""
    spark = sample.sparkSession
    landmarks_bc = broadcast_with_code(spark, landmarks)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kernel = landmarks_bc.value.kernel(text_bytes(batch))
            one_hot = np.equal.outer(batch["lang"].to_pylist(), languages)
            cells = (kernel.T @ np.hstack([kernel, one_hot])).ravel()
            yield pa.record_batch(
                [np.arange(len(cells)), cells], names=["cell", "value"]
            )

    partitioned = sample.repartition(task_count(spark), "lot")
    sums = (
        partitioned.mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    return sums.toArrow().sort_by("cell")[1].to_numpy().reshape(n_landmarks, -1)


def _presence_blocks(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a presence matrix with L2-normalised rows, and its column n-grams, for each block."""
    block, n_grams = [], 0
    for text in texts:
        grams = extract_ngrams(text, order)
        if block and (len(block) == BLOCK_TEXTS or n_grams + len(grams) > BLOCK_GRAMS):
            yield _presence_matrix(block)
            block, n_grams = [], 0
        block.append(grams)
        n_grams += len(grams)
    yield _presence_matrix(block)


def _presence_matrix(grams_per_text: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(np.concatenate(grams_per_text)).dictionary_encode()
    columns = np.split(
        encoded.indices.to_numpy(), np.cumsum([len(grams) for grams in grams_per_text])
    )
    presence = np.zeros((len(grams_per_text), len(encoded.dictionary)))
    for row, gram_indices in zip(presence, columns):
        row[gram_indices] = len(gram_indices) ** -0.5
    return presence, encoded.dictionary.to_numpy()


def _lookup_ngram_rows(
    grams: np.ndarray, vocabulary: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Look up each n-gram's row in ``table``, returning zeros for out-of-vocabulary n-grams."""
    indices = np.searchsorted(vocabulary, grams).clip(max=len(vocabulary) - 1)
    return table[indices] * (vocabulary[indices] == grams)[:, None]


def _distinct(values: np.ndarray) -> np.ndarray:
    return _deduplicate_sorted(np.sort(values))


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[
        np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))
    ]
