"""Quality classification by perplexity under a language model trained on trusted text.

The model is byte-level interpolated modified Kneser-Ney (Chen and Goodman, 1998), so it needs no
tokenizer and has no out-of-vocabulary words. It is stored as a DataFrame with one row per context
and is never collected or pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxmine.functions.sql import exprs
from boxmine.llm.texts import (
    byte_ngrams,
    validate_ngram_order,
    slice_batches,
    map_texts,
    row_key,
    filter_by_keys,
    text_bytes,
)
from boxmine.operators.checkpoints import stage
from boxmine.operators.joins import lookup_join

# Neither byte occurs in UTF-8.
TEXT_START, TEXT_END = b"\xfe", b"\xff"

# Costs (negative log probabilities) are fixed-point integers, so their sums are order-independent.
COST_PER_BIT = 2**24


@dataclass(frozen=True)
class NgramModel:
    """A trained byte-level n-gram model.

    Attributes:
        contexts: ``context, backoff, shares``. The probability of a byte is its entry in the
            ``shares`` map plus ``backoff`` times its probability given the next shorter context.
    """

    order: int
    contexts: DataFrame


def train_model(trusted_docs: DataFrame, order: int = 5) -> NgramModel:
    """Train the model on all n-grams in ``trusted_docs.text``.

    Null and empty texts are ignored, and duplicate rows are counted each time. With no training
    text, the model is uniform over all bytes.
    """
    validate_ngram_order(order)
    counts = stage(_adjusted_counts(count_ngrams(trusted_docs, order), order))
    discounted = counts.join(
        F.broadcast(_estimate_discounts(counts)), "width"
    ).selectExpr(
        "gram >> 8 AS context",
        "int(gram & 255) AS byte",
        "n",
        "discounts[least(n, 3) - 1] AS discount",
    )
    # collect_list is bounded: at most 256 distinct bytes can follow a context.
    context_counts = discounted.groupBy("context").agg(
        *exprs(
            "sum(n) AS total",
            "sort_array(collect_list(struct(byte, n, discount))) AS seen",
        )
    )
    contexts = context_counts.selectExpr(
        "context",
        "aggregate(seen, 0D, (freed, s) -> freed + s.discount) / total AS backoff",
        "map_from_arrays(seen.byte, transform(seen, s -> (s.n - s.discount) / total)) AS shares",
    )
    return NgramModel(order, stage(contexts))


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Count the occurrences of each n-gram across all texts and return ``gram, n``."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            concatenated = b"".join(
                _pad_text(text, order) for text in text_bytes(batch)
            )
            # Skip n-grams that end in a start marker, since they span two texts.
            chunk_counts = [
                pa.array(grams[grams & 255 != TEXT_START[0]]).value_counts()
                for grams in byte_ngrams(concatenated, order)
            ]
            if chunk_counts:
                table = pa.Table.from_struct_array(pa.chunked_array(chunk_counts))
                sums = table.group_by("values", use_threads=False).aggregate(
                    [("counts", "sum")]
                )
                yield from sums.rename_columns(["gram", "n"]).to_batches()

    partial_counts = docs.select("text").mapInArrow(
        count_per_batch, "gram long, n long"
    )
    return partial_counts.groupBy("gram").agg(*exprs("sum(n) AS n"))


def select_most_frequent(counts: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the highest ``n``.

    The cutoff comes from a log-scale histogram of about a thousand buckets, so near ties are kept
    or dropped together. A sort with a limit would send ``max_rows`` rows from every partition
    through a single task.
    """
    bucket = "int(16 * log2(n))"
    histogram = counts.groupBy(*exprs(f"{bucket} AS step")).count().toArrow()
    buckets, sizes = (
        column.to_numpy() for column in histogram.sort_by([("step", "descending")])
    )
    return counts.where(
        f"{bucket} > {buckets[sizes.cumsum() > max_rows].max(initial=-1)}"
    )


def document_perplexity(
    docs: DataFrame, model: NgramModel, max_hot_grams: int = 2**19
) -> DataFrame:
    """Return ``doc_id, text_hash, lang, n_bytes, perplexity`` for each row of ``docs``.

    Perplexity is per byte over the full text, and null for null or empty text. The end marker is
    not scored because it would disproportionately penalise short texts. Each distinct n-gram in the
    corpus is scored once by joining with the distributed model, and documents are then joined with
    the costs of their distinct n-grams. To avoid join skew, the costs of up to ``max_hot_grams`` of
    the most frequent n-grams are broadcast instead; this setting does not affect the results.
    """
    order = model.order
    gram_costs = stage(_with_ngram_costs(stage(count_ngrams(docs, order)), model))
    hot_costs = (
        select_most_frequent(gram_costs, max_hot_grams).select("gram", "cost").toArrow()
    )
    hot_costs_bc = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(hot_costs["gram"].to_numpy()), hot_costs["cost"].to_numpy())
    )

    def score_hot_grams(texts: list[bytes]) -> list[tuple]:
        index, costs = hot_costs_bc.value
        results = []
        for text in texts:
            hot_cost, cold_grams = 0, [np.empty(0, np.int64)]
            for grams in byte_ngrams(
                _pad_text(text, order).removesuffix(TEXT_END), order
            ):
                positions = index.get_indexer(grams)
                hot_cost += costs[positions[positions >= 0]].sum()
                cold_grams.append(grams[positions < 0])
            results.append(
                (len(text), hot_cost, *np.unique_counts(np.concatenate(cold_grams)))
            )
        return list(zip(*results))

    partial_scores = stage(
        map_texts(
            docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "lang", "text"),
            score_hot_grams,
            "n_bytes long, hot_cost long, cold_grams array<long>, cold_counts array<long>",
        ).withColumn("row_no", F.monotonically_increasing_id())
    )
    cold_costs = (
        partial_scores.selectExpr(
            "row_no", "inline(arrays_zip(cold_grams, cold_counts)) AS (gram, n)"
        )
        .join(gram_costs.drop("n"), "gram")
        .groupBy("row_no")
        .agg(*exprs("sum(n * cost) AS cold_cost"))
    )
    bits_per_byte = f"(hot_cost + coalesce(cold_cost, 0)) / {COST_PER_BIT}D / n_bytes"
    return partial_scores.join(cold_costs, "row_no", "left").selectExpr(
        "doc_id",
        "text_hash",
        "lang",
        "n_bytes",
        f"if(n_bytes > 0, pow(2, {bits_per_byte}), NULL) AS perplexity",
    )


def classify_quality(
    docs: DataFrame, model: NgramModel, quantile: float = 0.5, tolerance: float = 1.5
) -> DataFrame:
    """Return the output of ``document_perplexity`` with ``cutoff``, ``bucket`` and ``kept`` added.

    A document is kept if its perplexity is at most ``tolerance`` times the ``quantile`` for its
    language; a quantile alone would reject a fixed fraction of even a clean corpus. ``bucket`` is
    its perplexity tercile within the language: ``head``, ``middle`` or ``tail``. A text that just
    repeats a common word has normal perplexity; use ``quality_rules`` to detect such texts.

    Quantiles are computed to 0.001 bits over all distinct texts, so duplicates do not affect them.
    A null language forms its own group. Null and empty texts are rejected, and identical rows get
    identical results.
    """
    scored = stage(document_perplexity(docs, model))
    keyed = scored.selectExpr(
        "*", "struct(lang) AS language", "round(log2(perplexity), 3) AS bits"
    )
    lang_quantiles = (
        keyed.select("language", "text_hash", "bits")
        .distinct()
        .groupBy("language")
        .agg(*exprs(f"percentile(bits, array({quantile}D, 1 / 3, 2 / 3)) AS levels"))
    )
    classified = lookup_join(keyed, lang_quantiles, ["language"]).selectExpr(
        *scored.columns,
        f"{tolerance}D * pow(2, levels[0]) AS cutoff",
        """CASE WHEN bits <= levels[1] THEN 'head'
                WHEN bits <= levels[2] THEN 'middle'
                WHEN bits > levels[2] THEN 'tail' END AS bucket""",
    )
    return classified.selectExpr("*", "(perplexity <= cutoff) IS TRUE AS kept")


def drop_low_quality(
    docs: DataFrame, model: NgramModel, **thresholds: float
) -> DataFrame:
    """Drop the rows that ``classify_quality`` rejects, preserving all input columns."""
    rejected = classify_quality(docs, model, **thresholds).where("NOT kept")
    rejected_keys = rejected.selectExpr(row_key("doc_id", "text_hash", "lang"))
    return filter_by_keys(
        docs, row_key("doc_id", "text", "lang"), rejected_keys, "anti"
    )


def _pad_text(text: bytes, order: int) -> bytes:
    return text and TEXT_START * (order - 1) + text + TEXT_END


def _suffix(gram: str, width: str | int) -> str:
    sentinel_bit = f"shiftleft(1L, 8 * ({width}))"
    return f"(({gram} & ({sentinel_bit} - 1)) | {sentinel_bit})"


def _distinct_suffixes(grams: DataFrame, order: int) -> DataFrame:
    """Return ``width, gram`` for each distinct n-gram suffix, including the full n-grams."""
    widths = grams.selectExpr("gram", f"explode(sequence(1, {order})) AS width")
    return widths.selectExpr("width", f"{_suffix('gram', 'width')} AS gram").distinct()


def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return the Kneser-Ney adjusted counts as ``width, gram, n``.

    Below the highest order, ``n`` is the continuation count: the number of distinct preceding bytes.
    """
    counts = stage(counts)
    continuation_counts = (
        _distinct_suffixes(counts, order)
        .where("width > 1")
        .selectExpr("width - 1 AS width", f"{_suffix('gram', 'width - 1')} AS gram")
        .groupBy("width", "gram")
        .count()
    )
    return counts.selectExpr(f"{order} AS width", "gram", "n").union(
        continuation_counts
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 1, 2, and 3 or more, returning one row per width.

    Falls back to half the count when the data is too sparse or too uniform for a valid estimate.
    """
    count_of_counts = counts.groupBy("width").agg(
        *exprs(*(f"count_if(n = {n}) AS n{n}" for n in range(1, 5)))
    )

    def build_discount_expr(n: int) -> str:
        estimate = f"{n} - try_divide({n + 1}D * n1 * n{n + 1}, (n1 + 2D * n2) * n{n})"
        return f"if({estimate} > 0 AND {estimate} < {n}, {estimate}, {n / 2}D)"

    return count_of_counts.selectExpr(
        "width", f"array({', '.join(map(build_discount_expr, (1, 2, 3)))}) AS discounts"
    )


def _with_ngram_costs(counts: DataFrame, model: NgramModel) -> DataFrame:
    """Add the ``cost`` of each n-gram's last byte, given its context, to ``gram, n``.

    Probabilities are interpolated from the shortest suffix to the longest. At most 256 n-grams
    share a context or a next shorter suffix, so none of the join keys is skewed.
    """
    suffixes = _distinct_suffixes(counts, model.order).selectExpr(
        "*", "gram >> 8 AS context"
    )
    terms = stage(
        suffixes.join(model.contexts, "context", "left").selectExpr(
            "width",
            "gram",
            "coalesce(shares[int(gram & 255)], 0D) AS share",
            "coalesce(backoff, 1D) AS backoff",
        )
    )
    probabilities = terms.where("width = 1").selectExpr(
        "gram", "share + backoff / 256 AS p"
    )
    for width in range(2, model.order + 1):
        probabilities = (
            terms.where(f"width = {width}")
            .selectExpr("*", f"{_suffix('gram', width - 1)} AS ending")
            .join(probabilities.toDF("ending", "p"), "ending")
            .selectExpr("gram", "share + backoff * p AS p")
        )
    cost = f"bigint(rint(-log2(p) * {COST_PER_BIT})) AS cost"
    return counts.join(probabilities, "gram").selectExpr("gram", "n", cost)
