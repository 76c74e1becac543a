"""Quality filters that compare a document with its language, using only DataFrame operations.

Each document has two histograms: one over character classes, and one over the most common words of
its language plus a bin for all other words. Each is compared with the language's reference
distribution using the Jensen-Shannon distance, which ranges from 0 to 1.

To avoid shuffling the full vocabulary, words are first counted by hash bucket, and only words in
the top buckets are counted exactly. A bucket's count is an upper bound for each of its words, which
shows whether a common word could have been missed. If so, that language is rescanned with enough
buckets.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from boxmine.functions.sql import exprs, let, once
from boxmine.llm.texts import BLANKS, WORD, WORDS
from boxmine.operators.checkpoints import stage
from boxmine.operators.joins import Dimension, lookup_join
from boxmine.operators.ranking import top_per_group

# Characters go to the first matching class. Two extra bins count other characters and whitespace.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "upper": r"\p{Lu}\p{Lt}",
    "symbol": r"#*$%&|<>",
    "punctuation": r"\p{P}",
    "digit": r"\p{N}",
}
SHARE_STEPS = 10_000

WORD_BUCKETS = 2**14
BUCKETS_PER_COMMON_WORD = 2

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BUCKET_EXPR = f"hash(word) & {WORD_BUCKETS - 1}"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    Attributes:
        min_words: Minimum number of words in a document.
        max_repeat_percent: Maximum percentage of words covered by repeated trigrams.
        common_words: Number of words per language that get their own histogram bin.
        min_reference_words: Minimum number of words needed to build a language's reference
            distribution. Languages with fewer words get null distances.
        max_char_distance, max_word_distance: Distance thresholds for very long documents. To allow
            for sampling noise in shorter documents, ``chance_margin`` times the expected sampling
            divergence is added to the squared threshold.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 24
    min_reference_words: int = 2000
    max_char_distance: float = 0.25
    max_word_distance: float = 0.2
    chance_margin: float = 1.5


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules on the full text of each ``doc_id, text, lang`` row.

    Returns ``doc_id``, the counts from ``with_text_counts``, ``base_failed`` (too short or too
    repetitive), ``kept``, ``char_distance`` and ``word_distance``. A document is kept unless it
    fails the base rules or exceeds a distance threshold.

    A language's reference distribution is built from its distinct texts that pass the base rules,
    so duplicates and failing texts do not affect it. Its common words are those with the highest
    document frequency, with ties broken lexicographically. A null language is treated as a separate
    language, and a null text as empty. Distances are null for texts without words and for languages
    without a reference. Duplicate rows are preserved, and empty input gives empty output.
    """
    texts = docs.selectExpr(
        "doc_id", "struct(lang) AS language", "coalesce(text, '') AS text"
    )
    profiles = stage(
        _with_common_words(texts, rules).selectExpr(
            "* EXCEPT (frequent, common)",
            f"{_word_bins(rules.common_words)} AS word_bins",
        )
    )
    scored = lookup_join(
        profiles, _build_reference_distributions(profiles, rules), ["language"], "left"
    ).selectExpr(
        "*",
        *(
            f"if(n_words > 0, {js_distance(f'{unit}_bins', f'{unit}_reference')}, NULL)"
            f" AS {unit}_distance"
            for unit in ("char", "word")
        ),
    )
    is_outlier = " OR ".join(
        f"pow({unit}_distance, 2) > {limit**2}D + {rules.chance_margin}D * {_expected_divergence(f'{unit}_bins')}"
        for unit, limit in (
            ("char", rules.max_char_distance),
            ("word", rules.max_word_distance),
        )
    )
    return scored.selectExpr(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        f"NOT (base_failed OR coalesce({is_outlier}, false)) AS kept",
        "char_distance",
        "word_distance",
    )


def with_text_counts(texts: DataFrame) -> DataFrame:
    """Add ``words``, ``char_bins`` and the following counts, computed from a non-null ``text``:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: characters in ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    """
    has_word = r"btrim(line, ' \t\u000B\u000C\r') != ''"
    tokenized = texts.selectExpr(
        "*",
        f"{WORDS} AS words",
        rf"filter(split(text, '\n'), line -> {has_word}) AS lines",
    ).selectExpr("*", "bigint(length(concat_ws('', words))) AS word_chars")
    return _with_repeated_windows(_with_char_bins(tokenized)).selectExpr(
        *texts.columns,
        "words",
        "char_bins",
        "bigint(size(words)) AS n_words",
        "word_chars",
        f"char_bins[{list(CHARACTER_CLASSES).index('symbol')}] AS n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        """bigint(size(array_distinct(flatten(transform(repeated, at -> sequence(at, at + 2))))))
           AS n_repeat_words""",
    )


def js_distance(counts: str, other_counts: str) -> str:
    """Build SQL for the base-2 Jensen-Shannon distance of two count arrays with nonzero sums."""
    half_kl = "if({0} > 0, {0} * log2(2 * {0} / (p + q)), 0D) / 2"
    terms = f"""zip_with({_normalize_counts(counts)}, {_normalize_counts(other_counts)},
                         (p, q) -> {half_kl.format("p")} + {half_kl.format("q")})"""
    return f"sqrt(abs(aggregate({terms}, 0D, (so_far, term) -> so_far + term)))"


def _array_sum(counts: str) -> str:
    return f"aggregate({counts}, 0L, (so_far, n) -> so_far + n)"


def _normalize_counts(counts: str) -> str:
    return let(
        "total", _array_sum(counts), f"transform({counts}, n -> try_divide(n, total))"
    )


def _expected_divergence(counts: str) -> str:
    """Build SQL for the expected divergence of a sample of this size from its true distribution."""
    return f"try_divide(size({counts}) - 1, 8 * ln(2) * {_array_sum(counts)})"


def _with_char_bins(texts: DataFrame) -> DataFrame:
    """Count each character class by removing it. Strip a-z and whitespace first for speed."""
    stripped = texts.selectExpr(
        "*", f"regexp_replace(text, r'[a-z{BLANKS}]+', '') AS left_0"
    )
    lengths = ["word_chars"]
    for step, char_class in enumerate(CHARACTER_CLASSES.values(), 1):
        remaining = f"regexp_replace(left_{step - 1}, r'[{char_class}]+', '')"
        stripped = stripped.selectExpr("*", f"{remaining} AS left_{step}")
        lengths.append(f"length(left_{step})")
    bins = [
        *map(" - ".join, pairwise(lengths)),
        lengths[-1],
        "length(text) - word_chars",
    ]
    return stripped.selectExpr(*texts.columns, f"array({', '.join(bins)}) AS char_bins")


def _with_repeated_windows(texts: DataFrame) -> DataFrame:
    """Add ``repeated``: the start positions in ``words`` of trigrams that occur more than once.

    Sorting makes equal trigrams adjacent, so the cost stays O(n log n) for long texts. A first sort
    of integers (hash in the high bits, position in the low bits) leaves only a few candidates to
    compare as strings.
    """
    hashed = """transform(slice(words, 3, size(words)), (third, at) ->
        shiftleft(xxhash64(words[at], words[at + 1], third), 32) | at)"""
    same_hash = "shiftright(get(hashed, i) ^ get(hashed, i + 1), 32) = 0"
    candidates = f"""array_distinct(flatten(transform(
        filter(sequence(0, size(hashed)), i -> {same_hash}),
        i -> array(hashed[i], hashed[i + 1]))))"""
    trigrams = f"""transform(transform({candidates}, entry -> int(entry & {2**32 - 1})),
        at -> struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS spelling, at))"""
    neighbours = "get(spelled, i - 1).spelling, get(spelled, i + 1).spelling"
    return (
        texts.selectExpr("*", f"sort_array({hashed}) AS hashed")
        .selectExpr("*", f"sort_array({trigrams}) AS spelled")
        .selectExpr(
            "*",
            f"filter(spelled, (w, i) -> w.spelling IN ({neighbours})).at AS repeated",
        )
    )


def _with_common_words(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``_build_profiles`` rows joined with the ``common`` words of their language."""
    buckets = stage(_bucket_counts(texts, rules))
    is_top_bucket = f"place <= {BUCKETS_PER_COMMON_WORD * rules.common_words}"
    profiles = stage(_build_profiles(texts, buckets.where(is_top_bucket), rules))
    common_words = _find_common_words(profiles, rules.common_words)
    required_buckets = common_words.attach(buckets).where("count >= least_count")
    rescan_langs = Dimension(
        required_buckets.where(f"NOT {is_top_bucket}").select("language").distinct(),
        ["language"],
    )
    if not rescan_langs.is_empty:
        rescanned = stage(
            _build_profiles(rescan_langs.attach(texts, "semi"), required_buckets, rules)
        )
        profiles = rescan_langs.attach(profiles, "anti").unionByName(rescanned)
        common_words = _find_common_words(profiles, rules.common_words)
    return common_words.select("language", "common").attach(profiles, "left")


def _bucket_counts(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``language, bucket, count, place`` for long enough texts, including duplicates."""
    return (
        texts.selectExpr("language.lang", once(WORDS, "words"))
        .where(f"size(words) >= {rules.min_words}")
        .selectExpr("lang", "explode(array_distinct(words)) AS word")
        .groupBy("lang", *exprs(f"{_BUCKET_EXPR} AS bucket"))
        .count()
        .selectExpr(
            "struct(lang) AS language",
            "bucket",
            "count",
            "row_number() OVER (PARTITION BY lang ORDER BY count DESC, bucket) AS place",
        )
    )


def _build_profiles(
    texts: DataFrame, buckets: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute counts, ``base_failed`` and ``frequent`` (the space-padded words in ``buckets``)."""
    bucket_sets = buckets.groupBy("language").agg(
        *exprs("collect_set(bucket) AS chosen")
    )
    flags = f"transform(sequence(0, {WORD_BUCKETS - 1}), k -> array_contains(chosen, k)) AS flags"
    flagged = lookup_join(
        texts, bucket_sets.selectExpr("language", flags), ["language"], "left"
    )
    return with_text_counts(flagged).selectExpr(
        "doc_id",
        "language",
        "xxhash64(text) AS text_hash",
        *_COUNT_COLUMNS,
        f"""n_words < {rules.min_words}
            OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed""",
        "char_bins",
        f"' ' || concat_ws('  ', filter(words, word -> flags[{_BUCKET_EXPR}])) || ' ' AS frequent",
    )


def _find_common_words(profiles: DataFrame, top_k: int) -> Dimension:
    """Return ``language, common, least_count``; the count is 0 with fewer than ``top_k`` words."""
    words = (
        f"explode(array_distinct(regexp_extract_all(frequent, r'{WORD}', 0))) AS word"
    )
    exploded = _select_reference_texts(profiles, "frequent").selectExpr(
        "language.lang", words
    )
    counts = exploded.groupBy("lang", "word").count()
    top_words = top_per_group(counts, ["lang"], ["count DESC", "word"], top_k, "place")
    aggs = exprs(
        "sort_array(collect_list(struct(place, word))).word AS common",
        f"if(count(*) < {top_k}, 0, min(count)) AS least_count",
    )
    return Dimension(
        top_words.groupBy(*exprs("struct(lang) AS language")).agg(*aggs), ["language"]
    )


def _word_bins(top_k: int) -> str:
    """Build SQL for the word histogram: one bin per common word, then one for all other words."""
    n_bytes = (
        "octet_length(frequent) - octet_length(replace(frequent, ' ' || word || ' '))"
    )
    counts = f"transform(common, word -> int(({n_bytes}) div (octet_length(word) + 2)))"
    bins = f"slice(concat(coalesce({counts}, array()), array_repeat(0, {top_k})), 1, {top_k})"
    return let("bins", bins, f"array_append(bins, int(n_words - {_array_sum('bins')}))")


def _select_reference_texts(profiles: DataFrame, *columns: str) -> DataFrame:
    passing = profiles.where("NOT base_failed AND n_words > 0")
    return passing.select("language", "text_hash", "n_words", *columns).distinct()


def _build_reference_distributions(
    profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return ``language, char_reference, word_reference``, weighting every text equally.

    Character classes use the median share, which is robust to outliers. Words use the mean share,
    since most are absent from short texts. Shares are quantized to integers to bound the median's
    aggregation state.
    """

    def aggregate_bins(agg_func: str, unit: str, n_bins: int) -> str:
        shares = (
            f"int({SHARE_STEPS}D * {unit}_bins[{i}] / n_{unit}s)" for i in range(n_bins)
        )
        return f"array({', '.join(f'bigint({agg_func}({share}))' for share in shares)})"

    return (
        _select_reference_texts(profiles, "char_bins", "word_bins")
        .selectExpr("*", f"{_array_sum('char_bins')} AS n_chars")
        .groupBy("language")
        .agg(
            *exprs(
                f"{aggregate_bins('median', 'char', len(CHARACTER_CLASSES) + 2)} AS char_reference",
                f"{aggregate_bins('sum', 'word', rules.common_words + 1)} AS word_reference",
                "sum(n_words) AS n_reference_words",
            )
        )
        .where(f"n_reference_words >= {rules.min_reference_words}")
    )
