"""Check quality counts, distances and filter decisions against a pure-Python reference."""

import math
import random
import re
import unicodedata
from collections import Counter
from statistics import median

import pytest

from boxmine.llm import queries
from boxmine.llm.quality_rules import QualityRules, apply_quality_rules
from tests.llm.corpus import (
    clean_rows,
    document_rows,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def char_class(char):
    category = unicodedata.category(char)
    if char in "#*$%&|<>" or not split_words(char):
        return "symbol" if split_words(char) else "blank"
    if category[0] in "LM":
        return "upper" if category in ("Lu", "Lt") else "lower"
    return category[0] if category[0] in "PN" else "other"


def js_distance(a, b):
    probs = [(a[key] / a.total(), b[key] / b.total()) for key in a | b]
    return math.sqrt(
        sum(x * math.log2(2 * x / sum(pq)) / 2 for pq in probs for x in pq if x)
    )


def typical(histograms, agg_func):
    def aggregate_bin(key):
        return int(
            agg_func([10_000 * counts[key] // counts.total() for counts in histograms])
        )

    return Counter({key: aggregate_bin(key) for key in set().union(*histograms)})


def reference_rows(rows, rules):
    for lang in {row[2] for row in rows}:
        lang_docs = [
            (doc_id, text or "")
            for doc_id, text, doc_lang, _ in rows
            if doc_lang == lang
        ]
        passing_texts = {
            text for _, text in lang_docs if not reference_counts(text)[-1]
        }
        doc_freq = Counter(
            word for text in passing_texts for word in set(split_words(text))
        )
        common_words = sorted(doc_freq, key=lambda word: (-doc_freq[word], word))[
            : rules.common_words
        ]

        def build_histograms(text):
            word_counts = Counter(
                word if word in common_words else None for word in split_words(text)
            )
            return Counter(map(char_class, text)), word_counts

        histograms = list(map(build_histograms, passing_texts))
        reference = typical([h[0] for h in histograms], median), typical(
            [h[1] for h in histograms], sum
        )
        has_reference = (
            sum(words.total() for _, words in histograms) >= rules.min_reference_words
        )
        for doc_id, text in lang_docs:
            counts, distances, is_outlier = reference_counts(text), [None, None], False
            if split_words(text) and has_reference:
                distances = list(map(js_distance, build_histograms(text), reference))
                limits = rules.max_char_distance, rules.max_word_distance
                sampling_noise = 6 / len(text), rules.common_words / counts[0]
                is_outlier = any(
                    distance**2
                    > limit**2 + rules.chance_margin * noise / (8 * math.log(2))
                    for distance, limit, noise in zip(distances, limits, sampling_noise)
                )
            yield doc_id, *counts, not (counts[-1] or is_outlier), *distances


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_counts_and_distances_match_reference(request, session):
    rng = random.Random(2)
    rows = clean_rows(70) + edge_case_rows()
    rows += [
        (
            100 + n,
            "".join(rng.choices("aab  \n\n\r#É.7😀", k=rng.randrange(300))),
            "en",
            None,
        )
        for n in range(60)
    ]
    rows += [(200 + n, "la " * n, "fr", None) for n in range(6)]
    docs = with_conflicting_columns(documents(request.getfixturevalue(session), rows))
    scored_df = apply_quality_rules(docs.selectExpr("*", "1 AS words", "2 AS n_words"))
    assert_same_rows(collect_rows(scored_df), reference_rows(rows, QualityRules()))


def test_query_matches_reference_on_generated_corpus(spark, medium_data):
    actual = collect_rows(queries.quality_by_rules(spark, medium_data.folder))
    assert_same_rows(actual, reference_rows(document_rows(medium_data), QualityRules()))
    assert {row[6:8] for row in actual} == {
        (True, False),
        (False, False),
        (False, True),
    }


@pytest.mark.parametrize(("n_copies", "n_entries"), [(0, 0), (250, 26), (5000, 90)])
def test_duplicate_boilerplate_does_not_mask_mislabelled_language(
    spark, n_copies, n_entries
):
    # Synthetic bad data: German labelled as English, and a site menu repeated across many pages.
    rows = clean_rows(200, ["en"]) + clean_rows(20, ["de"], first_id=200)
    menu = " ".join(
        f"entry{chr(97 + n % 26) * (1 + n // 26)}" for n in range(n_entries)
    )
    rows = [
        (*row[:2], "en", None)
        for row in rows + [(300 + n, menu) for n in range(n_copies)]
    ]
    actual = collect_rows(apply_quality_rules(documents(spark, rows)))
    assert_same_rows(actual, reference_rows(rows, QualityRules()))
    assert {row[0] for row in actual if row[7]} == set(range(200))


def test_drops_outliers_and_keeps_clean_text_when_most_words_are_noise(spark, capsys):
    rng = random.Random(5)
    clean = clean_rows(150, n_words=300) + clean_rows(
        60, n_words=50, seed=1, first_id=200
    )
    # Synthetic bad data: markup, all-caps text, a table of numbers and a mislabelled language.
    markup = generate_text(rng, "en", 300).replace(" ", "### ")
    noisy_texts = [
        markup,
        generate_text(rng, "en", 300).upper(),
        " ".join(str(rng.random()) for _ in range(300)),
        generate_text(rng, "de", 300),
        generate_text(rng, "en", 40_000).replace(" ", "### "),
        *(f"{markup} {n % 20}" for n in range(30)),
    ]
    rows = clean + [(500 + n, text, "en", None) for n, text in enumerate(noisy_texts)]
    scored_df = apply_quality_rules(
        documents(spark, rows + [(999, "Too short.", "en", None)])
    )
    actual = scored_df.collect()
    assert {row.doc_id for row in actual if row.base_failed} == {999}
    assert {row.doc_id for row in actual if row.kept} == {row[0] for row in clean}
    scored_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
