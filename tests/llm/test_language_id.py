"""Test the string kernel against an n-gram set reference, and model accuracy on held-out texts."""

import numpy as np
import pytest
import xxhash

from boxmine.llm import language_id
from boxmine.llm.language_id import Landmarks, identify_languages, train_language_model
from tests.llm.corpus import (
    SYLLABLES,
    clean_rows,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)

LANGS = tuple(SYLLABLES)


def reference_kernel(texts, other_texts, order):
    def extract_ngrams(text):
        data = f" {text.lower()}".encode()
        padded = data + b" " * order
        return {
            padded[i : i + n] for i in range(len(data)) for n in range(1, order + 1)
        }

    rows = list(map(extract_ngrams, texts))
    columns = list(map(extract_ngrams, other_texts))
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in columns] for a in rows]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = clean_rows(200, LANGS, 40) + edge_case_rows()
    return train_language_model(
        documents(spark, rows), n_landmarks=30, texts_per_language=40
    )


@pytest.mark.parametrize("order", [1, 4, 7])
def test_kernel_counts_shared_ngrams(monkeypatch, order):
    monkeypatch.setattr(language_id, "BLOCK_GRAMS", 900)
    monkeypatch.setattr(language_id, "GRAMS_PER_PRODUCT", 70)
    texts = [row[1] for row in clean_rows(70, LANGS, 15)] + ["", "É", "\x00"]
    landmarks = Landmarks([text.encode() for text in texts[:11]], order)
    actual = landmarks.kernel([text.encode() for text in texts])
    assert actual == pytest.approx(reference_kernel(texts, texts[:11], order))


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    train_rows = clean_rows(24, LANGS, 12)
    test_texts = [row[1] for row in clean_rows(12, LANGS, 5, seed=2)]
    trained_model = train_language_model(
        documents(spark, train_rows), order=3, n_landmarks=24, ridge=0.5
    )
    train_texts = [row[1] for row in train_rows]
    targets = np.equal.outer([row[2] for row in train_rows], trained_model.languages)
    dual_coef = np.linalg.solve(
        reference_kernel(train_texts, train_texts, 3) + 0.5 * np.eye(24), targets
    )
    expected = reference_kernel(test_texts, train_texts, 3) @ dual_coef
    assert trained_model.scores(
        [text.encode() for text in test_texts]
    ) == pytest.approx(expected, abs=1e-5)


def test_matches_ridge_regression_on_nystrom_features_with_fewer_landmarks(spark):
    train_rows = clean_rows(60, LANGS, 12)
    test_texts = [row[1] for row in clean_rows(12, LANGS, 5, seed=2)]
    trained_model = train_language_model(
        documents(spark, train_rows), order=3, n_landmarks=12, ridge=0.5
    )
    hash_sorted_rows = sorted(
        train_rows, key=lambda row: xxhash.xxh64_intdigest(row[1].encode(), 42)
    )
    landmarks = [
        text
        for lang in LANGS
        for text in [r[1] for r in hash_sorted_rows if r[2] == lang][:3]
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(
        reference_kernel(landmarks, landmarks, 3)
    )

    def compute_features(texts):
        return (
            reference_kernel(texts, landmarks, 3) @ eigenvectors / np.sqrt(eigenvalues)
        )

    train_features = compute_features([row[1] for row in train_rows])
    targets = np.equal.outer([row[2] for row in train_rows], trained_model.languages)
    weights = np.linalg.solve(
        train_features.T @ train_features + 0.5 * np.eye(12), train_features.T @ targets
    )
    actual = trained_model.scores([text.encode() for text in test_texts])
    assert actual == pytest.approx(compute_features(test_texts) @ weights, abs=1e-5)


def test_trains_and_predicts_on_text_after_long_numeric_prefix(spark):
    numeric_prefix = " ".join(str(n % 100) for n in range(20_000))
    rows = [
        (i, f"{numeric_prefix} {text}", *rest)
        for i, text, *rest in clean_rows(90, n_words=60)
    ]
    trained_model = train_language_model(documents(spark, rows[:60]), n_landmarks=12)
    predictions = identify_languages(
        documents(spark, rows[60:]), trained_model
    ).collect()
    assert [row[:2] for row in predictions] == [(row[0], row[2]) for row in rows[60:]]


def test_classifies_held_out_texts_including_short_and_uppercase(spark, model):
    rows = clean_rows(80, LANGS, 60, seed=1) + clean_rows(
        80, LANGS, 4, seed=2, first_id=100
    )
    rows += [(200 + i, text.upper(), *rest) for i, text, *rest in rows[:20]]
    predictions = identify_languages(
        documents(spark, rows).drop("lang", "source"), model
    ).collect()
    labels = {row[0]: row[2] for row in rows}
    assert sum(
        row.lang_pred == labels[row.doc_id] for row in predictions
    ) >= 0.99 * len(rows)
    assert all(0 < row.score <= 1 for row in predictions)


def test_long_text_is_not_truncated(spark, model):
    text = "th er " * 50_000 + clean_rows(1, ["de"], 300, seed=3)[0][1]
    assert (
        identify_languages(documents(spark, [(1, text, None, None)]), model).first()[1]
        == "de"
    )


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(documents(spark, edge_case_rows())).selectExpr(
        "*", "'high' AS score"
    )
    predictions = identify_languages(docs, model).collect()
    expected = "und und und en und de fr fr en en en de und".split()
    assert [row.lang_pred for row in predictions] == expected
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)


def test_handles_empty_and_single_row_input(spark, model):
    empty_docs = documents(spark, [])
    single_doc = documents(spark, clean_rows(1))
    assert identify_languages(empty_docs, model).collect() == []
    assert tuple(
        identify_languages(single_doc, train_language_model(empty_docs)).first()
    ) == (0, "und", 0)
    assert (
        identify_languages(single_doc, train_language_model(single_doc))
        .first()
        .lang_pred
        == "en"
    )
