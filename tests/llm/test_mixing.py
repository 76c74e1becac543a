"""Check quotas against exact fractions, and sampling against a seeded scan of each leaf."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
import xxhash

from boxmine.llm import queries
from boxmine.llm.mixing import Recipe, allocate_budget, mix_sources
from tests.llm.corpus import (
    document_rows,
    documents,
    edge_case_rows,
    sorted_tuples,
    with_conflicting_columns,
)

LEAF_SCHEMA = "domain string, lang string, source string, n_tokens long"
RECIPE = Recipe(
    domains={"a": "web", "b": "web", "c": "books"},
    domain_weights={"web": 3, "books": 2},
    lang_weights={"en": 2, "xx": 0},
    source_weights={"a": 1.5},
    share=0.9,
    max_epochs=3,
    seed=5,
)


def compute_quotas(spark, leaves, recipe):
    leaves_df = spark.createDataFrame(
        [(*path, n) for path, n in leaves.items()], LEAF_SCHEMA
    )
    return {row[:3]: row.quota for row in allocate_budget(leaves_df, recipe).collect()}


def reference_quotas(leaves, recipe, budget, path=()):
    """Allocate the budget by weight, capping children at capacity and redistributing the excess."""
    if len(path) == 3:
        return {path: budget}
    level_weights = list(recipe.weights.values())
    capacity = defaultdict(int)
    for leaf, n_tokens in leaves.items():
        if leaf[: len(path)] == path and all(
            w.get(name, 1) for w, name in zip(level_weights, leaf)
        ):
            capacity[leaf[len(path)]] += n_tokens * recipe.max_epochs
    weights = {
        name: Fraction(level_weights[len(path)].get(name, 1)) for name in capacity
    }
    allocated = {}
    while weights:
        rate = (budget - sum(allocated.values())) / sum(weights.values())
        capped = [name for name in weights if capacity[name] < rate * weights[name]]
        for name in capped or list(weights):
            allocated[name] = min(capacity[name], rate * weights.pop(name))
    child_quotas = (
        reference_quotas(leaves, recipe, n, (*path, name))
        for name, n in allocated.items()
    )
    return {leaf: quota for branch in child_quotas for leaf, quota in branch.items()}


def reference_mix(docs, recipe):
    """Return ``doc_id, domain, epoch`` rows by scanning each leaf in seeded order up to its quota."""
    leaves = defaultdict(list)
    leaf_tokens = Counter()
    copies = Counter()
    rows = [(len((row.text or "").encode().split()), *row) for row in docs.collect()]
    for n_tokens, doc_id, _, lang, source in sorted(rows, key=lambda row: row[0]):
        leaf = recipe.domains.get(source, "other"), lang or "", source or ""
        for epoch in range(recipe.max_epochs):
            sort_key = spark_hash(recipe.seed, epoch, doc_id, copies[leaf, doc_id])
            leaves[leaf].append((epoch, sort_key, doc_id, n_tokens))
        copies[leaf, doc_id] += 1
        leaf_tokens[leaf] += n_tokens
    selected = []
    for leaf, quota in compute_quotas(docs.sparkSession, leaf_tokens, recipe).items():
        tokens_read = 0
        for epoch, _, doc_id, n_tokens in sorted(leaves[leaf]):
            if tokens_read < quota or 0 < (epoch + 1) * leaf_tokens[leaf] <= quota:
                selected.append((doc_id, leaf[0], epoch))
            tokens_read += n_tokens
    return sorted_tuples(selected)


def spark_hash(*numbers):
    state = 42
    for number in numbers:
        if number is not None:
            state = xxhash.xxh64_intdigest(
                number.to_bytes(8, "little", signed=True), state
            )
    return state - (state >> 63 << 64)


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    leaves = {
        ("web", "en", "small"): 50,
        ("web", "en", "large"): 9000,
        ("web", "de", "large"): 9000,
        ("books", "en", "few"): 100,
        ("books", "de", "some"): 300,
    }
    assert compute_quotas(spark, leaves, Recipe(tokens=1000)) == dict(
        zip(leaves, (50, 250, 300, 100, 300))
    )


@pytest.mark.parametrize("share", [0.3, 1.7, 50])
def test_quotas_match_reference_on_unbalanced_tree(spark, share):
    rng = random.Random(share)
    names = ["web", "books", "other"], ["en", "de", "fr", "xx"], "abcdef"
    leaves = {
        tuple(map(rng.choice, names)): int(10 ** rng.uniform(-1, 6)) for _ in range(45)
    }
    recipe = replace(RECIPE, share=share)
    expected = reference_quotas(leaves, recipe, int(share * sum(leaves.values())))
    actual = compute_quotas(spark, leaves, recipe)
    assert sum(actual.values()) == sum(expected.values())
    assert all(abs(quota - expected.get(leaf, 0)) < 3 for leaf, quota in actual.items())
    assert all(quota <= 3 * leaves[leaf] for leaf, quota in actual.items())


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_samples_each_leaf_in_epoch_order_up_to_quota(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    rows = [
        (
            n,
            "w " * rng.randrange(60),
            rng.choice(["en", "de", "xx", None]),
            rng.choice("aaaaaabcd"),
        )
        for n in range(1500)
    ]
    rows += rows[:1] * 200 + [(n % 3 or None, *rest) for n, *rest in rows[:90]]
    docs = documents(spark, rows)
    expected = reference_mix(docs, RECIPE)
    assert {epoch for *_, epoch in expected} == {0, 1, 2}
    mixed_df = mix_sources(with_conflicting_columns(docs).repartition(5), RECIPE)
    assert (
        sorted_tuples(mixed_df.select("doc_id", "domain", "epoch").collect())
        == expected
    )


def test_query_matches_reference_on_generated_corpus(spark, medium_data):
    expected = reference_mix(
        documents(spark, document_rows(medium_data)), queries.RECIPE
    )
    manifest_df = queries.source_mix(spark, medium_data.folder)
    assert (
        sorted_tuples(manifest_df.select("doc_id", "domain", "epoch").collect())
        == expected
    )


def test_respects_budget_with_many_duplicate_rows(spark):
    rows = [(max(n, 899), "w " * 110, "en", "a") for n in range(1000)]
    assert mix_sources(documents(spark, rows), Recipe(tokens=11_000)).count() == 100


def test_keeps_edge_case_rows_when_budget_covers_their_leaf(spark, capsys):
    docs = with_conflicting_columns(documents(spark, edge_case_rows())).selectExpr(
        "*", "'old' AS epoch"
    )
    mixed_df = mix_sources(docs, Recipe(share=2, max_epochs=2))
    assert mixed_df.columns == [*docs.columns, "domain"]
    nonempty_leaves = {row[2:] for row in edge_case_rows() if (row[1] or "").strip()}
    expected = [
        (*row, epoch)
        for row in edge_case_rows()
        if row[2:] in nonempty_leaves
        for epoch in (0, 1)
    ]
    assert sorted_tuples(
        (*row[:4], row.epoch) for row in mixed_df.collect()
    ) == sorted_tuples(expected)
    mixed_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input(spark):
    assert mix_sources(documents(spark, []), RECIPE).collect() == []


@pytest.mark.parametrize(
    "settings", [{"share": -1}, {"max_epochs": 0}, {"lang_weights": {"en": -1}}]
)
def test_rejects_invalid_recipes(settings):
    with pytest.raises(ValueError):
        Recipe(**settings)
