"""Tests that compare every exact query with its brute-force reference implementation."""

import importlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from boxmine.queries.catalog import catalog
from tests.support.compare import assert_same_rows, collect_rows

QUERIES = catalog()
EXPECTED_COLUMNS = dict(
    line.split(": ", 1)
    for line in (Path(__file__).parent / "support" / "columns.txt")
    .read_text()
    .splitlines()
)

# These have no unique result; test_approximate.py and test_learning.py check their guarantees.
APPROXIMATE_QUERIES = {
    "approx_distinct_shapes",
    "approx_model_weights",
    "approx_pair_similarity",
    "approx_similar_shape_pairs",
    "approx_volume_quantiles",
    "assembly_communities",
    "candidate_pairs",
    *(
        name
        for name, query in QUERIES.items()
        if query.__module__.endswith(".learning")
    ),
}

FIXTURE_COMBINATIONS = [
    ("spark", "awkward_data"),
    ("spark", "small_data"),
    ("spark", "empty_data"),
    ("cramped", "awkward_data"),
]


@pytest.fixture(scope="module")
def results(request):
    """Run the selected queries in a thread pool, since they are mostly idle on small inputs."""

    def run_query(name, session, data):
        result_df = QUERIES[name](session, data.folder)
        return ", ".join(map(" ".join, result_df.dtypes)), collect_rows(result_df)

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["session"], case["data"]): pool.submit(
            run_query,
            case["name"],
            *map(request.getfixturevalue, (case["session"], case["data"])),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in APPROXIMATE_QUERIES]
)
@pytest.mark.parametrize(("session", "data"), FIXTURE_COMBINATIONS)
def test_query_matches_brute_force(request, results, name, session, data):
    module_name = QUERIES[name].__module__.rpartition(".")[2]
    brute_force = getattr(
        importlib.import_module(f"tests.support.expected.{module_name}"), name
    )
    expected = list(brute_force(request.getfixturevalue(data)))
    assert (
        expected or data != "awkward_data"
    ), "the edge cases should exercise every query"
    columns, rows = results[name, session, data].result()
    assert columns == EXPECTED_COLUMNS[name]
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
@pytest.mark.parametrize(("session", "data"), [("spark", "empty_data")])
def test_approximate_query_has_expected_schema(results, name, session, data):
    assert results[name, session, data].result()[0] == EXPECTED_COLUMNS[name]
