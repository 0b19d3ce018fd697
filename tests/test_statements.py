"""Parity tests: each query with a DuckDB reference statement must match its schema and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_duckdb
from wardlens.cli import get_query_catalog
from wardlens.queries import statements

QUERIES = {
    name: query
    for name, query in sorted(get_query_catalog().items())
    if name in statements.list_statements()
}

# These columns are rounded from floating-point sums, so halfway values may round in either direction.
ROUNDING_STEPS = {
    "weighting_gap": 0.01,
    "avg_readmission": 0.01,
    "avg_mortality": 0.01,
    "avg_spending_ratio": 0.001,
}
ROUNDED_QUERIES = {
    "mart_cost_vs_quality",
    "cost_vs_quality_findings",
    "findings_by_release_year",
    "case_mix_adjusted_findings",
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def answers(request, spark, split_spark):
    """Run the selected queries concurrently and yield the data directory and their futures, keyed by query name."""
    data_dir = request.getfixturevalue(request.param)
    session = split_spark if request.param == "awkward_dir" else spark
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        yield data_dir, {
            name: pool.submit(
                lambda query: query(session, data_dir).toArrow(), QUERIES[name]
            )
            for name in sorted(selected_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_duckdb_reference(answers, name):
    data_dir, futures = answers
    expected = run_duckdb(data_dir, f"SELECT * FROM {name}")
    actual = futures[name].result()

    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    steps = ROUNDING_STEPS if name in ROUNDED_QUERIES else {}
    tolerances = {
        index: 1.01 * steps[column]
        for index, column in enumerate(actual.column_names)
        if column in steps
    }
    assert_same_rows(actual, expected, tolerances)
