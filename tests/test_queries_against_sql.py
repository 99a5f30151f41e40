"""Check that every query with a reference SQL statement returns exactly the same result as that SQL."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from rollmatch.cli import discover_queries
from tests.helpers import assert_matches_sql, plans_of_huge_tables

QUERIES = discover_queries()

REALISTIC_DATA_QUERIES = [
    "link_contacts",
    "link_by_address",
    "split_downloaded_contacts",
    "surname_similarity",
    "append_voter_profiles",
    "find_stale_statuses",
]
SKEW_HANDLING_QUERIES = [
    "link_contacts",
    "link_without_missing_credit",
    "count_signal_patterns",
    "link_by_address",
    "build_candidate_pairs",
    "link_signups",
    "backtest_linking",
    "find_voters_claimed_twice",
]


def statement(name: str) -> str | None:
    module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(module, f"{name.upper()}_SQL", None)


def run_selected_queries(request, session_factory, data_dir: str) -> dict[str, Future]:
    """Run the queries needed by a fixture's tests concurrently, since a single query leaves most cores idle."""

    def run_query(name: str):
        return QUERIES[name](session_factory(), data_dir).toArrow()

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    return run_selected_queries(request, spark.newSession, odd_dir)


@pytest.fixture(scope="module")
def realistic_results(request, spark, sample_dir):
    return run_selected_queries(request, spark.newSession, sample_dir)


@pytest.fixture(scope="module")
def crowd_results(request, spark, odd_dir):
    with plans_of_huge_tables(spark):
        return run_selected_queries(request, lambda: spark, odd_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if statement(name)])
def test_query_matches_sql_on_edge_case_data(odd_results, odd_dir, name):
    assert_matches_sql(odd_results[name].result(), odd_dir, statement(name))


@pytest.mark.parametrize("name", REALISTIC_DATA_QUERIES)
def test_query_matches_sql_on_realistic_data(realistic_results, sample_dir, name):
    assert_matches_sql(realistic_results[name].result(), sample_dir, statement(name))


@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_query_matches_sql_with_skew_handling(crowd_results, odd_dir, name):
    assert_matches_sql(crowd_results[name].result(), odd_dir, statement(name))
