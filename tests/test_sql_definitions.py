"""Check that queries match their SQL definitions on realistic, edge-case and empty inputs."""

import tomllib
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path
from threading import Lock

import pytest

from chatterlake.catalog import discover_queries, reads_warehouse
from chatterlake.ingestion.bronze import open_warehouse, read_bronze
from chatterlake.plans.refresh import store_models
from chatterlake.scoring.lexicon import read_lexicon_scorer
from tests.comparing import SQL, assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL]
EXPECTED_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text(encoding="utf-8")
)

# These queries publish to the same catalog table names, so they must not run concurrently.
PUBLISHING_QUERIES = (
    "ingest_and_refresh",
    "collect_and_refresh",
    "refresh_with_external_model",
    "rescore_comments",
)
CATALOG_LOCK = Lock()


def run_query(name, *args):
    """Run the named query, assert its column names and types, and return the result."""
    with CATALOG_LOCK if name in PUBLISHING_QUERIES else nullcontext():
        result = QUERIES[name](*args)
    assert result.dtypes == [
        tuple(column.split()) for column in EXPECTED_COLUMNS[name].split(",")
    ]
    return result


def compare_selected(spark, request, data_dir, *args):
    """Submit SQL comparisons for all selected tests using the fixture and yield their futures by query name.

    Comparisons run concurrently because each one leaves most cores idle.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def compare(name: str) -> None:
        assert_matches_sql(run_query(name, spark, data_dir, *args), data_dir, name)

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(compare, name)
            for name in dict.fromkeys(t.callspec.params["name"] for t in tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(
    scope="module", params=["sample_inputs", "awkward_inputs", "empty_inputs"]
)
def on_inputs(spark, request):
    yield from compare_selected(spark, request, request.getfixturevalue(request.param))


@pytest.fixture(scope="module")
def awkward_warehouse(spark, awkward_inputs):
    warehouse = open_warehouse(spark, awkward_inputs)
    store_models(
        warehouse, read_bronze(warehouse), read_lexicon_scorer(spark, awkward_inputs)
    )
    return warehouse


@pytest.fixture(scope="module")
def on_warehouse(spark, request, awkward_inputs, awkward_warehouse):
    yield from compare_selected(spark, request, awkward_inputs, awkward_warehouse)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(on_inputs, name):
    on_inputs[name].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if reads_warehouse(QUERIES[name])]
)
def test_query_on_a_warehouse_matches_its_sql(on_warehouse, name):
    on_warehouse[name].result()


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL])
def test_query_without_sql_handles_empty_tables(spark, empty_inputs, name):
    assert run_query(name, spark, empty_inputs).collect() == []


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES if name not in SQL and reads_warehouse(QUERIES[name])],
)
def test_query_without_sql_runs_on_a_warehouse(
    spark, empty_inputs, awkward_warehouse, name
):
    assert run_query(name, spark, empty_inputs, awkward_warehouse).collect()
