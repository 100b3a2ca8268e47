"""Tests that every query with a reference SQL statement returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curbstar.plans.catalog import all_queries
from curbstar.plans.plain_sql import plain_sql
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if plain_sql(query)
}


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    """Return the Spark session and data directory for each dataset."""
    # Disable partition coalescing so the small messy dataset spans several tasks, like a large one.
    messy_session = spark.newSession()
    messy_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return {
        "sample": (spark, data_dir("sf0.01")),
        "messy": (messy_session, data_dir("messy")),
    }


@pytest.fixture(scope="module")
def results(request, sources):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""

    def run_query(name, tables):
        result_df = QUERIES_WITH_SQL[name](*sources[tables])
        return result_df.columns, result_df.collect()

    cases = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    yield {case.name: pool.submit(run_query, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_query_matches_reference_sql(request, sources, results, name, tables):
    _, dataset_dir = sources[tables]
    expected_columns, expected_rows = run_sql(
        plain_sql(QUERIES_WITH_SQL[name]), dataset_dir
    )
    actual_columns, actual_rows = results.pop(request.node.name).result()
    assert actual_columns == expected_columns
    assert_same_rows(actual_rows, expected_rows)
