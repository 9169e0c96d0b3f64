"""Check that every query with a SQL specification matches that specification's result in DuckDB."""

import pytest

from lodgemart.specifications import load_specifications
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_table,
    changed_settings,
    run_jobs,
    run_duckdb_query,
)

STATEMENTS = load_specifications()

# Dataset fixture name and Spark config overrides for each case.
CASES = {
    "sample": ("tiny", {}),
    "odd-rows": ("odd", {"spark.sql.ansi.enabled": "false"}),
    "odd-rows-as-large-data": ("odd", LARGE_DATA_SETTINGS),
}


@pytest.fixture(scope="module", params=CASES)
def case(spark, request):
    fixture_name, settings = CASES[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    with changed_settings(spark, settings):
        return data_dir, run_jobs(spark, data_dir, STATEMENTS)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_specification(case, name):
    data_dir, futures = case
    assert_same_table(
        futures[name].result(), run_duckdb_query(data_dir, STATEMENTS[name])
    )
