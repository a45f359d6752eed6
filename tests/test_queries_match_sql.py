"""Tests that every query with an exact result matches its reference SQL."""

from importlib import import_module

import pytest

from storelens.queries.catalog import all_queries
from tests.comparison import assert_same_rows, run_sql

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_dirty_data(spark, messy_dir, name):
    assert_same_rows(
        QUERIES[name](spark, messy_dir), run_sql(STATEMENTS[name], messy_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "forecast_accuracy",
        "kpi_cards",
        "stream_forecast_accuracy",
        "incremental_kpi_refresh",
    ],
)
def test_query_matches_sql_on_fractional_amounts(spark, cents_dir, name):
    assert_same_rows(
        QUERIES[name](spark, cents_dir), run_sql(STATEMENTS[name], cents_dir)
    )
