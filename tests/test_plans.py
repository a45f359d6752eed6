"""Tests for physical plan properties that cannot be verified from query results on small data."""

import re

import pytest

from storelens.queries import forecasts, kpis, reporting
from storelens.sources.tables import SCHEMAS
from tests.builders import write_data_folder
from tests.recording import computed_tables

PYTHON_WORKER_QUERIES = {
    "store_seasonal_forecast",
    "planned_days_baseline",
    "planned_days_forecast",
    "model_comparison",
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(kpis.weekly_revenue_index(spark, sample_dir))
    assert (
        "EqualTo(is_open,1)" in plan and "GreaterThanOrEqual(sales_amount,0.0)" in plan
    )
    assert "remark" not in plan and "loaded_at" not in plan


@pytest.mark.parametrize(
    ("query", "first_date"),
    [
        (kpis.forecast_accuracy, "2014-12-01"),
        (reporting.forecast_error_vs_all_sales, "2014-12-01"),
        (reporting.store_detail, "2014-06-01"),
    ],
)
def test_date_filters_are_pushed_down_to_scan(
    spark, sample_dir, plan_of, query, first_date
):
    with computed_tables(spark) as computed_dfs:
        result = query(spark, sample_dir)
    plans = "".join(map(plan_of, [*computed_dfs, result]))
    assert re.search(
        rf"PushedFilters: .*GreaterThanOrEqual\(sales_date,{first_date}\)", plans
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (kpis.promo_lift, 1),
        (kpis.weekly_revenue_index, 2),
        (reporting.store_month_matrix, 2),
        (reporting.yoy_growth, 2),
        (reporting.ytd_growth, 2),
        (forecasts.baseline_forecast, 1),
    ],
)
def test_core_queries_have_single_scan_and_expected_shuffle_count(
    spark, sample_dir, plan_of, query, shuffles
):
    plan = plan_of(query(spark, sample_dir))
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 1
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles


def test_planned_days_baseline_limits_history_before_shuffle(
    spark, sample_dir, plan_of
):
    assert "row_number(), 34, Partial" in plan_of(
        forecasts.planned_days_baseline(spark, sample_dir)
    )
