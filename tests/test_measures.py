"""Tests for dashboard measures, using inputs small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from storelens.operators import benchmarks, cleaning, forecast_errors, measures, periods
from storelens.queries import reporting
from tests.builders import day, forecast, make_sale, make_dataframe, values
from tests.comparison import assert_same_rows


def test_lift_of_totals_is_not_normalized_by_day_count(spark):
    facts = make_dataframe(
        spark,
        [make_sale(200.0, promo=1)]
        + [make_sale(50.0, day(n)) for n in (1, 2, 3, 4)] * 2,
    )
    lifts = measures.compute_promo_measures(measures.build_monthly_summary(facts))
    assert values(lifts, "lift_daily_pct", "lift_totals_pct") == [(100, -50)]


def test_core_measures_count_closed_weeks_but_exclude_closed_stores(spark):
    facts = make_dataframe(
        spark,
        [
            make_sale(100.0),
            make_sale(50.0, customers=0),
            make_sale(0.0, day(7), store=2, is_open=0),
        ],
    )
    assert values(
        measures.compute_core_measures(facts), "open_days", *measures.RATIO_MEASURES
    ) == [(2, 75, 150, 15)]


def test_ad_hoc_slice_matches_precomputed_slice(spark, messy_dir):
    ad_hoc_df = measures.compute_core_measures(
        cleaning.filter_fact_rows(reporting.sales_star(spark, messy_dir)),
        ["month_no", "tier"],
    )
    precomputed_df = reporting.sales_measures_by_slice(spark, messy_dir).filter(
        "sliced_by = 'month_no,tier'"
    )
    assert_same_rows(ad_hoc_df, precomputed_df.select(ad_hoc_df.columns))


@pytest.mark.parametrize("by", [(), ("store",)])
def test_constant_sales_give_index_of_one_and_ratio_of_one_quarter(spark, by):
    facts = make_dataframe(
        spark, [make_sale(10.0, day(n), store) for n in range(42) for store in (1, 2)]
    )
    last_week = periods.compute_weekly_measures(facts, by).filter(
        F.col("week_start") == day(35)
    )
    assert set(values(last_week, "revenue_index", "revenue_ratio")) == {(1, 0.25)}


def test_calendar_mom_growth_is_null_after_missing_month(spark):
    facts = make_dataframe(
        spark, [make_sale(100.0), make_sale(150.0, date(2024, 3, 9))]
    )
    assert (
        values(
            periods.compute_calendar_mom_growth(facts), "mom_growth_pct", "mom_status"
        )
        == [(None, None)] * 2
    )


def test_ytd_growth_against_both_prior_year_baselines(spark):
    facts = make_dataframe(
        spark,
        [
            make_sale(100.0, date(year, month, 5))
            for year in (2023, 2024)
            for month in range(1, 13)
        ],
    )
    march = periods.compute_ytd_growth(facts).filter(
        F.col("month_start") == date(2024, 3, 1)
    )
    assert march.drop("store", "month_start").collect() == [(300, 300, 100, 0, 200)]


def test_ytd_sales_carry_forward_through_missing_month(spark):
    facts = make_dataframe(
        spark, [make_sale(100.0, date(2023, 11, 5)), make_sale(7.0, date(2024, 2, 5))]
    )
    monthly_ytd = values(periods.compute_ytd_growth(facts), "month_start", "sales_ytd")
    assert [total for _, total in monthly_ytd] == [100, 100, None, 7]


def test_yoy_growth_includes_prior_year_leap_day(spark):
    yoy_df = periods.compute_yoy_growth(
        make_dataframe(spark, [make_sale(1.0, day(n)) for n in range(450)])
    )
    is_target_period = F.col("period_start").isin(date(2025, 2, 1), date(2025, 2, 24))
    assert values(yoy_df.filter(is_target_period), "grain", "prior_year_sales") == [
        ("month", 29),
        ("week", 8),
    ]


def test_store_filter_does_not_change_company_total(spark):
    shares = benchmarks.revenue_share(
        make_dataframe(spark, [make_sale(100.0), make_sale(300.0, store=2)])
    ).filter("store = 1")
    assert values(shares, "company_sales", "revenue_share_pct") == [(400, 25)]


def test_wape_of_exactly_20_percent_is_on_target_but_amber(spark):
    errors = forecast_errors.compute_error_vs_recorded(
        make_dataframe(spark, [forecast(120.0, actual_sales=100.0)], "forecasts")
    )
    assert values(errors, "wape_on_target", "wape_status", "bias_status") == [
        (1, "AMBER", "RED")
    ]


def test_days_without_forecasts_affect_dashboard_error_but_not_cohort_accuracy(spark):
    sales = make_dataframe(spark, [make_sale(), make_sale(on=day(9))])
    forecasts = make_dataframe(spark, [forecast(120.0)], "forecasts")
    assert values(
        forecast_errors.compute_accuracy_by_cohort(sales, forecasts),
        "wape_pct",
        "bias_pct",
    ) == [(20, 20)]
    assert values(
        forecast_errors.compute_error_vs_all_sales(sales, forecasts),
        "wape_pct",
        "bias_pct",
    ) == [(10, -40)]
