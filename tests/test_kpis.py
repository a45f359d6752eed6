"""Tests for the governed KPIs, their variants and downstream analyses."""

from datetime import date

import pytest

from storelens.operators import benchmarks, diagnostics, kpi, promotions, tiers
from storelens.sources.tables import read_sales, create_small_dataframe
from tests.builders import day, make_sale, make_dataframe, values
from tests.comparison import assert_same_rows


def weeks(spark, *totals):
    return make_dataframe(
        spark,
        [
            make_sale(total, day(7 * n))
            for n, total in enumerate(totals)
            if total is not None
        ],
    )


def make_sales_with_totals(spark, *totals):
    return make_dataframe(
        spark, [make_sale(total, store=n) for n, total in enumerate(totals)]
    )


def lifts(spark, *lift_pcts):
    return create_small_dataframe(
        spark,
        [(1, lift_pct) for lift_pct in lift_pcts],
        "store bigint, promo_lift_pct double",
    )


def test_revenue_index_requires_two_prior_weeks_and_warehouse_variant_requires_one(
    spark,
):
    sales = weeks(spark, 100.0, 200.0, None, 300.0)
    assert values(
        kpi.weekly_revenue_index(sales), "week_start", "weekly_revenue_index"
    ) == [(day(21), 2)]
    assert values(
        kpi.compute_warehouse_revenue_index(sales), "weekly_revenue_index"
    ) == [2, 2]


def test_revenue_index_drops_zero_baseline_rows_except_in_warehouse_variant(spark):
    sales = weeks(spark, 0.0, 0.0, 50.0)
    assert kpi.weekly_revenue_index(sales).isEmpty()
    assert values(
        kpi.compute_warehouse_revenue_index(sales), "weekly_revenue_index"
    ) == [None, None]


def test_promo_lift_is_100_percent_when_sales_double(spark):
    sales = make_dataframe(
        spark, [make_sale(100.0 * (1 + n % 2), day(n), promo=n % 2) for n in range(60)]
    )
    assert (
        values(kpi.promo_lift(sales), "sales_no_promo", "sales_promo", "promo_lift_pct")
        == [(100, 200, 100)] * 2
    )


def test_promo_lift_requires_promo_and_non_promo_days(spark):
    assert kpi.promo_lift(make_dataframe(spark, [make_sale(promo=1)])).isEmpty()


def test_conversion_excludes_days_without_customers(spark):
    sales = make_dataframe(
        spark, [make_sale(100.0), make_sale(50.0, day(1), customers=0)]
    )
    assert values(kpi.customer_conversion(sales), "sales_per_customer") == [10]


def test_mom_growth_uses_previous_available_month(spark):
    sales = make_dataframe(
        spark, [make_sale(100.0), make_sale(150.0, date(2024, 3, 9))]
    )
    assert values(kpi.mom_growth(sales), "mom_growth_pct") == [50]


@pytest.mark.parametrize(
    ("totals", "by_tercile", "by_count"),
    [
        ([10.0, 20.0, 30.0, 40.0, 50.0], [1, 1, 2, 3, 3], [1, 1, 2, 2, 3]),
        ([5.0, 5.0, 5.0, 9.0], [1, 1, 1, 3], [1, 1, 2, 3]),
        ([1.0, 2.0], [1, 3], [1, 2]),
    ],
)
def test_tercile_tiers_group_ties_and_equal_count_tiers_split_them(
    spark, totals, by_tercile, by_count
):
    sales = make_sales_with_totals(spark, *totals)
    assert values(tiers.store_tiers(sales), "store", "tier_rank") == list(
        enumerate(by_tercile)
    )
    assert values(tiers.compute_equal_count_tiers(sales), "store", "tier_rank") == list(
        enumerate(by_count)
    )


def test_tier_benchmark_defaults_to_zero_without_revenue_index(spark):
    assert values(
        benchmarks.tier_benchmark(make_sales_with_totals(spark, 10.0)),
        "avg_weekly_sales",
    ) == [0, 0, 0]


def test_tier_benchmark_from_kpis_matches_benchmark_from_sales(spark, messy_dir):
    sales = read_sales(spark, messy_dir)
    kpi_tables = (
        tiers.store_tiers(sales),
        kpi.customer_conversion(sales),
        kpi.weekly_revenue_index(sales),
    )
    assert_same_rows(
        benchmarks.tier_benchmark_from_kpis(*kpi_tables),
        benchmarks.tier_benchmark(sales),
    )


def test_lift_trimming_bounds_are_inclusive(spark):
    summary = promotions.summarize_lift(
        lifts(spark, -60.01, -60.0, 0.0, 0.01, 250.0, 250.01, 1e300)
    )
    assert summary.collect() == [(4, 3, 0.005, 25)]


@pytest.mark.parametrize(
    ("figures", "filled"),
    [
        ([0.0, 60.0], [(1, 1), (60, 1)]),
        ([7.0, 7.0], [(31, 2)]),
        ([0.0, 0.29, 0.6], [(1, 1), (30, 1), (60, 1)]),
    ],
)
def test_histogram_bin_edges_are_exact(spark, figures, filled):
    bins = values(
        promotions.build_lift_histogram(lifts(spark, *figures)), "bin_no", "n_values"
    )
    assert len(bins) == 60
    assert [(bin_no, count) for bin_no, count in bins if count] == filled


def test_lift_on_iqr_fence_is_not_an_outlier(spark):
    store_types = create_small_dataframe(
        spark, [(1, "A")], "store bigint, store_type string"
    )
    boxplot_stats = promotions.summarize_lift_by_store_type(
        lifts(spark, -0.21, 0.1, 0.2, 0.3, 0.6), store_types
    )
    assert values(boxplot_stats, "whisker_low", "whisker_high", "n_outliers") == [
        (0.1, 0.6, 1)
    ]


def test_missing_week_ends_below_trend_streak(spark):
    index_df = kpi.weekly_revenue_index(
        weeks(spark, 100.0, 100.0, 40.0, 20.0, None, 10.0)
    )
    assert values(
        diagnostics.find_below_trend_streaks(index_df),
        "first_week",
        "n_weeks",
        "shortfall",
    ) == [(day(14), 2, 120)]
