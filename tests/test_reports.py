"""Test report queries on a retail dataset small enough to verify by hand.

Three stores have sales on each Monday of January 2023 (five), January 2024 (five) and February 2024 (four).
Daily sales are constant per store and month, except on 5 February 2024, the only promotion day.

    store  type  January 2023  January 2024  February 2024  promotion day  total  tier
    1      a     100           100           100            200            1500   bottom
    2      a     400           200           100             50            3350   mid
    3      b     200           400           600            600            5400   top
"""

from datetime import date
from statistics import stdev

import pytest

from storelens.queries.catalog import all_queries
from tests.builders import (
    SALES_HEADER,
    day,
    make_delivered_files,
    forecast,
    listing,
    make_sale,
    values,
    write_data_folder,
)

LAST_YEAR = date(2023, 1, 1)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
PROMOTION_DATE = date(2024, 2, 5)
DAILY_SALES = {1: (100, 100, 100, 200), 2: (400, 200, 100, 50), 3: (200, 400, 600, 600)}
PRESETS = [
    {"preset_id": 1},
    {"preset_id": 2, "year_no": 2024, "month_no": 2, "store_type": "a"},
    {"preset_id": 3, "month_no": 1, "tier": "Top Tier", "promo": 0},
    {"preset_id": 4, "year_no": 2030},
    {"preset_id": 5, "store_type": "Z"},
]


@pytest.fixture(scope="module")
def chain(tmp_path_factory):
    sales = []
    for store, (last_year, january, february, promo_sales) in DAILY_SALES.items():
        sales += [make_sale(last_year, day(7 * n - 364), store) for n in range(5)]
        sales += [make_sale(january, day(7 * n), store) for n in range(5)]
        sales += [
            make_sale(promo_sales, PROMOTION_DATE, store, promo=1),
            *(make_sale(february, day(7 * n), store) for n in (6, 7, 8)),
        ]
    return write_data_folder(
        tmp_path_factory.mktemp("chain"),
        store_sales=sales,
        stores=[listing(1), listing(2), listing(3, "b")],
        forecasts=[
            forecast(160, PROMOTION_DATE, 1),
            forecast(70, PROMOTION_DATE, 2),
            forecast(600, PROMOTION_DATE, 3),
        ],
        slicer_presets=PRESETS,
    )


@pytest.fixture
def check(spark, chain):
    def assert_query_result(query_name, columns, expected, where="true", folder=chain):
        actual = values(
            all_queries()[query_name](spark, folder).filter(where), *columns.split()
        )
        rounded = [
            [round(cell, 6) if isinstance(cell, float) else cell for cell in row]
            for row in actual + expected
        ]
        assert rounded[: len(actual)] == rounded[len(actual) :]

    return assert_query_result


def test_kpi_cards(check):
    # February sales total 3250 over four weeks, which match the 28-day window ending on its last Monday.
    expected = [
        ("promo_lift", 6.25, "AMBER"),
        ("revenue_index", 1, "AMBER"),
        ("sales_ytd", 6750, None),
        ("wape", 100 * 60 / 850, "GREEN"),
        ("yoy_growth", 100 * 3250 / 3500, "GREEN"),
    ]
    check(
        "kpi_cards",
        "card card_value card_status",
        expected,
        "month_start = '2024-02-01'",
    )


def test_preset_kpi_cards(check):
    green, amber, red, no_status = (
        ("GREEN", "#1A7A4A"),
        ("AMBER", "#E59B1C"),
        ("RED", "#B03A2E"),
        (None, None),
    )
    cards = {
        "bias": [(-100 * 20 / 850, *green), (-8, *amber), (None, *no_status)],
        "promo_lift": [
            (100 * (850 / (9400 / 13) - 1), *green),
            (25, *green),
            (None, *no_status),
        ],
        "revenue_index": [
            (10_250 / 14 / 812.5, *amber),
            (1, *amber),
            (300 / 400, *red),
        ],
        "sales_ytd": [(6750, *no_status), (2350, *no_status), (2000, *no_status)],
        "wape": [(100 * 60 / 850, *green), (24, *amber), (None, *no_status)],
        "yoy_growth": [(100 * 3250 / 3500, *green), (-6, *red), (100, *green)],
    }
    expected = [
        (n + 1, card, *[*metrics, *[(None,) * 3] * 2][n])
        for n in range(5)
        for card, metrics in cards.items()
    ]
    check(
        "preset_kpi_cards", "preset_id card card_value card_status card_color", expected
    )


def test_preset_measures(check):
    expected = [
        (1, "All Years | All Types", 10_250, 42, 3, 100),
        (2, "2024 | A", 850, 8, 2, 100 * 850 / 3250),
        (3, "All Years | All Types", 3000, 10, 1, 100 * 3000 / 7000),
        (4, "2030 | All Types", None, 0, 0, None),
        (5, "All Years | Z", None, 0, 0, None),
    ]
    check(
        "preset_measures",
        "preset_id selection_label total_sales open_days n_stores revenue_share_pct",
        expected,
    )


def test_preset_time_comparison(check):
    columns = "preset_id period_sales prior_month_sales sales_ytd prior_year_sales ytd_prior_year mom_growth_pct"
    check(
        "preset_time_comparison",
        columns,
        [(2, 850, 1500, 2350, None, 2500, -100 * 650 / 1500), (4, *[None] * 6)],
    )


def test_store_action_list(check):
    expected = [
        (1, 1, "Bottom Tier", 500, 1, 0),
        (2, 2, "Mid Tier", 350, 1, -65),
        (3, 3, "Top Tier", 2400, 1, 20),
    ]
    check(
        "store_action_list",
        "rank_no store tier monthly_sales revenue_index mom_growth_pct",
        expected,
    )


def test_store_detail(check):
    expected = [(date(2023, month, 1), None, None, None) for month in range(3, 13)]
    expected += [(JANUARY, 1000, 1, None), (FEBRUARY, 350, 1, -50)]
    check(
        "store_detail",
        "month_start monthly_sales revenue_index promo_lift_pct",
        expected,
        "store = 2",
    )


def test_store_month_matrix(check, tmp_path):
    # The 28-day window ending on 26 February starts on 30 January. The closed day adds a third week to February.
    sales = [
        make_sale(400, day(29)),
        make_sale(200, day(35)),
        make_sale(0, day(42), is_open=0),
        make_sale(100, day(57)),
    ]
    expected = [(JANUARY, 400, None, None, None), (FEBRUARY, 100, 150, 2 / 3, "RED")]
    columns = "month_start avg_weekly_sales rolling_4wk_avg revenue_index index_status"
    check(
        "store_month_matrix",
        columns,
        expected,
        folder=write_data_folder(tmp_path, store_sales=sales),
    )


def test_yearly_tiers_and_tier_migration(check):
    yearly_tiers = [(2023, 1, 500, 1), (2023, 2, 2000, 3), (2023, 3, 1000, 2)]
    yearly_tiers += [(2024, 1, 1000, 1), (2024, 2, 1350, 2), (2024, 3, 4400, 3)]
    check("store_tiers_yearly", "year_no store annual_sales tier_rank", yearly_tiers)
    transitions = [
        ("Bottom Tier", "Bottom Tier"),
        ("Mid Tier", "Top Tier"),
        ("Top Tier", "Mid Tier"),
    ]
    check(
        "tier_migration",
        "from_tier to_tier year_no n_stores",
        [(*transition, 2024, 1) for transition in transitions],
    )


def test_revenue_vs_tier_avg(check, tmp_path):
    amounts = dict(enumerate([10, 30, 100, 300, 1000, 1000]))
    sales = [make_sale(amount, store=store) for store, amount in amounts.items()]
    stores = [*map(listing, [0, 1, 2, 4, 5])]
    expected = [(0, 20, -50), (1, 20, 50), (2, 100, 0), (4, 1000, 0), (5, 1000, 0)]
    data_dir = write_data_folder(tmp_path, store_sales=sales, stores=stores)
    check(
        "revenue_vs_tier_avg",
        "store tier_avg_sales vs_tier_pct",
        expected,
        folder=data_dir,
    )


def test_store_vs_type_benchmark(check):
    expected = [
        (1, "A", 1500 / 14, 4850 / 28, 2),
        (2, "A", 3350 / 14, 4850 / 28, 1),
        (3, "B", 5400 / 14, 5400 / 14, 1),
    ]
    check(
        "store_vs_type_benchmark",
        "store store_type avg_daily_sales type_avg_daily_sales rank_in_type",
        expected,
    )


def test_revenue_index_reconciliation(check):
    # After a year without sales, the governed trend still uses January 2023. The calendar trend uses only this week.
    expected = [
        (1, 1, 1, 4, 1, True),
        (2, 0.5, 0.5, 4, 1, True),
        (3, 2, 2, 4, 1, False),
    ]
    columns = (
        "store governed_index sql_index calendar_index trailing_ratio bands_differ"
    )
    check(
        "revenue_index_reconciliation", columns, expected, "week_start = '2024-01-01'"
    )


def test_red_week_attribution(check):
    expected = [
        (PROMOTION_DATE, 2, 0.25, 1, "store"),
        (day(42), 1, 0.8, 2, "chain"),
        (day(42), 2, 0.615, 2, "chain"),
    ]
    columns = "week_start store weekly_revenue_index week_red_stores cause"
    check(
        "red_week_attribution",
        columns,
        expected,
        "week_start IN (DATE '2024-02-05', DATE '2024-02-12')",
    )


def test_promo_targeting_and_negative_lift(check):
    expected = [(1, 1, 0, 100, True), (2, 1, 1, -50, False), (3, 1, 0, 0, False)]
    check(
        "promo_targeting",
        "store n_months negative_months median_lift_pct is_target",
        expected,
    )
    expected = [
        (2023, "A", 2, 0),
        (2023, "B", 1, 0),
        (2024, "A", 2, 50),
        (2024, "B", 1, 0),
    ]
    check(
        "negative_lift_store_share",
        "year_no store_type n_stores negative_share_pct",
        expected,
    )


def test_mom_volatility(check):
    january_std = stdev([0, -50, 100])
    february_std = stdev([0, -65, 20])
    overall_avg = (50 / 3 - 15) / 2
    expected = [
        (JANUARY, 50 / 3, january_std, overall_avg, january_std),
        (FEBRUARY, -15, february_std, overall_avg, january_std),
    ]
    check(
        "mom_volatility",
        "month_start avg_growth_pct std_growth_pct overall_avg_pct max_std_pct",
        expected,
    )


def test_seasonality_and_monthly_trend(check):
    annual_avg = (3500 / 15 + 3250 / 12) / 2
    expected = [
        (1, "Jan", 3500 / 15 / annual_avg, False, True),
        (2, "Feb", 3250 / 12 / annual_avg, True, False),
    ]
    check(
        "seasonality_profile",
        "month_no month_name seasonal_index is_peak is_trough",
        expected,
    )
    expected = [
        (LAST_YEAR, 3500, False, True),
        (JANUARY, 3500, False, False),
        (FEBRUARY, 3250, True, False),
    ]
    check(
        "monthly_revenue_trend", "month_start total_revenue is_peak is_trough", expected
    )


def test_stores_above_below_trend(check):
    # Weekly sales vs. trend per store: 200 vs. 125, 50 vs. 162.5, and 600 vs. 450.
    columns = "store_type n_stores stores_above stores_below"
    expected = [("A", 2, 1, 1), ("B", 1, 1, 0)]
    check("stores_above_below_trend", columns, expected, "week_start = '2024-02-05'")


def test_forecast_gain_over_baseline_and_volatility_vs_error(check, tmp_path):
    # Thirteen days with sales of 100 produce a baseline of 100 for the fourteenth day, 1 February.
    sales = [
        make_sale(100 if n < 31 else 200 * store, day(n), store)
        for n in range(18, 32)
        for store in (1, 2)
    ]
    forecasts = [
        forecast(175, day(31)),
        forecast(500, day(31), issued_at=forecast()["issued_at"]),
    ]
    data_dir = write_data_folder(tmp_path, store_sales=sales, forecasts=forecasts)
    columns = "store n_rows baseline_wape_pct planner_wape_pct wape_reduction_pct"
    check(
        "forecast_gain_over_baseline", columns, [(1, 1, 50, 12.5, 75)], folder=data_dir
    )
    columns = "month_start std_growth_pct volatility_rank n_scored baseline_wape_pct baseline_bias_pct"
    expected = [(FEBRUARY, stdev([-84.62, -69.23]), 1, 2, 200 / 3, -200 / 3)]
    check("volatility_vs_forecast_error", columns, expected, folder=data_dir)


def test_dq_file_routing(check, tmp_path):
    # Synthetic files: fully valid, one null in six values, one malformed line out of two, and header only.
    bodies = [
        "1,2024-01-01,5,1,1,0,0",
        "1,2024-01-01,5,,1,0,0",
        "1,2024-01-01,5,1,1,0,0\nbroken",
        "",
    ]
    data_dir = write_data_folder(
        tmp_path,
        sales_files=make_delivered_files(
            *(f"{SALES_HEADER}\n{body}" for body in bodies)
        ),
    )
    expected = [
        (1, 0, 1, 100, "pass"),
        (2, 0, 0, 83.33, "review"),
        (3, 1, 1, 50, "block"),
        (4, 0, 0, None, "block"),
    ]
    check(
        "dq_file_routing",
        "file_id malformed_rows clean_rows readiness_score route",
        expected,
        folder=data_dir,
    )
