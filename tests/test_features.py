"""Tests for forecast feature engineering."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from storelens.forecasting.features import build_forecast_features
from storelens.sources.tables import read_sales
from tests.builders import day, listing, make_sale, make_dataframe, values
from tests.comparison import assert_same_rows
from tests.recording import get_physical_plans


def test_features_do_not_leak_future_sales(spark, messy_dir):
    sales = read_sales(spark, messy_dir)
    is_before_cutoff = F.col("sales_date") < date(2016, 9, 1)
    assert_same_rows(
        build_forecast_features(sales.filter(is_before_cutoff)),
        build_forecast_features(sales).filter(is_before_cutoff),
    )


def test_calendar_features_follow_iso_weeks(spark):
    features = build_forecast_features(
        make_dataframe(
            spark, [make_sale(on=date(2021, 1, 1)), make_sale(on=date(2024, 2, 29))]
        )
    )
    assert values(features, "seq", "day_of_week", "week_of_year", "is_month_end") == [
        (1, 4, 53, 0),
        (2, 3, 9, 1),
    ]


def test_categorical_encoding_requires_exact_match(spark):
    stores = make_dataframe(
        spark,
        [listing(n, code) for n, code in enumerate(["a", "d", "A", "b ", None])],
        "stores",
    )
    features = build_forecast_features(
        make_dataframe(spark, [make_sale(store=n) for n in range(6)]),
        stores.drop("assortment"),
    )
    assert values(features, "store", "store_type_enc") == list(
        enumerate([0, 3, -1, -1, -1, -1])
    )
    assert "assortment_enc" not in features.columns


def test_12_week_rolling_mean_uses_short_frames_and_keeps_precision_after_outlier(
    spark,
):
    amounts = [1e18 if n == 20 else 100 + n * 0.37 for n in range(200)]
    features = build_forecast_features(
        make_dataframe(
            spark, [make_sale(amount, day(n)) for n, amount in enumerate(amounts)]
        )
    )
    means = [row.rolling_mean_12w for row in features.orderBy("seq").collect()]
    assert means[90:] == pytest.approx(
        [sum(amounts[n - 90 : n - 6]) / 84 for n in range(90, 200)], rel=1e-12
    )
    window_frames = re.findall(
        r"RowFrame, (-\d+), (-\d+)", get_physical_plans([features])
    )
    assert [
        int(end) - int(start) + 1 for start, end in window_frames if start != end
    ] == [28, 28]
