"""Tests for cold-start forecasts for stores with a short sales history."""

import pytest
from storelens.forecasting.new_stores import forecast_new_stores
from storelens.queries import forecasts
from tests.builders import make_sale, make_dataframe, values


def test_forecasts_default_to_zero_without_training_data(spark):
    result = forecast_new_stores(
        make_dataframe(spark, [make_sale()]), make_dataframe(spark, [], "stores")
    )
    assert values(result, "seq", "naive_sales", "forecast_sales") == [(1, 0, 0)]
