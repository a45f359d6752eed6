"""Forecast error metrics. The variants differ in which sales they use as actuals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import accuracy, bands
from storelens.functions.arithmetic import (
    nan_to_null,
    percent,
    percent_change,
    round_half_even,
)
from storelens.functions.dates import month_start
from storelens.operators.cleaning import (
    filter_fact_rows,
    filter_raw_open_rows,
    filter_valid_forecasts,
)
from storelens.operators.kpi import DECIMALS
from storelens.operators.measures import when_open
from storelens.plans.pairing import STORE_DAY, date_span, paired_errors
from storelens.runtime.staging import stage


def paired_wape() -> Column:
    """Aggregate `paired_errors` rows into WAPE: total absolute error as a percentage of paired sales."""
    return percent(F.sum("abs_error"), F.sum("paired_sales"))


def paired_bias() -> Column:
    """Aggregate `paired_errors` rows into bias: total signed error as a percentage of paired sales."""
    return percent(F.sum("signed_error"), F.sum("paired_sales"))


def compute_accuracy_by_cohort(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute the governed accuracy KPI by actual promo flag, pairing raw open-day sales with all their forecasts."""
    normalized_forecasts = forecasts.withColumn(
        "forecast_sales", nan_to_null("forecast_sales")
    )
    relative_error_sum = F.sum(F.try_divide("abs_error", "sales_amount"))
    n_relative_errors = F.sum(F.when(F.col("sales_amount") != 0, F.col("n_errors")))
    return (
        paired_errors(filter_raw_open_rows(sales), normalized_forecasts)
        .groupBy("promo")
        .agg(
            F.sum("n_pairs").alias("n_rows"),
            round_half_even(paired_wape(), DECIMALS).alias("wape_pct"),
            round_half_even(paired_bias(), DECIMALS).alias("bias_pct"),
            round_half_even(
                percent(relative_error_sum, n_relative_errors), DECIMALS
            ).alias("mape_pct"),
        )
    )


def compute_error_vs_all_sales(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute forecast error per store-month relative to all open-day sales, including days without a forecast."""
    forecasts = filter_valid_forecasts(forecasts)
    start_date, end_date = date_span(forecasts)
    in_forecast_months = (F.col("sales_date") >= month_start(start_date)) & (
        F.col("sales_date") <= F.last_day(end_date)
    )
    daily_sales = stage(
        filter_fact_rows(sales)
        .filter(in_forecast_months)
        .groupBy(*STORE_DAY)
        .agg(
            F.sum("sales_amount").alias("actual"),
            F.sum(when_open()).alias("open_sales"),
        ),
        "daily-sales",
    )
    abs_error = accuracy.absolute_error(
        F.coalesce("actual", F.lit(0.0)), "forecast_sales"
    )
    errors = (
        forecasts.join(daily_sales, list(STORE_DAY), "left")
        .groupBy("store", month_start())
        .agg(
            F.sum("forecast_sales").alias("total_forecast"),
            F.sum(abs_error).alias("abs_error"),
        )
    )
    monthly_sales = daily_sales.groupBy("store", month_start()).agg(
        F.sum("open_sales").alias("total_sales")
    )
    return (
        errors.join(monthly_sales, ["store", "month_start"], "left")
        .withColumns(_error_rates("total_sales"))
        .withColumn("wape_status", bands.wape_status("wape_pct"))
    )


def compute_error_vs_recorded(
    forecasts: DataFrame, by: Sequence[str] = ("store", "promo")
) -> DataFrame:
    """Compute error against the actuals in the forecast table, with an on-target flag and status bands."""
    sales_cols = ["forecast_sales", "actual_sales"]
    return (
        forecasts.dropna(subset=["store", *sales_cols])
        .groupBy(*by)
        .agg(
            F.sum("forecast_sales").alias("total_forecast"),
            F.sum("actual_sales").alias("total_actual"),
            F.sum(accuracy.absolute_error("actual_sales", "forecast_sales")).alias(
                "abs_error"
            ),
        )
        .withColumns(_error_rates("total_actual"))
        .withColumns(
            {
                "wape_on_target": (F.col("wape_pct") <= accuracy.WAPE_TARGET).cast(
                    "int"
                ),
                "wape_status": bands.wape_card_status("wape_pct"),
                "bias_status": bands.bias_card_status("bias_pct"),
            }
        )
    )


def _error_rates(actual_col: str) -> dict[str, Column]:
    return {
        "wape_pct": percent("abs_error", actual_col),
        "bias_pct": percent_change("total_forecast", actual_col),
    }
