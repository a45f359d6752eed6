"""Canonical definitions of the governed KPIs.

The warehouse variants serve reports that read the sales feed before the data quality checks. They use
the same formulas, but keep uncleaned rows and return null where the governed variant drops the row.

Sales are aggregated by store and period before any window function runs, so each window partition
has one row per week or month regardless of how often a store reports.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.arithmetic import percent_change, round_half_even
from storelens.functions.codes import when_promo
from storelens.functions.dates import month_start, week_start
from storelens.operators.cleaning import (
    clean_rows,
    filter_trading_rows,
    filter_raw_open_rows,
)

TREND_WEEKS = 4
MIN_TREND_WEEKS = 2
INDEX_DECIMALS = 3
DECIMALS = 2


def condense(sales: DataFrame) -> DataFrame:
    """Clean and pre-aggregate sales to the coarsest grain that preserves every governed KPI.

    Rows with the same store, week, month and flags are merged and dated at the start of the week-month
    overlap, with the source row count in `n_rows`. This lets a single scan of the sales feed all KPIs.
    """
    period_start = F.greatest(week_start(), month_start()).alias("sales_date")
    grouped = clean_rows(sales).groupBy(
        "store",
        period_start,
        "is_open",
        "promo",
        has_customers().alias("has_customers"),
    )
    totals = (F.sum(name).alias(name) for name in ("sales_amount", "customers"))
    return grouped.agg(*totals, F.count("*").alias("n_rows")).drop("has_customers")


def weekly_revenue_index(sales: DataFrame) -> DataFrame:
    """Divide weekly sales by the store's trailing average, making stores of different sizes comparable."""
    return with_revenue_index(weekly_sales(filter_trading_rows(sales))).dropna(
        subset="weekly_revenue_index"
    )


def compute_warehouse_revenue_index(sales: DataFrame) -> DataFrame:
    """Compute the index on raw sales, requiring only one prior week and keeping rows with a zero baseline."""
    weeks = weekly_sales(_filter_raw_dated_rows(sales))
    return with_revenue_index(weeks, min_weeks=1).dropna(subset="rolling_4wk_avg")


def promo_lift(sales: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the percentage lift in mean sales on promo days over non-promo days, per store-month.

    For pre-aggregated input from `condense`, `weight` names the column holding each row's day count.
    """
    return _compute_monthly_lift(filter_trading_rows(sales), weight).dropna(
        subset="promo_lift_pct"
    )


def compute_warehouse_promo_lift(sales: DataFrame) -> DataFrame:
    """Compute promo lift on raw sales, rounding the output means and keeping rows with a zero baseline."""
    mean_cols = ["sales_promo", "sales_no_promo"]
    rounded_means = [round_half_even(name, DECIMALS).alias(name) for name in mean_cols]
    months = _compute_monthly_lift(_filter_raw_dated_rows(sales)).dropna(
        subset=mean_cols
    )
    return months.select("store", "month_start", *rounded_means, "promo_lift_pct")


def customer_conversion(sales: DataFrame) -> DataFrame:
    """Compute sales per customer visit for each store-week, using only days with customers."""
    return (
        filter_trading_rows(sales)
        .filter(has_customers())
        .groupBy("store", week_start())
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.sum("customers").alias("total_customers"),
        )
        .transform(with_sales_per_customer)
    )


def mom_growth(sales: DataFrame) -> DataFrame:
    """Compute each store's growth over its previous trading month, even if the months are not consecutive."""
    return with_mom_growth(monthly_sales(filter_trading_rows(sales))).dropna(
        subset="mom_growth_pct"
    )


def compute_warehouse_mom_growth(sales: DataFrame) -> DataFrame:
    """Compute month-over-month growth on raw sales, keeping first months and rows with a zero baseline."""
    return with_mom_growth(monthly_sales(_filter_raw_dated_rows(sales)))


def has_customers() -> Column:
    """Return a predicate for days with customers, which count towards sales per customer."""
    return F.col("customers") > 0


def weekly_sales(sales: DataFrame) -> DataFrame:
    """Sum sales by store and week. Also supports streaming DataFrames."""
    return sales.groupBy("store", week_start()).agg(
        F.sum("sales_amount").alias("weekly_sales")
    )


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Sum sales by store and month."""
    return sales.groupBy("store", month_start()).agg(
        F.sum("sales_amount").alias("monthly_sales")
    )


def with_revenue_index(weeks: DataFrame, min_weeks: int = MIN_TREND_WEEKS) -> DataFrame:
    """Add the trailing average and revenue index to `weekly_sales`. Missing weeks are skipped, not zero-filled."""
    window = (
        Window.partitionBy("store").orderBy("week_start").rowsBetween(-TREND_WEEKS, -1)
    )
    trailing_avg = F.when(
        F.count("weekly_sales").over(window) >= min_weeks,
        F.avg("weekly_sales").over(window),
    )
    index = round_half_even(
        F.try_divide("weekly_sales", "rolling_4wk_avg"), INDEX_DECIMALS
    )
    return weeks.withColumn("rolling_4wk_avg", trailing_avg).withColumn(
        "weekly_revenue_index", index
    )


def with_sales_per_customer(totals: DataFrame) -> DataFrame:
    """Add the ratio of `total_sales` to `total_customers`. Averaging daily ratios would overweight low-traffic days."""
    ratio = round_half_even(F.try_divide("total_sales", "total_customers"), DECIMALS)
    return totals.withColumn("sales_per_customer", ratio)


def with_mom_growth(months: DataFrame) -> DataFrame:
    """Add the previous trading month's sales and month-over-month growth to `monthly_sales`."""
    prev_month_sales = F.lag("monthly_sales").over(
        Window.partitionBy("store").orderBy("month_start")
    )
    growth = round_half_even(
        percent_change("monthly_sales", "prev_month_sales"), DECIMALS
    )
    return months.withColumn("prev_month_sales", prev_month_sales).withColumn(
        "mom_growth_pct", growth
    )


def _compute_monthly_lift(sales: DataFrame, weight: str | None = None) -> DataFrame:
    def mean_sales(flag: int) -> Column:
        return (
            F.sum(when_promo(flag)) / F.sum(when_promo(flag, weight))
            if weight
            else F.avg(when_promo(flag))
        )

    lift = round_half_even(percent_change("sales_promo", "sales_no_promo"), DECIMALS)
    return (
        sales.groupBy("store", month_start())
        .agg(mean_sales(0).alias("sales_no_promo"), mean_sales(1).alias("sales_promo"))
        .withColumn("promo_lift_pct", lift)
    )


def _filter_raw_dated_rows(sales: DataFrame) -> DataFrame:
    return filter_raw_open_rows(sales).filter(F.col("sales_date").isNotNull())
