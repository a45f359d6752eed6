"""Weekly revenue index diagnostics: reconciliation, attribution of below-trend weeks and streak detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import bands
from storelens.operators import kpi, periods
from storelens.operators.cleaning import filter_trading_rows


def reconcile_revenue_index(sales: DataFrame) -> DataFrame:
    """Compare the four index variants per store-week and flag weeks where their status bands differ."""
    cleaned_indexes = kpi.with_revenue_index(
        periods.compute_weekly_measures(filter_trading_rows(sales))
    ).select(
        "store",
        "week_start",
        F.col("weekly_revenue_index").alias("governed_index"),
        F.col("revenue_index").alias("calendar_index"),
        F.col("revenue_ratio").alias("trailing_ratio"),
    )
    warehouse_index = kpi.compute_warehouse_revenue_index(
        sales.filter(F.col("store").isNotNull())
    ).select("store", "week_start", F.col("weekly_revenue_index").alias("sql_index"))
    index_cols = ("governed_index", "sql_index", "calendar_index")
    statuses = [bands.index_status(name) for name in index_cols]
    bands_differ = ~F.least(*statuses).eqNullSafe(F.greatest(*statuses))
    return cleaned_indexes.join(
        warehouse_index, ["store", "week_start"], "full"
    ).select(
        "store",
        "week_start",
        *index_cols,
        "trailing_ratio",
        bands_differ.alias("bands_differ")
    )


def red_week_attribution(weekly_index: DataFrame) -> DataFrame:
    """Attribute each below-trend store-week to 'chain' if most stores were below trend that week, else to 'store'."""
    # Safe to broadcast: one row per calendar week, regardless of the number of stores.
    weekly_counts = weekly_index.groupBy("week_start").agg(
        F.count("*").alias("week_stores"),
        F.count_if(_is_below_trend()).alias("week_red_stores"),
    )
    cause = F.when(
        2 * F.col("week_red_stores") > F.col("week_stores"), "chain"
    ).otherwise("store")
    return (
        weekly_index.filter(_is_below_trend())
        .join(F.broadcast(weekly_counts), "week_start")
        .select(
            "store",
            "week_start",
            "weekly_revenue_index",
            "week_stores",
            "week_red_stores",
            cause.alias("cause"),
        )
    )


def find_below_trend_streaks(weekly_index: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Find runs of at least `min_weeks` consecutive below-trend weeks and their sales shortfall against trend."""
    # Gaps and islands: subtracting `row_number` weeks gives consecutive weeks the same grouping key.
    row_number = F.row_number().over(Window.partitionBy("store").orderBy("week_start"))
    return (
        weekly_index.filter(_is_below_trend())
        .withColumn("streak", F.date_sub("week_start", 7 * row_number))
        .groupBy("store", "streak")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count("*").alias("n_weeks"),
            F.min("weekly_revenue_index").alias("min_index"),
            F.sum(F.col("rolling_4wk_avg") - F.col("weekly_sales")).alias("shortfall"),
        )
        .filter(F.col("n_weeks") >= min_weeks)
        .drop("streak")
    )


def _is_below_trend() -> Column:
    return F.col("weekly_revenue_index") < bands.BELOW_TREND_THRESHOLD
