"""Exploratory analyses and diagnostics, computed directly from the sales history."""

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import (
    benchmarks,
    diagnostics,
    promotions,
    segmentation,
    trends,
)
from storelens.operators.star import get_store_types
from storelens.queries.kpis import mom_growth, promo_lift, weekly_revenue_index
from storelens.sources.tables import read_sales, read_table, read_tables


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean row count, store count and date range."""
    return trends.dataset_overview(read_sales(spark, data_dir))


def revenue_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank store types by revenue and report their mean daily sales."""
    return trends.revenue_by_store_type(
        *read_tables(spark, data_dir, "store_sales", "stores")
    )


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide monthly revenue, identifying the best and worst months."""
    return trends.monthly_revenue_trend(read_sales(spark, data_dir))


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand seasonality by calendar month."""
    return trends.seasonality_profile(read_sales(spark, data_dir))


def active_stores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of trading stores and store-days per month, per year and overall."""
    return trends.active_stores(read_sales(spark, data_dir))


def promo_lift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical promotion lift and the share of store-months with negative lift."""
    return promotions.summarize_lift(promo_lift(spark, data_dir))


def promo_lift_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 60-bin histogram of promotion lift."""
    return promotions.build_lift_histogram(promo_lift(spark, data_dir))


def promo_lift_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles, whiskers and outliers of promotion lift for each store type."""
    store_types = get_store_types(read_table(spark, data_dir, "stores"))
    return promotions.summarize_lift_by_store_type(
        promo_lift(spark, data_dir), store_types
    )


def promo_lift_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quartiles of promotion lift across stores."""
    return promotions.estimate_monthly_lift_quartiles(promo_lift(spark, data_dir))


def promo_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend stores for promotions based on their historical lift."""
    store_types = get_store_types(read_table(spark, data_dir, "stores"))
    return promotions.promo_targeting(promo_lift(spark, data_dir), store_types)


def tier_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly revenue, sales per customer and revenue index across the three tiers."""
    return benchmarks.tier_benchmark(read_sales(spark, data_dir))


def store_vs_type_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each store's daily sales and sales per customer against its store type."""
    return benchmarks.compare_store_to_type(
        *read_tables(spark, data_dir, "store_sales", "stores")
    )


def mom_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and dispersion of month-over-month growth across stores."""
    return trends.growth_volatility(mom_growth(spark, data_dir))


def top_stores_by_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 stores by revenue index (revenue relative to the store's own trend)."""
    return trends.top_stores_by_index(weekly_revenue_index(spark, data_dir))


def index_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean revenue index of the top 20 stores over their last 18 months."""
    return trends.index_heatmap(weekly_revenue_index(spark, data_dir))


def revenue_index_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all variants of the weekly revenue index and flag mismatches."""
    return diagnostics.reconcile_revenue_index(read_sales(spark, data_dir))


def red_week_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each store's red (underperforming) weeks as store-specific or chain-wide."""
    return diagnostics.red_week_attribution(weekly_revenue_index(spark, data_dir))


def below_trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more weeks in which a store stayed below its trend."""
    return diagnostics.find_below_trend_streaks(weekly_revenue_index(spark, data_dir))


def store_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading store's profile, segment and comparison with the segment mean."""
    profiles = segmentation.store_profiles(
        *read_tables(spark, data_dir, "store_sales", "stores")
    )
    return segmentation.segment_stores(profiles)
