"""Queries for the governed KPIs and their warehouse variants."""

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import forecast_errors, kpi, tiers
from storelens.sources.tables import read_sales, read_tables


def weekly_revenue_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each store's weekly sales to the mean of its previous four trading weeks."""
    return kpi.weekly_revenue_index(read_sales(spark, data_dir))


def promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales lift of promotion days over non-promotion days, per store and month."""
    return kpi.promo_lift(read_sales(spark, data_dir))


def customer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales per customer visit for each store and week."""
    return kpi.customer_conversion(read_sales(spark, data_dir))


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's sales growth relative to its previous trading month."""
    return kpi.mom_growth(read_sales(spark, data_dir))


def store_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stores to tiers using the terciles of total sales per store."""
    return tiers.store_tiers(read_sales(spark, data_dir))


def warehouse_revenue_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly revenue index on unvalidated sales, starting from each store's second week."""
    return kpi.compute_warehouse_revenue_index(read_sales(spark, data_dir))


def warehouse_promo_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotion lift on unvalidated sales, rounding the reported means."""
    return kpi.compute_warehouse_promo_lift(read_sales(spark, data_dir))


def warehouse_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth on unvalidated sales, with a row for every trading month."""
    return kpi.compute_warehouse_mom_growth(read_sales(spark, data_dir))


def store_tiers_equal_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stores to equal-sized tiers by total unvalidated sales."""
    return tiers.compute_equal_count_tiers(read_sales(spark, data_dir))


def store_tiers_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stores to equal-sized tiers for each calendar year."""
    return tiers.compute_yearly_tiers(read_sales(spark, data_dir))


def store_tiers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tiers using approximate terciles to avoid the cost of sorting all stores."""
    return tiers.compute_approximate_tiers(read_sales(spark, data_dir))


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stores by year-over-year tier transition, including stores that joined or left."""
    return tiers.tier_migration(store_tiers_yearly(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute WAPE, bias and MAPE for planner forecasts, per promotion flag."""
    return forecast_errors.compute_accuracy_by_cohort(
        *read_tables(spark, data_dir, "store_sales", "forecasts")
    )
