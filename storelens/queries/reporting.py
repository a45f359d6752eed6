"""Queries for the reporting star schema, its measures, and the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import (
    benchmarks,
    dashboard,
    forecast_errors,
    measures,
    periods,
    slices,
    star,
    tiers,
)
from storelens.operators.cleaning import filter_fact_rows
from storelens.sources.tables import read_sales, read_table, read_tables


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for all years spanned by sales and forecasts."""
    return star.dim_date(*read_tables(spark, data_dir, "store_sales", "forecasts"))


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension with each listed store's attributes and performance tier."""
    return star.dim_store(
        read_table(spark, data_dir, "stores"),
        tiers.store_tiers(read_sales(spark, data_dir)),
    )


def sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales enriched with store, date and promotion attributes."""
    return star.build_sales_star(*read_tables(spark, data_dir, "store_sales", "stores"))


def sales_measures_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core measures for every combination of year, month, store type, tier and promotion flag."""
    slice_measures_df = slices.compute_slice_measures(
        _load_store_month_aggregates(spark, data_dir)
    )
    return slice_measures_df.select(
        "sliced_by",
        *slices.SLICE_DIMENSIONS,
        *measures.ADDITIVE_MEASURES,
        *measures.RATIO_MEASURES
    )


def preset_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals, share of company revenue and selection label for each slicer preset."""
    slice_measures_df = slices.compute_slice_measures(
        _load_store_month_aggregates(spark, data_dir)
    )
    return slices.preset_measures(
        slice_measures_df, read_table(spark, data_dir, "slicer_presets")
    )


def preset_time_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each slicer preset's period sales with the prior month and prior year."""
    slice_totals_df = slices.compute_slice_totals(
        _load_store_month_aggregates(spark, data_dir)
    )
    return slices.preset_time_comparison(
        slice_totals_df, read_table(spark, data_dir, "slicer_presets")
    )


def promo_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promo sales, non-promo sales and lift for each store type."""
    return measures.build_promo_table(
        _load_facts(spark, data_dir), _load_store_types(spark, data_dir)
    )


def negative_lift_store_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of stores with negative promotion lift, per year and store type."""
    return measures.compute_negative_lift_share(
        _load_facts(spark, data_dir), _load_store_types(spark, data_dir)
    )


def revenue_index_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store-week's revenue index against the weekly average of the 28 calendar days ending that Monday."""
    return periods.compute_weekly_index(_load_facts(spark, data_dir))


def revenue_to_trailing_28d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store-week's sales as a fraction of sales in the 28 calendar days ending that Saturday."""
    return periods.compute_weekly_trailing_ratio(_load_facts(spark, data_dir))


def stores_above_below_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stores above and below their own sales trend, per week and store type."""
    return periods.count_stores_vs_trend(
        _load_facts(spark, data_dir), _load_store_types(spark, data_dir)
    )


def store_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calendar revenue index and its status band for each store and month."""
    return periods.compute_monthly_index(_load_facts(spark, data_dir))


def mom_growth_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's month-over-month growth against the previous calendar month."""
    return periods.compute_calendar_mom_growth(_load_facts(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's year-over-year growth by week, month and quarter, comparing the same calendar dates."""
    return periods.compute_yoy_growth(_load_facts(spark, data_dir))


def ytd_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's year-to-date sales at every month end with the prior year."""
    return periods.compute_ytd_growth(_load_facts(spark, data_dir))


def forecast_error_vs_all_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planners' forecast error per store and month, relative to the store's total sales."""
    return forecast_errors.compute_error_vs_all_sales(
        *read_tables(spark, data_dir, "store_sales", "forecasts")
    )


def forecast_error_vs_recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planners' forecast error per store and promotion flag, against the actuals in `forecasts`."""
    return forecast_errors.compute_error_vs_recorded(
        read_table(spark, data_dir, "forecasts")
    )


def store_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's monthly share of company revenue."""
    return benchmarks.revenue_share(read_sales(spark, data_dir))


def revenue_vs_tier_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's monthly revenue with its tier average."""
    return benchmarks.compare_revenue_to_tier(
        *read_tables(spark, data_dir, "store_sales", "stores")
    )


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five chain-level KPIs and their status bands for each month."""
    return dashboard.kpi_cards(
        *read_tables(spark, data_dir, "store_sales", "forecasts")
    )


def preset_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs and forecast bias for each slicer preset, with status bands and colours."""
    return dashboard.build_preset_cards(
        *read_tables(
            spark, data_dir, "store_sales", "stores", "forecasts", "slicer_presets"
        )
    )


def store_action_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by revenue index in the latest month, lowest first."""
    return dashboard.store_action_list(
        *read_tables(spark, data_dir, "store_sales", "stores")
    )


def store_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's sales, revenue index and promotion lift for the last twelve months."""
    return dashboard.store_detail(read_sales(spark, data_dir))


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_fact_rows(read_sales(spark, data_dir))


def _load_store_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.get_store_types(read_table(spark, data_dir, "stores"))


def _load_store_month_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return slices.build_store_month_aggregates(
        *read_tables(spark, data_dir, "store_sales", "stores")
    )
