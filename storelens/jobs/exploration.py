"""Publishes the tables for the exploratory charts, built from the clean table and the KPI tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.jobs.gate import read_clean_table
from storelens.jobs.kpis import read_kpi_tables
from storelens.operators import benchmarks, promotions, trends
from storelens.operators.star import get_store_types
from storelens.sources.sinks import write_tables


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Publish all analysis tables and return a single-row summary of key findings."""
    return summarise_findings(
        write_tables(build_analyses(spark, input_dir), output_dir)
    )


def build_analyses(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Return lazy analysis DataFrames by name. Store-type analyses are skipped if there is no `store_type` column."""
    clean_df = read_clean_table(spark, input_dir)
    kpi_tables = read_kpi_tables(spark, input_dir)
    index_df = kpi_tables["weekly_revenue_index"]
    lift_df = kpi_tables["promo_lift"]
    tables = {
        "dataset_overview": trends.dataset_overview(clean_df),
        "monthly_revenue_trend": trends.monthly_revenue_trend(clean_df),
        "seasonality_profile": trends.seasonality_profile(clean_df),
        "promo_lift_summary": promotions.summarize_lift(lift_df),
        "promo_lift_histogram": promotions.build_lift_histogram(lift_df),
        "tier_benchmark": benchmarks.tier_benchmark_from_kpis(
            kpi_tables["store_tiers"], kpi_tables["customer_conversion"], index_df
        ),
        "mom_volatility": trends.growth_volatility(kpi_tables["mom_growth"]),
        "top_stores_by_index": trends.top_stores_by_index(index_df),
        "index_heatmap": trends.index_heatmap(index_df),
    }
    if "store_type" in clean_df.columns:
        tables["revenue_by_store_type"] = trends.revenue_by_store_type(clean_df)
        tables["promo_lift_by_store_type"] = promotions.summarize_lift_by_store_type(
            lift_df, get_store_types(clean_df).distinct()
        )
    return tables


def summarise_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the key metrics of the published analyses. A metric is null if its table is empty or missing."""

    def get_metric(
        table_name: str, column: str, condition: Column | None = None
    ) -> Column:
        if table_name not in tables:
            return F.lit(None).cast("string")
        df = (
            tables[table_name]
            if condition is None
            else tables[table_name].filter(condition)
        )
        return df.select(F.max(column)).scalar()

    is_top_ranked = F.col("rank_no") == 1
    return tables["dataset_overview"].withColumns(
        {
            "top_store_type": get_metric(
                "revenue_by_store_type", "store_type", is_top_ranked
            ),
            "peak_month": get_metric(
                "monthly_revenue_trend", "month_start", F.col("is_peak")
            ),
            "trough_month": get_metric(
                "monthly_revenue_trend", "month_start", F.col("is_trough")
            ),
            "median_lift_pct": get_metric("promo_lift_summary", "median_lift_pct"),
            "negative_lift_pct": get_metric("promo_lift_summary", "negative_lift_pct"),
            "overall_avg_pct": get_metric("mom_volatility", "overall_avg_pct"),
            "max_std_pct": get_metric("mom_volatility", "max_std_pct"),
            "top_index_store": get_metric(
                "top_stores_by_index", "store", is_top_ranked
            ),
        }
    )
