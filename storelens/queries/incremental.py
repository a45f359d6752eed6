"""Streaming and upsert jobs, backfilled from historical data in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.runtime.staging import new_scratch_path
from storelens.sources.tables import read_sales
from storelens.streaming.ingest import CsvIngest
from storelens.streaming.live_kpis import ForecastAccuracy, WeeklyRevenueIndex
from storelens.streaming.merges import CurrentForecasts, MonthlyGrowth, StoreDays
from storelens.streaming.monitors import DuplicateMonitor, StoreWeekRouting
from storelens.streaming.replay import split_into_loads, replay


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all delivered sales files and return loaded and rejected row counts per store-month."""
    return replay(CsvIngest(spark, new_scratch_path(spark, "ingest")), data_dir)


def stream_store_week_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sales and return the final store-week routing table."""
    return replay(StoreWeekRouting(spark, new_scratch_path(spark, "routing")), data_dir)


def stream_duplicate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sales and return counts of duplicate rows and missing days per store."""
    return replay(
        DuplicateMonitor(spark, new_scratch_path(spark, "duplicates")), data_dir
    )


def stream_weekly_revenue_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sales and return the weekly revenue index with its status band."""
    return replay(WeeklyRevenueIndex(spark, new_scratch_path(spark, "index")), data_dir)


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all sales and forecasts and return monthly forecast accuracy."""
    return replay(
        ForecastAccuracy(spark, new_scratch_path(spark, "accuracy")), data_dir
    )


def store_day_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sales in batches and return the latest valid record for each store-day."""
    table = StoreDays(spark, new_scratch_path(spark, "store-days"))
    for batch_id, batch_df in split_into_loads(spark, data_dir, "store_sales").items():
        table.merge(batch_df, batch_id)
    return table.read()


def forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert forecasts in batches and return the most recently issued forecast for each store-day."""
    table = CurrentForecasts(spark, new_scratch_path(spark, "current-forecasts"))
    for batch_id, batch_df in split_into_loads(spark, data_dir, "forecasts").items():
        table.merge(batch_df, batch_id)
    return table.read()


def incremental_kpi_refresh(
    spark: SparkSession, data_dir: str, published_at: str = "2015-06-02"
) -> DataFrame:
    """Return restatements of published monthly growth caused by rows arriving at or after `published_at`."""
    sales_df = read_sales(spark, data_dir)
    was_published = F.col("loaded_at").isNull() | (
        F.col("loaded_at") < F.lit(published_at).cast("timestamp_ntz")
    )
    table = MonthlyGrowth(spark, new_scratch_path(spark, "growth"))
    table.merge(sales_df.filter(was_published), "published")
    table.merge(sales_df.filter(~was_published), "late")
    return table.restatements(since="published")
