"""Queries for file ingestion, data quality checks and sales cleaning."""

from pyspark.sql import DataFrame, SparkSession

from storelens.jobs import gate
from storelens.operators import cleaning, continuity, quality
from storelens.runtime.staging import new_scratch_path
from storelens.sources.deliveries import read_lines
from storelens.sources.tables import read_sales, read_table, read_with_extra_columns


def read_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered sales files into typed rows. Malformed lines are flagged, not dropped."""
    return read_lines(spark, data_dir, "sales_files").drop("loaded_at")


def read_store_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered store files into typed rows, preserving quoted free text."""
    return read_lines(spark, data_dir, "store_files").drop("loaded_at")


def current_store_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's latest record and record count. Duplicates fan out sales rows in the quality gate join."""
    return cleaning.get_latest_store_records(read_lines(spark, data_dir, "store_files"))


def clean_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean sales table with store attributes and calendar keys, then read it back."""
    sales_df, stores_df = (
        read_with_extra_columns(spark, data_dir, name)
        for name in ("store_sales", "stores")
    )
    return gate.publish_clean_table(
        sales_df, new_scratch_path(spark, "gate"), stores=stores_df
    )


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality report and gate status for the full sales history, as saved to JSON."""
    return gate.publish_report(
        read_sales(spark, data_dir), new_scratch_path(spark, "gate")
    )


def dq_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each required column to show which ones lower the readiness score."""
    return quality.compute_null_rates(read_sales(spark, data_dir))


def dq_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the rows rejected by cleaning, each with the first validation rule it fails."""
    sales_df = read_sales(spark, data_dir).select(
        *quality.REQUIRED_COLUMNS, "loaded_at"
    )
    return gate.publish_quarantine(sales_df, new_scratch_path(spark, "gate"))


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store-days with duplicate records and count their distinct versions."""
    return continuity.duplicates(read_sales(spark, data_dir))


def dq_date_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's missing days within the overall date range."""
    return continuity.date_continuity(read_sales(spark, data_dir))


def dq_missing_date_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive missing dates that each store needs to backfill."""
    return continuity.find_missing_date_runs(read_sales(spark, data_dir))


def dq_store_week_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each store-week's rows to the pass, review or block output and return its score and route."""
    return gate.publish_routing(
        read_sales(spark, data_dir), new_scratch_path(spark, "gate")
    )


def dq_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivered sales file's quality score and route so it can be assessed before loading."""
    files_df = read_table(spark, data_dir, "sales_files")
    return quality.compute_file_routes(
        files_df, read_lines(spark, data_dir, "sales_files")
    )
