"""Loads delivered CSV files into the typed tables used by the queries and the reporting model."""

from pyspark.sql import DataFrame, SparkSession

from storelens.operators.cleaning import get_latest_store_records
from storelens.operators.trends import dataset_overview
from storelens.sources.deliveries import LINE_COLUMNS, read_lines
from storelens.sources.tables import read_sales, table_path


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write `store_sales` and `stores` to a new data directory and return an overview of the valid rows.

    Fails instead of overwriting existing tables, since they may be the only copy of the data.
    """
    sales, stores = (
        read_lines(spark, input_dir, name) for name in ("sales_files", "store_files")
    )
    sales.drop(*LINE_COLUMNS).write.parquet(table_path(output_dir, "store_sales"))
    get_latest_store_records(stores).write.parquet(table_path(output_dir, "stores"))
    return dataset_overview(read_sales(spark, output_dir))
