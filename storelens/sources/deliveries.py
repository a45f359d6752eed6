"""Read CSV deliveries from a data folder, stored as either a table of file contents or a folder of raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.runtime import folders
from storelens.sources import csv_files
from storelens.sources.tables import read_table, table_path

FIELDS_BY_SOURCE = {
    "sales_files": csv_files.SALES_FIELDS,
    "store_files": csv_files.STORE_FIELDS,
}
LINE_COLUMNS = ("file_id", "line_no", "is_malformed")


def read_lines(
    spark: SparkSession, data_dir: str, name: str, keep_extras: bool = False
) -> DataFrame:
    """Read `sales_files` or `store_files` as typed rows, including `LINE_COLUMNS` and `loaded_at`."""
    path = _resolve_source_path(spark, data_dir, name)
    if path == table_path(data_dir, name):
        return csv_files.read_deliveries(
            read_table(spark, data_dir, name), FIELDS_BY_SOURCE[name], keep_extras
        )
    return csv_files.read_folder(spark, path, FIELDS_BY_SOURCE[name], keep_extras)


def compute_fingerprint(spark: SparkSession, data_dir: str) -> int | None:
    """Hash file metadata to detect added, removed or replaced deliveries without reading file contents."""
    paths = [_resolve_source_path(spark, data_dir, name) for name in FIELDS_BY_SOURCE]
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def _resolve_source_path(spark: SparkSession, data_dir: str, name: str) -> str:
    parquet_path = table_path(data_dir, name)
    return parquet_path if folders.exists(spark, parquet_path) else f"{data_dir}/{name}"
