"""Input table schemas and readers. Each table is a file or folder named `<name>.parquet` in the data folder."""

from collections.abc import Mapping, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.runtime import folders

_DELIVERED_FILES_SCHEMA = (
    "file_id bigint, file_name string, delivered_at timestamp_ntz, content string"
)

SCHEMAS = {
    "store_sales": (
        "store bigint, sales_date date, sales_amount double, customers bigint, is_open int, promo int, "
        "state_holiday string, remark string, loaded_at timestamp_ntz"
    ),
    "stores": (
        "store bigint, store_type string, assortment string, competition_distance double, site_notes string"
    ),
    "forecasts": (
        "store bigint, sales_date date, promo int, forecast_sales double, actual_sales double, "
        "issued_at timestamp_ntz"
    ),
    "planned_days": (
        "plan_id bigint, store bigint, sales_date date, is_open int, promo int, state_holiday string"
    ),
    "sales_files": _DELIVERED_FILES_SCHEMA,
    "store_files": _DELIVERED_FILES_SCHEMA,
    "slicer_presets": (
        "preset_id bigint, year_no int, month_no int, store_type string, tier string, promo int"
    ),
}

# Arrival timestamp column for each table that grows daily.
ARRIVAL_COLUMNS = {
    "store_sales": "loaded_at",
    "forecasts": "issued_at",
    "sales_files": "delivered_at",
}


class DataFolder(str):
    """A data folder path with per-table path overrides, stored in `elsewhere`."""

    elsewhere: Mapping[str, str]

    def __new__(cls, path: str, **path_overrides: str) -> "DataFolder":
        folder = super().__new__(cls, path)
        folder.elsewhere = path_overrides
        return folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, applying any override."""
    if isinstance(data_dir, DataFolder) and name in data_dir.elsewhere:
        return data_dir.elsewhere[name]
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. No file is opened until an action runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales history, before any cleaning."""
    return read_table(spark, data_dir, "store_sales")


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream files from an input table's folder, with a soft limit of `batch_bytes` per micro-batch.

    For `sales_files` and `store_files`, fall back to the CSV folder of that name if the table does not exist.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if SCHEMAS[name] != _DELIVERED_FILES_SCHEMA or folders.exists(
        spark, table_path(data_dir, name)
    ):
        return reader.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return reader.text(f"{data_dir}/{name}", wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        "_metadata.file_name",
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("delivered_at"),
        F.col("value").alias("content"),
    )


def read_with_extra_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with schema merging, keeping undeclared columns."""
    return cast_to_schema(
        spark.read.parquet(table_path(data_dir, name), mergeSchema=True), name
    )


def read_folders(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet folders, or return an empty DataFrame if `paths` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_small_dataframe(spark, [], schema)
    )


def cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast columns to a table's declared types. Invalid values become null; undeclared columns are unchanged."""
    declared_fields = [
        field for field in StructType.fromDDL(SCHEMAS[name]) if field.name in df.columns
    ]
    return df.withColumns(
        {
            field.name: F.col(field.name).try_cast(field.dataType)
            for field in declared_fields
        }
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size via Arrow. Reading from a plain list would require Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.fieldNames())
    }
    return spark.createDataFrame(pyarrow.table(columns), struct_type)
