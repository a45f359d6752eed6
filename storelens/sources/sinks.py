"""Output writers. Each reads back and returns its output, so downstream steps use the data actually stored."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from storelens.runtime import folders
from storelens.runtime.concurrency import map_concurrently
from storelens.runtime.session import session_settings

logger = logging.getLogger(__name__)

# Always remove stale partitions and write a success marker, regardless of cluster defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# One open writer per partition lets a task skip sorting. Spark falls back to sorting above this limit.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that overwrites the entire target and writes a success marker on completion."""
    return df.write.mode("overwrite").options(**_WRITE_OPTIONS)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table."""
    logger.info("Writing %s.", path)
    with session_settings(df.sparkSession, _UNSORTED_WRITE if partition_by else {}):
        create_overwrite_writer(df).parquet(
            path, partitionBy=list(partition_by) or None
        )
    if partition_by and not folders.glob_paths(
        df.sparkSession, f"{path}/{partition_by[0]}=*"
    ):
        # An empty partitioned write produces no data files, so write one for readers to infer the schema from.
        create_overwrite_writer(df.limit(0)).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(df.columns) if partition_by else written_df


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite independent tables concurrently, each at `<output_dir>/<name>`."""
    return map_concurrently(
        lambda name: write_table(tables[name], f"{output_dir}/{name}"), tables
    )


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a JSON Lines dataset. Nulls are written explicitly, so every record has the same fields."""
    logger.info("Writing %s.", path)
    create_overwrite_writer(df).json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)
