"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from storelens.runtime import folders
from storelens.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

_SPLIT_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning if its input splits would leave at least half the cores idle.

    Spark cannot split a row group, so a small file is often read by a single task. Larger tables are not shuffled.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    file_system, fs_path = folders.get_fs_and_path(
        spark, table_path(data_dir, "documents")
    )
    summary = file_system.getContentSummary(fs_path)
    n_splits = max(summary.getFileCount(), summary.getLength() // _SPLIT_BYTES)
    return docs.repartition(parallelism) if 2 * n_splits <= parallelism else docs
