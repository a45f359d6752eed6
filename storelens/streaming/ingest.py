"""Streaming ingestion of delivered sales files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.dates import month_start
from storelens.operators.cleaning import clean_rows, rejected_rows
from storelens.sources.append_table import AppendTable
from storelens.sources.csv_files import SALES_FIELDS, read_deliveries
from storelens.streaming.job import StreamJob

_FIELDS = ", ".join(f"{field.name} {field.data_type}" for field in SALES_FIELDS)
_LINE_SCHEMA = f"file_id bigint, line_no bigint, {_FIELDS}, loaded_at timestamp_ntz"


class CsvIngest(StreamJob):
    """Appends valid rows to the clean table and quarantines invalid rows with a rejection reason."""

    inputs = ("sales_files",)
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.clean = AppendTable(spark, f"{folder}/clean", _LINE_SCHEMA)
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            f"{_LINE_SCHEMA}, is_malformed boolean, reason string",
        )

    def transform(self, files: DataFrame) -> DataFrame:
        return read_deliveries(files, SALES_FIELDS)

    def store(self, batch: DataFrame, load_id: str) -> None:
        batch.persist()
        try:
            self.clean.append(clean_rows(batch), load_id)
            self.quarantine.append(rejected_rows(batch), load_id)
        finally:
            batch.unpersist()

    def result(self) -> DataFrame:
        """Return clean and rejected row counts and total clean sales per store and month."""
        is_rejected = F.col("reason").isNotNull()
        return (
            self.clean.read()
            .unionByName(self.quarantine.read(), allowMissingColumns=True)
            .groupBy("store", month_start())
            .agg(
                F.count_if(~is_rejected).alias("clean_rows"),
                F.count_if(is_rejected).alias("rejected_rows"),
                F.sum(F.when(~is_rejected, F.col("sales_amount"))).alias("clean_sales"),
            )
        )
