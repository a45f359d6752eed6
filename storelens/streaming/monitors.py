"""Quality checks on the live sales feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import continuity, quality
from storelens.operators.cleaning import has_store_and_date
from storelens.sources.keyed_table import KeyedTable
from storelens.streaming.job import StreamJob, upsert_batch


class StoreWeekRouting(StreamJob):
    """Maintains the readiness score and route of each store-week. Late-arriving rows can change a week's route."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.routes = KeyedTable(
            spark,
            f"{folder}/routes",
            "store bigint, week_start date, n_rows bigint, readiness_score double, route string",
            keys=["store", "week_start"],
            dated_by="week_start",
        )

    def transform(self, sales_df: DataFrame) -> DataFrame:
        return quality.compute_store_week_routes(sales_df)

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        upsert_batch(self.routes, batch_df, load_id)

    def result(self) -> DataFrame:
        return self.routes.read()


class DuplicateMonitor(StreamJob):
    """Counts duplicate rows and missing days per store. State is one bit per store-day and never expires."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.blocks = KeyedTable(
            spark,
            f"{folder}/day_blocks",
            "store bigint, block_start int, n_rows bigint, days bigint, first_date date, last_date date",
            keys=["store", "block_start"],
            dated_by=F.date_from_unix_date("block_start"),
        )
        self.monitor = KeyedTable(
            spark,
            f"{folder}/monitor",
            "store bigint, n_rows bigint, days_present bigint, duplicate_rows bigint, "
            "first_date date, last_date date, inner_missing_days bigint",
            keys=["store"],
        )

    def transform(self, sales_df: DataFrame) -> DataFrame:
        return continuity.day_blocks(sales_df.filter(has_store_and_date()))

    def store(self, batch_df: DataFrame, load_id: str) -> None:
        upsert_batch(self.blocks, batch_df, load_id)
        changed_df = self.blocks.written_by(load_id)
        # Update store totals by adding the changed blocks and subtracting their old values. Other blocks are not read.
        previous_df = continuity.compute_store_coverage(
            self.blocks.read(changed_df.select(self.blocks.keys), before=load_id)
        )
        store_totals_df = (
            self.monitor.read(matching=changed_df.select("store"))
            .select(previous_df.columns)
            .union(continuity.compute_store_coverage(changed_df))
            .union(
                previous_df.withColumns(
                    {name: -F.col(name) for name in ("n_rows", "days_present")}
                )
            )
            .groupBy("store")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.sum("days_present").alias("days_present"),
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
            )
        )
        expected_days = continuity.days_spanned(F.col("first_date"), F.col("last_date"))
        metrics = {
            "duplicate_rows": F.col("n_rows") - F.col("days_present"),
            "inner_missing_days": expected_days - F.col("days_present"),
        }
        self.monitor.upsert(store_totals_df.withColumns(metrics), load_id)

    def result(self) -> DataFrame:
        return self.monitor.read()
