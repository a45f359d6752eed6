"""Tables maintained by incremental merges. Merges are idempotent per load ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.arithmetic import nan_to_null
from storelens.operators import kpi
from storelens.operators.cleaning import (
    filter_fact_rows,
    filter_trading_rows,
    filter_valid_forecasts,
)
from storelens.plans.pairing import STORE_DAY
from storelens.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from storelens.sources.tables import SCHEMAS
from storelens.streaming.series import StoreSeries


class StoreDays(KeyedTable):
    """Sales deduplicated to their declared grain of one row per store and day, keeping the latest valid record."""

    _PRECEDENCE = ("loaded_at", "sales_amount", "customers", "is_open", "promo")

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "store bigint, sales_date date, sales_amount double, customers bigint, is_open int, promo int, "
            "loaded_at timestamp_ntz, n_reports bigint"
        )
        super().__init__(spark, path, schema, STORE_DAY, dated_by="sales_date")

    def merge(self, sales: DataFrame, load_id: str) -> None:
        """Merge a batch of sales rows. Batches may arrive out of order."""
        latest_record = F.max(F.struct(*self._PRECEDENCE)).withField(
            "n_reports", F.sum("n_reports")
        )
        self.fold_in(
            filter_fact_rows(sales).withColumn("n_reports", F.lit(1)),
            latest_record,
            load_id,
        )


class CurrentForecasts(KeyedTable):
    """The most recently issued valid forecast for each store and day."""

    _PRECEDENCE = ("issued_at", "forecast_sales", "promo", "actual_sales")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, SCHEMAS["forecasts"], STORE_DAY, dated_by="sales_date"
        )

    def merge(self, forecasts: DataFrame, load_id: str) -> None:
        """Merge a batch of forecasts. Batches may arrive out of order."""
        valid_forecasts = filter_valid_forecasts(forecasts).withColumn(
            "actual_sales", nan_to_null("actual_sales")
        )
        self.fold_in(valid_forecasts, F.max(F.struct(*self._PRECEDENCE)), load_id)


class MonthlyGrowth(KeyedTable):
    """Month-over-month growth, updated incrementally from stored monthly totals without reprocessing earlier loads."""

    def __init__(self, spark: SparkSession, folder: str):
        totals_schema = "store bigint, month_start date, monthly_sales double"
        schema = f"{totals_schema}, prev_month_sales double, mom_growth_pct double"
        super().__init__(
            spark,
            f"{folder}/mom_growth",
            schema,
            ["store", "month_start"],
            dated_by="month_start",
        )
        self.totals = StoreSeries(
            spark, f"{folder}/monthly_sales", totals_schema, "month_start"
        )

    def merge(self, sales: DataFrame, load_id: str) -> None:
        """Merge a batch of sales rows. If interrupted between the two writes, a retry performs only the second.

        A late row restates its own month and the next. If it adds a month with zero sales, the next
        month's growth becomes undefined and that row is deleted.
        """
        batch_totals = kpi.monthly_sales(filter_trading_rows(sales))
        existing = self.totals.read(matching=batch_totals.select(self.keys))
        totals = (
            batch_totals.unionByName(existing)
            .groupBy(self.keys)
            .agg(F.sum("monthly_sales").alias("monthly_sales"))
        )
        self.totals.upsert(totals, load_id)

        months = self.totals.around(self.totals.written_by(load_id), load_id, reach=1)
        restated = kpi.with_mom_growth(months).filter("is_affected")
        self.upsert(
            restated.withColumn(TOMBSTONE_COLUMN, F.col("mom_growth_pct").isNull()),
            load_id,
        )

    def restatements(self, since: str) -> DataFrame:
        """Compare each growth value as of load `since` with its current value and classify the change."""
        return self._compare(self.read(as_of=since), self.read()).select(
            *self.keys,
            F.col("old.mom_growth_pct").alias("old_growth_pct"),
            F.col("new.mom_growth_pct").alias("new_growth_pct"),
            "change_kind",
        )

    def _compare(self, before: DataFrame, after: DataFrame) -> DataFrame:
        metrics = F.struct("monthly_sales", "prev_month_sales", "mom_growth_pct")
        old, new = F.col("old"), F.col("new")
        change_kind = (
            F.when(old.isNull(), "inserted")
            .when(new.isNull(), "deleted")
            .when(old != new, "updated")
        )
        return (
            before.select(*self.keys, metrics.alias("old"))
            .join(after.select(*self.keys, metrics.alias("new")), self.keys, "full")
            .withColumn("change_kind", change_kind.otherwise("unchanged"))
        )
