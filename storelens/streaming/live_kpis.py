"""KPIs updated incrementally from streaming inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import accuracy, bands
from storelens.functions.dates import month_start
from storelens.operators import kpi
from storelens.operators.cleaning import filter_trading_rows, filter_valid_forecasts
from storelens.operators.forecast_errors import paired_bias, paired_wape
from storelens.plans.pairing import STORE_DAY, paired_errors
from storelens.runtime.concurrency import map_concurrently
from storelens.runtime.staging import workspace
from storelens.sources.append_table import AppendTable
from storelens.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from storelens.streaming.job import StreamJob
from storelens.streaming.series import StoreSeries


class WeeklyRevenueIndex(StreamJob):
    """Maintains the weekly revenue index. A late row restates its week and every rolling window containing it."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = ["store", "week_start"]
        totals_schema = "store bigint, week_start date, weekly_sales double"
        index_schema = f"{totals_schema}, rolling_4wk_avg double, weekly_revenue_index double, index_status string"
        self.totals = StoreSeries(
            spark, f"{folder}/weekly_sales", totals_schema, "week_start"
        )
        self.index = KeyedTable(
            spark,
            f"{folder}/weekly_revenue_index",
            index_schema,
            keys,
            dated_by="week_start",
        )

    def transform(self, sales: DataFrame) -> DataFrame:
        return kpi.weekly_sales(filter_trading_rows(sales))

    def store(self, batch: DataFrame, load_id: str) -> None:
        with workspace(self.spark, "index") as materialize:
            totals = materialize(batch, "batch")
            changes = {self.totals: totals, self.index: self._restated(totals, load_id)}
            map_concurrently(
                lambda table: table.upsert(changes[table], load_id), changes
            )

    def _restated(self, totals: DataFrame, load_id: str) -> DataFrame:
        return (
            self.totals.around(totals, load_id, kpi.TREND_WEEKS)
            .transform(kpi.with_revenue_index)
            .filter("is_affected")
            .withColumn("index_status", bands.index_status("weekly_revenue_index"))
            .withColumn(TOMBSTONE_COLUMN, F.col("weekly_revenue_index").isNull())
        )

    def result(self) -> DataFrame:
        return self.index.read()


class ForecastAccuracy(StreamJob):
    """Maintains monthly forecast accuracy per promotion flag. Sales and forecasts may arrive in any order.

    A stream-stream join would keep unbounded state on the executors and emit every pair. Instead, rows are
    buffered in a Parquet ledger, and each batch adds the errors of its newly matched pairs.
    """

    inputs = ("store_sales", "forecasts")
    output_mode = "append"
    _SUMS = ("paired_sales", "abs_error", "signed_error")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ledger = AppendTable(
            spark,
            f"{folder}/ledger",
            "store bigint, sales_date date, promo int, sales_amount double, forecast_sales double",
            dated_by="sales_date",
        )
        self.accuracy = KeyedTable(
            spark,
            f"{folder}/accuracy",
            "month_start date, promo int, n_pairs bigint, wape_pct double, bias_pct double, "
            "on_target boolean, paired_sales double, abs_error double, signed_error double",
            keys=["month_start", "promo"],
            dated_by="month_start",
        )

    def transform(self, sales: DataFrame, forecasts: DataFrame) -> DataFrame:
        actuals = filter_trading_rows(sales).select(*STORE_DAY, "promo", "sales_amount")
        valid_forecasts = filter_valid_forecasts(forecasts).select(
            *STORE_DAY, "forecast_sales"
        )
        return actuals.unionByName(valid_forecasts, allowMissingColumns=True)

    def store(self, batch: DataFrame, load_id: str) -> None:
        new_df = self.ledger.append(batch, load_id)
        existing_df = self.ledger.read(
            without=load_id, matching=new_df.select(*STORE_DAY)
        )
        with workspace(self.spark, "accuracy") as materialize:
            self.accuracy.upsert(
                self._revised_totals(new_df, materialize(existing_df, "waiting")),
                load_id,
            )

    def _revised_totals(self, new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        new_errors = _compute_forecast_errors(
            new_df, existing_df.unionByName(new_df)
        ).unionByName(_compute_forecast_errors(existing_df, new_df))
        return (
            new_errors.unionByName(
                self.accuracy.read(matching=new_df.select(month_start())),
                allowMissingColumns=True,
            )
            .groupBy(self.accuracy.keys)
            .agg(
                *(F.sum(name).alias(name) for name in ("n_pairs", *self._SUMS)),
                paired_wape().alias("wape_pct"),
                paired_bias().alias("bias_pct"),
            )
            .withColumn(
                "on_target",
                accuracy.wape_on_target("wape_pct")
                & accuracy.bias_on_target("bias_pct"),
            )
        )

    def result(self) -> DataFrame:
        return (
            self.accuracy.read()
            .drop(*self._SUMS)
            .withColumnRenamed("n_pairs", "n_rows")
        )


def _compute_forecast_errors(
    sales_source: DataFrame, forecast_source: DataFrame
) -> DataFrame:
    """Compute errors between the sales in one subset of the ledger and the forecasts in another."""
    sales = sales_source.filter(F.col("sales_amount").isNotNull())
    forecasts = forecast_source.filter(F.col("forecast_sales").isNotNull())
    return paired_errors(sales, forecasts).select("*", month_start())
