"""Star schema for reporting: the sales fact table and its store, date and promotion dimensions."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.arithmetic import nan_to_null
from storelens.functions.codes import PROMO_LABELS, translate
from storelens.functions.dates import calendar_columns, month_start
from storelens.operators.cleaning import clean_rows, is_open, with_store_attributes
from storelens.operators.tiers import store_tiers
from storelens.runtime.staging import stage

FACT_COLUMNS = ("store", "sales_date", "sales_amount", "customers", "is_open", "promo")
MONTHLY_REPORT_SCHEMA = (
    "month_start date, store_type string, tier string, total_sales double, avg_index double, avg_lift_pct double, "
    "avg_sales_per_customer double, n_forecasts bigint, total_actual double, total_forecast double"
)


def get_store_types(stores: DataFrame) -> DataFrame:
    """Return each store's type, upper-cased for reporting."""
    return stores.select("store", F.upper("store_type").alias("store_type"))


def dim_store(stores: DataFrame, tiers: DataFrame) -> DataFrame:
    """Build the store dimension with every store's attributes and governed tier (null if it never traded)."""
    return stores.join(tiers, "store", "left").select(
        "store",
        F.upper("store_type").alias("store_type"),
        "assortment",
        nan_to_null("competition_distance").alias("competition_distance"),
        "tier",
    )


def dim_date(*fact_tables: DataFrame) -> DataFrame:
    """Build the date dimension, covering full calendar years from the earliest fact to the latest."""
    dates = reduce(
        DataFrame.union, (table.select("sales_date") for table in fact_tables)
    )
    first_day = F.trunc(F.min("sales_date"), "year")
    last_day = F.make_date(F.year(F.max("sales_date")), F.lit(12), F.lit(31))
    date_range = dates.agg(first_day.alias("first_day"), last_day.alias("last_day"))
    days = date_range.select(
        F.explode(F.sequence("first_day", "last_day")).alias("calendar_date")
    )
    return days.withColumns(calendar_columns("calendar_date"))


def dim_promo(spark: SparkSession) -> DataFrame:
    """Build the promotion dimension, mapping each flag to its label."""
    flags = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(PROMO_LABELS))).alias("promo")
    )
    return flags.withColumn("promo_label", translate("promo", PROMO_LABELS))


def build_sales_star(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Denormalise the clean sales rows with the attributes of all three dimensions.

    Date and promotion attributes are derived from the row itself, so only the store dimension is joined.
    """
    store_dim = stage(
        dim_store(stores, store_tiers(sales)).drop("competition_distance"), "dim-store"
    )
    date_columns = calendar_columns(
        "sales_date", "year_no", "quarter_no", "month_no", "week_start", "is_weekend"
    )
    fact = clean_rows(sales).select(*FACT_COLUMNS)
    return with_store_attributes(fact, store_dim).withColumns(
        {**date_columns, "promo_label": translate("promo", PROMO_LABELS)}
    )


def build_monthly_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate a published star schema into sales, mean KPIs and forecasts per month, store type and tier.

    Daily facts are pre-aggregated by store and month to avoid joining every daily row to the store dimension.
    """
    sales, actual, forecast = (
        F.sum(name).alias(name)
        for name in ("sales_amount", "actual_sales", "forecast_sales")
    )
    n_forecasts = F.count("forecast_sales").alias("n_forecasts")
    facts = [
        tables["fact_sales"]
        .filter(is_open())
        .groupBy("store", month_start())
        .agg(sales),
        tables["fact_kpi_index"].select(
            "store", month_start("week_start"), "weekly_revenue_index"
        ),
        tables["fact_kpi_lift"].select("store", "month_start", "promo_lift_pct"),
        tables["fact_kpi_conversion"].select(
            "store", month_start("week_start"), "sales_per_customer"
        ),
        tables["fact_forecasts"]
        .groupBy("store", month_start())
        .agg(actual, forecast, n_forecasts),
    ]
    unioned_facts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), facts
    )
    return (
        with_store_attributes(unioned_facts, tables["dim_store"])
        .groupBy("month_start", "store_type", "tier")
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.avg("weekly_revenue_index").alias("avg_index"),
            F.avg("promo_lift_pct").alias("avg_lift_pct"),
            F.avg("sales_per_customer").alias("avg_sales_per_customer"),
            F.zeroifnull(F.sum("n_forecasts")).alias("n_forecasts"),
            F.sum("actual_sales").alias("total_actual"),
            F.sum("forecast_sales").alias("total_forecast"),
        )
        .filter(F.col("total_sales").isNotNull())
    )
