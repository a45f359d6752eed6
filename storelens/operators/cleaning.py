"""Sales validation rules and the base filters used by the other operators.

The filters include the cleaning rules, and cleaning is idempotent. An operator that takes `sales`
therefore accepts either the raw history or the persisted clean table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.arithmetic import nan_to_null
from storelens.functions.dates import calendar_columns
from storelens.functions.names import make_unique_name


def is_open() -> Column:
    """Check whether the store was open that day. Null and unknown flags do not count as open."""
    return F.col("is_open") == 1


def has_store_and_date() -> Column:
    """Check whether both `store` and `sales_date` are non-null."""
    return F.col("store").isNotNull() & F.col("sales_date").isNotNull()


def has_negative_sales() -> Column:
    """Check whether the sales amount is negative."""
    return F.col("sales_amount") < 0


def has_sales_while_closed() -> Column:
    """Check whether the row has positive sales on a day explicitly marked as closed."""
    return (
        F.col("is_open").eqNullSafe(0)
        & (F.col("sales_amount") > 0)
        & ~F.isnan("sales_amount")
    )


def is_clean() -> Column:
    """Check whether the row has no `rejection_reason`, in a form that supports predicate pushdown."""
    amount = F.col("sales_amount")
    has_metrics = amount.isNotNull() & ~F.isnan(amount) & F.col("customers").isNotNull()
    return has_metrics & (amount >= 0) & ~has_sales_while_closed()


def rejection_reason() -> Column:
    """Return the first cleaning rule a row violates, or null. Null keys and duplicates are not violations."""
    return (
        F.when(nan_to_null("sales_amount").isNull(), "missing_sales")
        .when(F.col("customers").isNull(), "missing_customers")
        .when(has_negative_sales(), "negative_sales")
        .when(has_sales_while_closed(), "sales_while_closed")
    )


def clean_rows(sales: DataFrame) -> DataFrame:
    """Return rows that pass the cleaning rules, including closed days and duplicates."""
    return sales.filter(is_clean())


def rejected_rows(sales: DataFrame) -> DataFrame:
    """Return rows that fail the cleaning rules, each with its rejection `reason`."""
    return sales.filter(~is_clean()).withColumns(
        {"sales_amount": nan_to_null("sales_amount"), "reason": rejection_reason()}
    )


def filter_fact_rows(sales: DataFrame) -> DataFrame:
    """Return clean rows with a non-null store and date, whether open or closed."""
    return sales.filter(is_clean() & has_store_and_date())


def filter_open_rows(sales: DataFrame) -> DataFrame:
    """Return clean rows for open days, including those with a null store or date."""
    return sales.filter(is_clean() & is_open())


def filter_trading_rows(sales: DataFrame) -> DataFrame:
    """Return clean open-day rows with a non-null store and date, the input to the governed KPIs."""
    return sales.filter(is_clean() & is_open() & has_store_and_date())


def filter_raw_open_rows(sales: DataFrame) -> DataFrame:
    """Return uncleaned open-day rows with NaN sales converted to null, matching the warehouse."""
    return sales.filter(is_open()).withColumn(
        "sales_amount", nan_to_null("sales_amount")
    )


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return forecasts with a non-null store and date, and a value that is neither null nor NaN."""
    return forecasts.filter(
        has_store_and_date()
        & F.col("forecast_sales").isNotNull()
        & ~F.isnan("forecast_sales")
    )


def get_latest_store_records(store_records: DataFrame) -> DataFrame:
    """Deduplicate to one record per store, keeping its last line in the most recently loaded file."""
    attributes = F.struct(
        "store_type", "assortment", "competition_distance", "site_notes"
    )
    latest = F.max_by(attributes, F.struct("loaded_at", "file_id", "line_no"))
    return (
        store_records.filter(F.col("store").isNotNull())
        .groupBy("store")
        .agg(latest.alias("latest"), F.count("*").alias("n_listings"))
        .select("store", "latest.*", "n_listings")
    )


def with_store_attributes(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join store attributes onto `df`. Rows with a null or unmatched store get null attributes.

    The store table grows with the chain, so there is no broadcast hint. Spark broadcasts it while it is
    small and otherwise splits skewed partitions. Store columns whose names collide with columns in `df`
    are prefixed with `store_`.
    """
    existing_names = {name.lower() for name in df.columns}
    renames = {}
    for name in stores.columns:
        if name != "store" and name.lower() in existing_names:
            renames[name] = make_unique_name(
                f"store_{name}", [*existing_names, *stores.columns, *renames.values()]
            )
    return df.join(stores.withColumnsRenamed(renames), "store", "left")


def build_clean_table(sales: DataFrame) -> DataFrame:
    """Build the table read by downstream jobs: clean rows with all input columns plus calendar keys."""
    return clean_rows(sales).withColumns(
        calendar_columns("sales_date", "week_start", "month_start", "year_no")
    )
