"""Cold-start forecasts for stores with too little history for the cohort models.

Daily sales are modelled as the store's sales level times a chain-wide factor for the weekday, promotion
flag and month. The factors are estimated from all stores. The level is estimated from the store's latest
available rows, adjusted for those factors, and falls back to stores of the same format if there are none.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.forecasting.cohorts import Split
from storelens.forecasting.features import (
    FULL_HISTORY_ROWS,
    ROW_ORDER,
    SHORT_WINDOW_ROWS,
    UNKNOWN_CODE,
    trailing_window,
    naive_forecast,
)
from storelens.functions.codes import COHORTS, STORE_TYPES, translate
from storelens.operators.cleaning import filter_trading_rows, with_store_attributes
from storelens.runtime.staging import stage

# Prior weight of the store format's sales level, in days of the store's own history.
_PEER_WEIGHT = 0.2
# Number of pseudo-observations used to shrink each factor towards 1.
_FACTOR_PRIOR_ROWS = 5


def forecast_new_stores(
    sales_df: DataFrame, stores_df: DataFrame, split: Split = Split()
) -> DataFrame:
    """Return naive and model forecasts for the cohort test rows within each store's first 364 trading rows."""
    df = filter_trading_rows(sales_df).select("store", *ROW_ORDER)
    format_code = translate(F.lower(F.trim("store_type")), STORE_TYPES)
    formats_df = stores_df.select("store", format_code.alias("format"))
    store_format = F.coalesce("format", F.lit(UNKNOWN_CODE))

    train_agg = df.filter(split.is_train()).groupBy(
        "store", _promo_class(), _promo_weekday_key(), _month()
    )
    train_agg = stage(
        train_agg.agg(
            F.sum("sales_amount").alias("total"), F.count("*").alias("n_rows")
        ),
        "training-cells",
    )
    promo_means = _aggregate_by_code(
        train_agg, F.col("promo_class"), F.sum("total") / F.sum("n_rows")
    )
    store_mean = F.sum("total").over(Window.partitionBy("store")) / F.sum(
        "n_rows"
    ).over(Window.partitionBy("store"))
    train_agg = train_agg.withColumn("level", store_mean).filter(
        (F.col("level") > 0) & _is_finite(F.col("level"))
    )
    day_factors = _aggregate_by_code(
        train_agg, F.col("day_kind"), _adjustment_factor(F.lit(1.0))
    )
    month_factors = _aggregate_by_code(
        train_agg,
        F.col("month_no"),
        _adjustment_factor(_lookup_by_code(day_factors, F.col("day_kind"), 1.0)),
    )
    levels_df = with_store_attributes(
        train_agg.select("store", "level").distinct(), formats_df
    )
    peer_levels = _aggregate_by_code(
        levels_df, store_format, F.exp(F.avg(F.log("level")))
    )

    factor = _lookup_by_code(day_factors, _promo_weekday_key(), 1.0) * _lookup_by_code(
        month_factors, _month(), 1.0
    )
    df = _with_store_history(_first_rows(df).withColumn("factor", factor))
    df = with_store_attributes(
        df.filter(split.is_test() & F.col("promo").isin(*COHORTS)), formats_df
    )

    chain_mean = _lookup_by_code(promo_means, _promo_class(), 0.0)
    peer_level = _lookup_by_code(
        peer_levels, store_format, sum(peer_levels.values()) / max(len(peer_levels), 1)
    )
    level = (F.col("recent_sales") + _PEER_WEIGHT * peer_level) / (
        F.col("recent_factors") + _PEER_WEIGHT
    )
    forecast = F.col("factor") * level
    return df.select(
        "store",
        F.col("seq").cast("long"),
        "sales_date",
        "promo",
        F.col("sales_amount").alias("actual_sales"),
        F.coalesce("naive_sales", chain_mean).alias("naive_sales"),
        F.when(_is_finite(forecast), forecast)
        .otherwise(peer_level)
        .alias("forecast_sales"),
    )


def _first_rows(df: DataFrame) -> DataFrame:
    """Keep the first `FULL_HISTORY_ROWS` rows per store. Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("store").orderBy(*ROW_ORDER))
    return df.withColumn("seq", row_number).filter(F.col("seq") <= FULL_HISTORY_ROWS)


def _with_store_history(df: DataFrame) -> DataFrame:
    store_window = Window.partitionBy("store").orderBy("seq")
    recent_window = trailing_window(store_window, SHORT_WINDOW_ROWS)
    return df.withColumns(
        {
            "naive_sales": naive_forecast(store_window),
            "recent_sales": F.zeroifnull(F.sum("sales_amount").over(recent_window)),
            "recent_factors": F.zeroifnull(F.sum("factor").over(recent_window)),
        }
    )


def _adjustment_factor(expected: Column) -> Column:
    """Return an aggregate for the smoothed ratio of observed to expected sales, both relative to the store's level."""
    observed = F.sum(F.col("total") / F.col("level"))
    return (observed + _FACTOR_PRIOR_ROWS) / (
        F.sum(F.col("n_rows") * expected) + _FACTOR_PRIOR_ROWS
    )


def _aggregate_by_code(
    df: DataFrame, code: Column, agg_expr: Column
) -> dict[int, float]:
    """Aggregate by `code` and collect the result into a dict. Assumes at most a few dozen distinct codes."""
    return dict(df.groupBy(code).agg(agg_expr).collect())


def _lookup_by_code(mapping: dict[int, float], code: Column, default: float) -> Column:
    return (
        F.coalesce(translate(code, mapping), F.lit(default))
        if mapping
        else F.lit(default)
    )


def _promo_class() -> Column:
    return (
        F.when(F.col("promo").isin(*COHORTS), F.col("promo"))
        .otherwise(UNKNOWN_CODE)
        .alias("promo_class")
    )


def _promo_weekday_key() -> Column:
    return (7 * _promo_class() + F.weekday("sales_date")).alias("day_kind")


def _month() -> Column:
    return F.month("sales_date").alias("month_no")


def _is_finite(value: Column) -> Column:
    return value < float("inf")
