"""Feature engineering for the demand models, using only data available at forecast time.

Closed days are filtered out first, so all offsets count a store's trading rows rather than calendar days. No
feature uses sales more recent than `HORIZON` rows before the current row.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from storelens.functions.arithmetic import nan_to_null
from storelens.functions.codes import ASSORTMENTS, STORE_TYPES, translate
from storelens.operators.cleaning import filter_trading_rows, with_store_attributes
from storelens.plans.sequences import MAX_STORE_ROWS, with_lookback_columns

# Offsets and window sizes, in rows.
HORIZON = 7
LAGS = {"lag_1w": 7, "lag_2w": 14, "lag_4w": 28, "lag_52w": 364}
SHORT_WINDOW_ROWS = 28
LONG_WINDOW_ROWS = 3 * SHORT_WINDOW_ROWS
MIN_BASELINE_ROWS = 7
FULL_HISTORY_ROWS = max(LAGS.values())

ROW_ORDER = ("sales_date", "loaded_at", "sales_amount", "promo")
STORE_ATTRIBUTES = ("competition_distance", "store_type", "assortment")
UNKNOWN_CODE = -1

HISTORY_FEATURES = (*LAGS, "rolling_mean_4w", "rolling_std_4w", "rolling_mean_12w")
CALENDAR_FEATURES = ("day_of_week", "week_of_year", "month_no", "is_month_end")
STORE_FEATURES = ("competition_distance", "store_type_enc", "assortment_enc")


def trailing_window(window: WindowSpec, n_rows: int) -> WindowSpec:
    """Return a window frame of `n_rows` rows ending `HORIZON` rows before the current row."""
    return window.rowsBetween(-(HORIZON + n_rows - 1), -HORIZON)


def naive_forecast(window: WindowSpec) -> Column:
    """Return mean sales over the short window, or null if it has fewer than `MIN_BASELINE_ROWS` rows."""
    has_enough_rows = F.row_number().over(window) >= HORIZON + MIN_BASELINE_ROWS
    return F.when(
        has_enough_rows,
        F.avg("sales_amount").over(trailing_window(window, SHORT_WINDOW_ROWS)),
    )


def build_forecast_features(
    sales_df: DataFrame,
    stores_df: DataFrame | None = None,
    max_store_rows: int = MAX_STORE_ROWS,
) -> DataFrame:
    """Return each trading row with its row number `seq` and its features.

    If `stores_df` is omitted, store attributes are read from `sales_df`.
    """
    return build_features_with_baseline(sales_df, stores_df, max_store_rows).drop(
        "baseline_sales"
    )


def build_features_with_baseline(
    sales_df: DataFrame,
    stores_df: DataFrame | None = None,
    max_store_rows: int = MAX_STORE_ROWS,
) -> DataFrame:
    """Return the `build_forecast_features` output plus the naive forecast as `baseline_sales`, sharing one sort."""
    attribute_cols = [
        name
        for name in STORE_ATTRIBUTES
        if stores_df is None and name in sales_df.columns
    ]
    order_cols = [*ROW_ORDER, *attribute_cols]
    df = filter_trading_rows(sales_df).select("store", *order_cols)
    df = with_lookback_columns(
        df, order_cols, _build_history_features, FULL_HISTORY_ROWS, max_store_rows
    )
    df = with_calendar_and_store_features(
        df if stores_df is None else with_store_attributes(df, stores_df)
    )
    return df.select(
        "store",
        "seq",
        "sales_date",
        "sales_amount",
        *feature_names(df),
        "baseline_sales",
    )


def with_calendar_and_store_features(df: DataFrame) -> DataFrame:
    """Add calendar features and features for any store attributes in `df`. Neither requires sales history."""
    sales_date = F.col("sales_date")
    features = {
        "day_of_week": F.weekday(sales_date),
        "week_of_year": F.weekofyear(sales_date),
        "month_no": F.month(sales_date),
        "is_month_end": (sales_date == F.last_day(sales_date)).cast("int"),
    }
    if "competition_distance" in df.columns:
        features["competition_distance"] = nan_to_null("competition_distance")
    for attribute, encoding in {
        "store_type": STORE_TYPES,
        "assortment": ASSORTMENTS,
    }.items():
        if attribute in df.columns:
            features[f"{attribute}_enc"] = F.coalesce(
                translate(attribute, encoding), F.lit(UNKNOWN_CODE)
            )
    return df.withColumns(features)


def feature_names(df: DataFrame) -> list[str]:
    """Return the feature columns present in `df`, in model input order."""
    names = ("promo", *HISTORY_FEATURES, *CALENDAR_FEATURES, *STORE_FEATURES)
    return [name for name in names if name in df.columns]


def _build_history_features(window: WindowSpec) -> dict[str, Column]:
    def when_window_full(statistic: Column, n_rows: int) -> Column:
        return F.when(F.row_number().over(window) >= HORIZON + n_rows, statistic)

    # Spark recomputes a sliding window sum for every row, so build the long window from lagged short-window sums.
    short_window = trailing_window(window, SHORT_WINDOW_ROWS)
    short_sum = F.sum("sales_amount").over(short_window)
    lagged_sums = [
        F.lag(short_sum, offset).over(window)
        for offset in range(0, LONG_WINDOW_ROWS, SHORT_WINDOW_ROWS)
    ]
    return {
        **{
            name: F.lag("sales_amount", offset).over(window)
            for name, offset in LAGS.items()
        },
        "rolling_mean_4w": when_window_full(
            lagged_sums[0] / SHORT_WINDOW_ROWS, SHORT_WINDOW_ROWS
        ),
        "rolling_std_4w": when_window_full(
            F.stddev_samp("sales_amount").over(short_window), SHORT_WINDOW_ROWS
        ),
        "rolling_mean_12w": when_window_full(
            sum(lagged_sums) / LONG_WINDOW_ROWS, LONG_WINDOW_ROWS
        ),
        "baseline_sales": naive_forecast(window),
    }
