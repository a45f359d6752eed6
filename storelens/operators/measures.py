"""Dashboard measures that can be computed over any subset of fact rows.

Functions here and in `periods` take fact rows (see `cleaning.filter_fact_rows` and
`star.build_sales_star`) and the grouping columns `by`. Sales include open days only, results are not
rounded, and a measure over no rows is null rather than zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import bitsets
from storelens.functions.arithmetic import (
    ColumnOrName,
    as_column,
    percent,
    percent_change,
)
from storelens.functions.codes import when_promo
from storelens.functions.dates import last_monday_of_month, month_start, week_start
from storelens.operators.cleaning import is_open

TRAILING_DAYS = 28
ADDITIVE_MEASURES = (
    "total_sales",
    "total_customers",
    "open_days",
    "promo_sales",
    "non_promo_sales",
)
RATIO_MEASURES = ("avg_weekly_sales", "sales_per_store", "sales_per_customer")
_TRAILING_SALES_COLUMNS = ("own_trailing_sales", "next_trailing_sales")
_BITSET_COLUMNS = ("weeks", "promo_dates", "non_promo_dates")


def when_open(value: ColumnOrName = "sales_amount") -> Column:
    """Return `value` on open days and null otherwise."""
    return F.when(is_open(), as_column(value))


def compute_core_measures(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute additive and ratio measures for an ad hoc grouping. `slices` precomputes them for common slicers."""
    totals = facts.groupBy(*by).agg(
        *_additive_aggregates(),
        F.count_distinct(week_start()).alias("n_weeks"),
        F.count_distinct(when_open("store")).alias("n_stores"),
    )
    return with_ratios(totals).select(*by, *ADDITIVE_MEASURES, *RATIO_MEASURES)


def with_ratios(totals: DataFrame) -> DataFrame:
    """Add `RATIO_MEASURES` to a DataFrame containing `ADDITIVE_MEASURES`, `n_weeks` and `n_stores`."""
    divisors = zip(
        RATIO_MEASURES, ("n_weeks", "n_stores", "total_customers"), strict=True
    )
    return totals.withColumns(
        {name: F.try_divide("total_sales", divisor) for name, divisor in divisors}
    )


def build_monthly_summary(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the inputs to all monthly measures in a single aggregation. Spark prunes unused columns.

    The result has `ADDITIVE_MEASURES` and bitsets of the month's `weeks` with data, `promo_dates` and
    `non_promo_dates`. The 28-day window ending on a month's last Monday can start in the previous month,
    so each row also records the sales that fall in its own window and in the next month's.
    """
    sales_date = F.col("sales_date")
    week_in_month = F.datediff(week_start(), week_start(month_start())) / 7
    open_day_of_month = when_open(F.dayofmonth(sales_date))

    def sum_trailing_sales(end_date: Column) -> Column:
        return F.sum(
            F.when(
                F.datediff(end_date, sales_date).between(0, TRAILING_DAYS - 1),
                when_open(),
            )
        )

    return facts.groupBy(*by, month_start()).agg(
        *_additive_aggregates(),
        sum_trailing_sales(last_monday_of_month(sales_date)).alias(
            "own_trailing_sales"
        ),
        sum_trailing_sales(last_monday_of_month(F.add_months(sales_date, 1))).alias(
            "next_trailing_sales"
        ),
        bitsets.collect(week_in_month).alias("weeks"),
        bitsets.collect(when_promo(1, open_day_of_month)).alias("promo_dates"),
        bitsets.collect(when_promo(0, open_day_of_month)).alias("non_promo_dates"),
    )


def roll_up(months: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up a monthly summary to a coarser grain, so store attributes can be joined to it instead of to facts."""
    measure_cols = (
        name
        for name in (*ADDITIVE_MEASURES, *_TRAILING_SALES_COLUMNS, *_BITSET_COLUMNS)
        if name in months.columns
    )
    return months.groupBy(*by, "month_start").agg(*map(combined, measure_cols))


def combined(figure: str) -> Column:
    """Aggregate the summary column `figure`, using bitwise OR for bitsets and a sum otherwise."""
    return (F.bit_or if figure in _BITSET_COLUMNS else F.sum)(figure).alias(figure)


def week_starts() -> Column:
    """Decode a summary row's `weeks` bitset into an array of week start dates (Mondays)."""
    week_offsets = F.filter(
        bitsets.all_bit_positions(), lambda offset: bitsets.contains("weeks", offset)
    )
    return F.transform(
        week_offsets, lambda offset: F.date_add(week_start("month_start"), 7 * offset)
    )


def count_weeks(week_start_dates: ColumnOrName) -> Column:
    """Count distinct weeks across `week_starts` arrays. Each month has few distinct arrays, which bounds memory use."""
    return F.size(F.array_distinct(F.flatten(F.collect_set(week_start_dates))))


def monthly_lift() -> Column:
    """Return a summary row's percentage lift in mean daily sales on promo dates over non-promo dates."""
    promo_avg, non_promo_avg = (
        F.try_divide(f"{cohort}_sales", bitsets.size(f"{cohort}_dates"))
        for cohort in ("promo", "non_promo")
    )
    return percent_change(promo_avg, non_promo_avg)


def compute_promo_measures(
    months: DataFrame, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Compute promo sales, non-promo sales and two lift measures from a summary with one row per group and month.

    `lift_daily_pct` compares mean sales per date. `lift_totals_pct` compares total sales, so it
    also reflects the number of promo days.
    """
    promo_avg, non_promo_avg = (
        F.try_divide(F.sum(f"{cohort}_sales"), F.sum(bitsets.size(f"{cohort}_dates")))
        for cohort in ("promo", "non_promo")
    )
    return months.groupBy(*by).agg(
        F.sum("promo_sales").alias("promo_sales"),
        F.sum("non_promo_sales").alias("non_promo_sales"),
        percent_change(F.sum("promo_sales"), F.sum("non_promo_sales")).alias(
            "lift_totals_pct"
        ),
        percent_change(promo_avg, non_promo_avg).alias("lift_daily_pct"),
    )


def build_promo_table(facts: DataFrame, store_types: DataFrame) -> DataFrame:
    """Apply `compute_promo_measures` per store type. Stores without a known type form one group."""
    store_months = build_monthly_summary(facts.filter(is_open()), ["store"]).join(
        store_types, "store", "left"
    )
    return compute_promo_measures(roll_up(store_months, ["store_type"]), ["store_type"])


def compute_negative_lift_share(facts: DataFrame, store_types: DataFrame) -> DataFrame:
    """Compute the percentage of stores with negative daily promo lift, by year and store type."""
    store_months = build_monthly_summary(facts.filter(is_open()), ["store"])
    store_years = compute_promo_measures(
        store_months, ["store", F.year("month_start").alias("year_no")]
    )
    return (
        store_years.join(store_types, "store", "left")
        .groupBy("year_no", "store_type")
        .agg(
            F.count("*").alias("n_stores"),
            F.count_if(F.col("lift_daily_pct") < 0).alias("negative_stores"),
        )
        .withColumn("negative_share_pct", percent("negative_stores", "n_stores"))
    )


def _additive_aggregates() -> list[Column]:
    return [
        F.sum(when_open()).alias("total_sales"),
        F.sum(when_open("customers")).alias("total_customers"),
        F.count_if(is_open()).alias("open_days"),
        F.sum(when_promo(1, when_open())).alias("promo_sales"),
        F.sum(when_promo(0, when_open())).alias("non_promo_sales"),
    ]
