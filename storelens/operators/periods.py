"""Period-over-period dashboard measures.

Unlike the governed KPIs, these use calendar periods: a missing period stays empty, with no fallback to
an earlier one. They read dates outside the reporting period, so apply date filters to the result rather
than to the facts. Window functions always run over weekly or monthly aggregates, never over fact rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storelens.functions import bands, bitsets
from storelens.functions.arithmetic import sum_non_null, percent_change
from storelens.functions.dates import (
    MONDAY,
    SATURDAY,
    month_ordinal,
    month_start,
    week_start,
)
from storelens.operators.cleaning import is_open
from storelens.operators.measures import TRAILING_DAYS, build_monthly_summary
from storelens.plans.sizing import estimate_task_count

PER_STORE = ("store",)
ABOVE_TREND_THRESHOLD = 1.0
TRAILING_WEEKS = TRAILING_DAYS // 7
# A year is one or two days longer than 52 weeks, so a week's dates span two weeks of the next year.
_YOY_WEEK_OFFSETS = (52, 53)


def compute_weekly_measures(
    facts: DataFrame, by: Sequence[str] = PER_STORE
) -> DataFrame:
    """Compare each week that has sales with the trailing 28-day windows ending on its Monday and its Saturday."""
    amount = F.col("sales_amount")
    weekday = F.weekday("sales_date")
    anchor_weekdays = (MONDAY, SATURDAY)
    weeks = (
        facts.filter(is_open())
        .groupBy(*by, week_start())
        .agg(
            F.sum(amount).alias("weekly_sales"),
            *(
                F.sum(F.when(weekday <= anchor, amount)).alias(f"through_{anchor}")
                for anchor in anchor_weekdays
            ),
            *(
                F.sum(F.when(weekday > anchor, amount)).alias(f"after_{anchor}")
                for anchor in anchor_weekdays
            ),
        )
    )
    day_window = Window.partitionBy(*by).orderBy("day_no")

    def sum_trailing_sales(anchor: int) -> Column:
        """Sum this week through the anchor weekday, the three prior weeks and the rest of the week before those."""
        full_week_sales = F.sum("weekly_sales").over(
            day_window.rangeBetween(7 - TRAILING_DAYS, -7)
        )
        partial_week_sales = F.sum(f"after_{anchor}").over(
            day_window.rangeBetween(-TRAILING_DAYS, -TRAILING_DAYS)
        )
        return sum_non_null(
            F.col(f"through_{anchor}"), full_week_sales, partial_week_sales
        )

    with_baselines = weeks.withColumn("day_no", F.unix_date("week_start")).select(
        *by,
        "week_start",
        "weekly_sales",
        (sum_trailing_sales(MONDAY) / TRAILING_WEEKS).alias("rolling_4wk_avg"),
        sum_trailing_sales(SATURDAY).alias("trailing_28d_sales"),
    )
    return with_baselines.withColumns(
        {
            "revenue_index": F.try_divide("weekly_sales", "rolling_4wk_avg"),
            "revenue_ratio": F.try_divide("weekly_sales", "trailing_28d_sales"),
        }
    )


def compute_weekly_index(facts: DataFrame, by: Sequence[str] = PER_STORE) -> DataFrame:
    """Divide each week's sales by the weekly average of the 28 days ending on its Monday, and add a status band."""
    return (
        compute_weekly_measures(facts, by)
        .drop("trailing_28d_sales", "revenue_ratio")
        .withColumn("index_status", bands.index_status("revenue_index"))
    )


def compute_weekly_trailing_ratio(
    facts: DataFrame, by: Sequence[str] = PER_STORE
) -> DataFrame:
    """Divide each week's sales by the 28-day total ending on its Saturday. Flat sales give 0.25, so no band applies."""
    return compute_weekly_measures(facts, by).drop("rolling_4wk_avg", "revenue_index")


def count_stores_vs_trend(facts: DataFrame, store_types: DataFrame) -> DataFrame:
    """Count stores whose revenue index is above or below the trend thresholds, by week and store type."""
    index = F.col("revenue_index")
    return (
        compute_weekly_measures(facts)
        .join(store_types, "store", "left")
        .groupBy("week_start", "store_type")
        .agg(
            F.count("*").alias("n_stores"),
            F.count_if(index > ABOVE_TREND_THRESHOLD).alias("stores_above"),
            F.count_if(index < bands.BELOW_TREND_THRESHOLD).alias("stores_below"),
        )
    )


def compute_monthly_index(facts: DataFrame, by: Sequence[str] = PER_STORE) -> DataFrame:
    """Divide each month's mean weekly sales by the weekly average of the 28 days ending on its last Monday."""
    months = with_monthly_index(build_monthly_summary(facts, by), by).dropna(
        subset="total_sales"
    )
    return months.select(
        *by,
        "month_start",
        "avg_weekly_sales",
        "rolling_4wk_avg",
        "revenue_index",
        "index_status",
    )


def compute_calendar_mom_growth(
    facts: DataFrame, by: Sequence[str] = PER_STORE
) -> DataFrame:
    """Compute sales growth over the previous calendar month, with a status band."""
    return with_prior_month(_aggregate_monthly_sales(facts, by), by).withColumnRenamed(
        "total_sales", "monthly_sales"
    )


def compute_ytd_growth(facts: DataFrame, by: Sequence[str] = PER_STORE) -> DataFrame:
    """Compute year-to-date sales and year-over-year growth for every month from each group's first to its last."""
    return with_year_to_date(_aggregate_monthly_sales(facts, by), by).drop(
        "total_sales"
    )


def compute_yoy_growth(facts: DataFrame, by: Sequence[str] = PER_STORE) -> DataFrame:
    """Compute growth for each week, month and quarter with sales over the same calendar dates a year earlier.

    Sales are aggregated once by week and month. Each subtotal then contributes to its own periods and,
    as prior-year sales, to the matching periods a year later. This sevenfold fan-out runs after the last
    shuffle, with a partition count that scales with the input size.
    """
    subtotals = (
        facts.filter(is_open())
        .groupBy(*by, week_start(), month_start())
        .agg(
            F.sum("sales_amount").alias("sales"),
            *(
                _sum_prior_year_sales(offset).alias(f"recurring_{offset}")
                for offset in _YOY_WEEK_OFFSETS
            ),
        )
    )
    if by:
        subtotals = subtotals.repartition(estimate_task_count(facts), *by)
    week = F.col("week_start")
    month = F.col("month_start")
    quarter = F.trunc("month_start", "quarter")

    def build_contribution(
        grain: str, period_start: Column, amount_col: str, is_prior: bool
    ) -> Column:
        return F.struct(
            F.lit(grain).alias("grain"),
            period_start.alias("period_start"),
            F.col(amount_col).alias("amount"),
            F.lit(is_prior).alias("is_prior"),
        )

    contributions = F.array(
        build_contribution("week", week, "sales", False),
        build_contribution("month", month, "sales", False),
        build_contribution("quarter", quarter, "sales", False),
        *(
            build_contribution("week", F.date_add(week, 7 * n), f"recurring_{n}", True)
            for n in _YOY_WEEK_OFFSETS
        ),
        build_contribution("month", F.add_months(month, 12), "sales", True),
        build_contribution("quarter", F.add_months(quarter, 12), "sales", True),
    )
    return (
        subtotals.select(*by, F.inline(contributions))
        .groupBy(*by, "grain", "period_start")
        .agg(
            F.sum(F.when(~F.col("is_prior"), F.col("amount"))).alias("period_sales"),
            F.sum(F.when(F.col("is_prior"), F.col("amount"))).alias("prior_year_sales"),
        )
        .dropna(subset="period_sales")
        .withColumn(
            "yoy_growth_pct", percent_change("period_sales", "prior_year_sales")
        )
        .withColumn("yoy_status", bands.yoy_card_status("yoy_growth_pct"))
    )


def with_monthly_index(months: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the calendar revenue index, its numerator, denominator and status band to `build_monthly_summary` output."""
    prior_month_trailing_sales = F.sum("next_trailing_sales").over(
        _previous_month_window(by)
    )
    trailing_sales = sum_non_null(
        F.col("own_trailing_sales"), prior_month_trailing_sales
    )
    return (
        months.withColumn(
            "avg_weekly_sales", F.try_divide("total_sales", bitsets.size("weeks"))
        )
        .withColumn("rolling_4wk_avg", trailing_sales / TRAILING_WEEKS)
        .withColumn(
            "revenue_index", F.try_divide("avg_weekly_sales", "rolling_4wk_avg")
        )
        .withColumn("index_status", bands.index_status("revenue_index"))
    )


def with_prior_month(months: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the previous calendar month's `total_sales`, month-over-month growth and its status band."""
    return (
        months.withColumn(
            "prior_month_sales", F.sum("total_sales").over(_previous_month_window(by))
        )
        .withColumn(
            "mom_growth_pct", percent_change("total_sales", "prior_month_sales")
        )
        .withColumn("mom_status", bands.mom_status("mom_growth_pct"))
    )


def with_year_to_date(months: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add year-to-date `total_sales` and year-over-year growth, filling in missing months.

    `ytd_growth_pct` compares with the same period of the prior year. `ytd_vs_month_pct` compares the
    year to date with a single month of the prior year, and is kept for compatibility with existing reports.
    """
    ytd_window = Window.partitionBy(*by, F.year("month_start")).orderBy("month_start")
    month_window = Window.partitionBy(*by).orderBy("month_start")
    return (
        _fill_missing_months(months, by)
        .withColumn("sales_ytd", F.sum("total_sales").over(ytd_window))
        .withColumn("ytd_prior_year", F.lag("sales_ytd", 12).over(month_window))
        .withColumn("month_prior_year", F.lag("total_sales", 12).over(month_window))
        .withColumn("ytd_growth_pct", percent_change("sales_ytd", "ytd_prior_year"))
        .withColumn("ytd_vs_month_pct", percent_change("sales_ytd", "month_prior_year"))
    )


def _aggregate_monthly_sales(facts: DataFrame, by: Sequence[str]) -> DataFrame:
    return build_monthly_summary(facts.filter(is_open()), by).select(
        *by, "month_start", "total_sales"
    )


def _previous_month_window(by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(month_ordinal("month_start"))
        .rangeBetween(-1, -1)
    )


def _fill_missing_months(months: DataFrame, by: Sequence[str]) -> DataFrame:
    """Insert a row with null measures for each missing month between a group's first and last months."""
    next_month = F.lead("month_start").over(
        Window.partitionBy(*by).orderBy("month_start")
    )
    n_missing = F.coalesce(
        month_ordinal(next_month) - month_ordinal("month_start") - 1, F.lit(0)
    )
    measure_cols = [name for name in months.columns if name not in (*by, "month_start")]
    return (
        months.withColumn("n_missing", n_missing)
        .withColumn("step", F.explode(F.sequence(F.lit(0), "n_missing")))
        .select(
            *by,
            F.add_months("month_start", "step").alias("month_start"),
            *(
                F.when(F.col("step") == 0, F.col(name)).alias(name)
                for name in measure_cols
            ),
        )
    )


def _sum_prior_year_sales(week_offset: int) -> Column:
    """Sum the sales that fall in the prior-year date range of the week `week_offset` weeks later."""
    start_date, end_date = (
        F.add_months(F.date_add(week_start(), 7 * week_offset + weekday), -12)
        for weekday in (0, 6)
    )
    return F.sum(
        F.when(F.col("sales_date").between(start_date, end_date), F.col("sales_amount"))
    )
