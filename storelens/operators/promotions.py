"""Distribution statistics and store targeting based on the promo lift KPI.

Extreme lifts come from months with few days of data, so these analyses trim them. In-range lifts
have at most 31,001 distinct values in hundredths of a percent. Building a frequency table first keeps
medians and bin edges exact at any scale, with per-task memory bounded by that cardinality.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.arithmetic import to_scaled_integer, percent, integer_divide
from storelens.operators.kpi import DECIMALS

# Inclusive bounds on plausible lift, in percent.
LOWEST_LIFT, HIGHEST_LIFT = -60, 250

WHISKER_IQR_MULTIPLIER = 1.5
QUARTILES = {"q1": 0.25, "median_lift": 0.5, "q3": 0.75}
_UNITS_PER_PERCENT = 10**DECIMALS


def summarize_lift(lift: DataFrame) -> DataFrame:
    """Return one row with kept and trimmed counts, and the median and negative share of in-range lifts."""
    scaled_lift = F.col("units")
    n_values = F.col("n_values")
    counts = lift.groupBy(
        F.when(_is_lift_in_range(), _scaled_lift()).alias("units")
    ).agg(F.count("*").alias("n_values"))

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n_values)), F.lit(0))

    return counts.agg(
        count_where(scaled_lift.isNotNull()).alias("n_kept"),
        count_where(scaled_lift.isNull()).alias("n_trimmed"),
        (F.percentile(scaled_lift, 0.5, n_values) / _UNITS_PER_PERCENT).alias(
            "median_lift_pct"
        ),
        percent(
            count_where(scaled_lift < 0), count_where(scaled_lift.isNotNull())
        ).alias("negative_lift_pct"),
    )


def build_lift_histogram(lift: DataFrame, bins: int = 60) -> DataFrame:
    """Count in-range lifts in equal-width bins from their minimum to their maximum, including empty bins."""
    min_lift, max_lift = (
        agg_fn("units").over(Window.partitionBy()) for agg_fn in (F.min, F.max)
    )
    padding = F.when(min_lift == max_lift, _UNITS_PER_PERCENT // 2).otherwise(0)
    with_bounds = _count_lift_values(lift).withColumns(
        {"low": min_lift - padding, "width": max_lift - min_lift + 2 * padding}
    )

    low = F.col("low")
    width = F.col("width")
    bin_no = F.col("bin_no")
    assigned_bin = F.least(
        integer_divide((F.col("units") - low) * bins, width) + 1, F.lit(bins)
    ).cast("int")
    bin_counts = (
        with_bounds.groupBy(low, width, assigned_bin.alias("bin_no"))
        .agg(F.sum("n_values").alias("n_values"))
        .groupBy(low, width)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(bin_no, "n_values"))).alias(
                "counts"
            )
        )
    )
    return bin_counts.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    ).select(
        bin_no,
        ((low + width * (bin_no - 1) / bins) / _UNITS_PER_PERCENT).alias("bin_low"),
        ((low + width * bin_no / bins) / _UNITS_PER_PERCENT).alias("bin_high"),
        F.coalesce(F.try_element_at("counts", bin_no), F.lit(0)).alias("n_values"),
    )


def summarize_lift_by_store_type(lift: DataFrame, store_types: DataFrame) -> DataFrame:
    """Compute box plot statistics of in-range lifts per store type, ranked by descending median."""
    counts = _count_lift_values(
        lift.join(store_types.filter(F.col("store_type").isNotNull()), "store"),
        "store_type",
    )
    quartiles = F.percentile("units", list(QUARTILES.values()), F.col("n_values"))
    with_quartiles = counts.withColumn(
        "quartiles", quartiles.over(Window.partitionBy("store_type"))
    )

    scaled_lift = F.col("units")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_inlier = scaled_lift.between(
        q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1), q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    )
    return (
        with_quartiles.withColumns(_quartile_columns())
        .groupBy("store_type")
        .agg(
            F.sum("n_values").alias("n_values"),
            *((F.first(name) / _UNITS_PER_PERCENT).alias(name) for name in QUARTILES),
            (F.min(F.when(is_inlier, scaled_lift)) / _UNITS_PER_PERCENT).alias(
                "whisker_low"
            ),
            (F.max(F.when(is_inlier, scaled_lift)) / _UNITS_PER_PERCENT).alias(
                "whisker_high"
            ),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n_values"))).alias(
                "n_outliers"
            ),
        )
        .withColumn(
            "rank_no",
            F.row_number().over(Window.orderBy(F.desc("median_lift"), "store_type")),
        )
    )


def estimate_monthly_lift_quartiles(
    lift: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quartiles of in-range lifts across all stores for each month."""
    quartiles = F.percentile_approx(
        "promo_lift_pct", list(QUARTILES.values()), round(1 / rank_error)
    )
    return (
        lift.filter(_is_lift_in_range())
        .groupBy("month_start")
        .agg(F.count("*").alias("n_values"), quartiles.alias("quartiles"))
        .withColumns(_quartile_columns())
        .drop("quartiles")
    )


def promo_targeting(lift: DataFrame, store_types: DataFrame) -> DataFrame:
    """Flag each store as a promotion target if its median in-range monthly lift is positive."""
    store_stats = (
        lift.filter(_is_lift_in_range())
        .groupBy("store")
        .agg(
            F.count("*").alias("n_months"),
            F.count_if(F.col("promo_lift_pct") < 0).alias("negative_months"),
            (F.median(_scaled_lift()) / _UNITS_PER_PERCENT).alias("median_lift_pct"),
        )
    )
    return store_stats.join(store_types, "store", "left").select(
        "store",
        "store_type",
        "n_months",
        "negative_months",
        "median_lift_pct",
        (F.col("median_lift_pct") > 0).alias("is_target"),
    )


def _is_lift_in_range() -> Column:
    return F.col("promo_lift_pct").between(LOWEST_LIFT, HIGHEST_LIFT)


def _scaled_lift() -> Column:
    return to_scaled_integer("promo_lift_pct", DECIMALS).try_cast("long")


def _count_lift_values(lift: DataFrame, *by: str) -> DataFrame:
    return (
        lift.filter(_is_lift_in_range())
        .groupBy(*by, _scaled_lift().alias("units"))
        .agg(F.count("*").alias("n_values"))
    )


def _quartile_columns() -> dict[str, Column]:
    return {name: F.col("quartiles")[i] for i, name in enumerate(QUARTILES)}
