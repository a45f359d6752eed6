"""Measures for every combination of the dashboard's five slicer dimensions, and for saved filters (presets).

A preset is a row with a `preset_id` and one column per dimension, where null means no filter. Presets are
resolved by an equi-join on the precomputed slices, so they are never joined to the fact rows.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.arithmetic import percent, percent_change, integer_divide
from storelens.functions.dates import calendar_columns
from storelens.operators import measures
from storelens.operators.cleaning import clean_rows
from storelens.operators.star import dim_store
from storelens.operators.tiers import compute_tiers_from_subtotals
from storelens.runtime.staging import stage

SLICE_DIMENSIONS = ("year_no", "month_no", "store_type", "tier", "promo")
STORE_DIMENSIONS = ("store_type", "tier")
_NON_STORE_DIMENSIONS = ("year_no", "month_no", "promo")


def build_store_month_aggregates(
    sales: DataFrame, stores: DataFrame, extra_totals: DataFrame | None = None
) -> DataFrame:
    """Run `build_monthly_summary` per store and promotion flag, and add the store's type and tier.

    Sales are scanned once. Tiers are derived from the staged totals, which therefore include rows with null dates.
    `extra_totals` must have the same keys and is appended as separate rows.
    """
    summary = measures.build_monthly_summary(
        clean_rows(sales).filter(F.col("store").isNotNull()), ["store", "promo"]
    )
    staged = stage(summary, "store-months")
    store_dim = dim_store(
        stores, compute_tiers_from_subtotals(staged, "total_sales")
    ).select("store", *STORE_DIMENSIONS)
    store_months = (
        staged
        if extra_totals is None
        else staged.unionByName(extra_totals, allowMissingColumns=True)
    )
    return store_months.filter(F.col("month_start").isNotNull()).join(
        store_dim, "store", "left"
    )


def compute_slice_totals(store_months: DataFrame) -> DataFrame:
    """Compute the additive measures and `n_weeks` per slice. `sliced_by` lists the grouped dimensions."""
    base_aggregates = _with_year_and_month(
        measures.roll_up(store_months, [*STORE_DIMENSIONS, "promo"])
    )
    return (
        base_aggregates.withColumn("week_starts", measures.week_starts())
        .cube(*SLICE_DIMENSIONS)
        .agg(
            _sliced_by(_grouped_dimension_names(SLICE_DIMENSIONS)),
            *(F.sum(name).alias(name) for name in measures.ADDITIVE_MEASURES),
            measures.count_weeks("week_starts").alias("n_weeks"),
        )
    )


def compute_slice_measures(store_months: DataFrame) -> DataFrame:
    """Extend `compute_slice_totals` with `n_stores` and the ratio measures."""
    totals = compute_slice_totals(store_months).withColumn("slice", _slice_key())
    store_counts = _count_trading_stores(store_months).select(
        _slice_key().alias("slice"), "n_stores"
    )
    return measures.with_ratios(
        totals.join(store_counts, "slice", "left").drop("slice")
    )


def preset_measures(slices: DataFrame, presets: DataFrame) -> DataFrame:
    """Return each preset's totals, share of company sales and label, using `compute_slice_measures` output."""
    preset_filters = _normalise_presets(presets).withColumn(
        "selection_label", selection_label()
    )
    company_filters = preset_filters.withColumns(
        {name: F.lit(None) for name in STORE_DIMENSIONS}
    )
    lookups = preset_filters.withColumn("is_company", F.lit(False)).unionByName(
        company_filters.withColumn("is_company", F.lit(True))
    )
    measure_names = ("total_sales", "total_customers", "open_days", "n_stores")
    return (
        _join_slice_measures(lookups, slices, measure_names)
        .groupBy("preset_id", "selection_label")
        .agg(
            *(
                F.max(F.when(~F.col("is_company"), F.col(name))).alias(name)
                for name in measure_names
            ),
            F.max(F.when(F.col("is_company"), F.col("total_sales"))).alias(
                "company_sales"
            ),
        )
        .fillna(0, ["open_days", "n_stores"])
        .withColumn("revenue_share_pct", percent("total_sales", "company_sales"))
    )


def preset_time_comparison(slices: DataFrame, presets: DataFrame) -> DataFrame:
    """Compute prior-month, year-to-date and prior-year sales for presets that filter on a year.

    `slices` comes from `compute_slice_totals`. The date filters only define the period. Each preset looks up
    the months of its year and the previous year, as offsets from January of its year (month 0).
    """
    month_offset = F.col("month")
    first = F.col("first_month")
    last = F.col("last_month")
    months_since_year_zero = F.col("year_no").cast("long") * 12 + month_offset
    lookups = (
        _normalise_presets(presets)
        .filter(
            F.col("year_no").isNotNull()
            & F.coalesce(F.col("month_no").between(1, 12), F.lit(True))
        )
        .withColumn("first_month", F.coalesce(F.col("month_no") - 1, F.lit(0)))
        .withColumn("last_month", F.coalesce(F.col("month_no") - 1, F.lit(11)))
        .withColumn("month", F.explode(F.sequence(F.lit(-12), last)))
        .withColumn(
            "year_no", integer_divide(months_since_year_zero, 12).try_cast("int")
        )
        .withColumn("month_no", F.pmod(month_offset, F.lit(12)) + 1)
    )

    def sum_sales_between(start: Column | int, end: Column) -> Column:
        return F.sum(F.when(month_offset.between(start, end), F.col("total_sales")))

    return (
        _join_slice_measures(lookups, slices, ["total_sales"])
        .groupBy("preset_id")
        .agg(
            sum_sales_between(first, last).alias("period_sales"),
            sum_sales_between(first - 1, first - 1).alias("prior_month_sales"),
            sum_sales_between(0, last).alias("sales_ytd"),
            sum_sales_between(first - 12, last - 12).alias("prior_year_sales"),
            sum_sales_between(-12, last - 12).alias("ytd_prior_year"),
        )
        .withColumn(
            "mom_growth_pct", percent_change("period_sales", "prior_month_sales")
        )
        .withColumn(
            "yoy_growth_pct", percent_change("period_sales", "prior_year_sales")
        )
    )


def aggregate_presets_by_month(
    store_months: DataFrame, presets: DataFrame
) -> DataFrame:
    """Aggregate measures by month for the stores and promotion flag that each preset selects.

    All months are returned. `is_selected` flags those matching the preset's date filters, and `anchor` is the
    latest of these in which any store traded. A preset that matches no store gets one row of nulls.
    """
    non_date_dims = (*STORE_DIMENSIONS, "promo")
    measure_names = [
        name
        for name in store_months.columns
        if name not in ("store", "month_start", *non_date_dims)
    ]
    base_aggregates = stage(
        store_months.groupBy("month_start", *non_date_dims).agg(
            *map(measures.combined, measure_names)
        ),
        "slice-months",
    )
    monthly_slices = _aggregate_grouping_sets(
        base_aggregates,
        non_date_dims,
        ["month_start"],
        *map(measures.combined, measure_names),
    )
    filter_key = F.struct(
        _sliced_by([F.col(f"by_{name}") for name in non_date_dims]), *non_date_dims
    ).alias("setting")

    date_key = F.struct("year_no", "month_no").alias("dates")
    trading_months = _with_year_and_month(
        base_aggregates.filter(F.col("open_days") > 0)
    )
    anchors = (
        trading_months.cube("year_no", "month_no")
        .agg(F.max("month_start").alias("anchor"))
        .select(date_key, "anchor")
    )

    preset_keys = _normalise_presets(presets).select(
        "preset_id",
        date_key,
        F.struct(_preset_sliced_by(non_date_dims), *non_date_dims).alias("setting"),
    )
    matches_dates = (F.year("month_start") == F.col("dates.year_no")) & (
        F.month("month_start") == F.col("dates.month_no")
    )
    return (
        preset_keys.join(anchors, "dates", "left")
        .join(
            monthly_slices.select(filter_key, "month_start", *measure_names),
            "setting",
            "left",
        )
        .withColumn("is_selected", F.coalesce(matches_dates, F.lit(True)))
        .drop("dates", "setting")
    )


def selection_label() -> Column:
    """Build a report title from the year and store type filters, such as '2015 | All Types'."""
    year = F.coalesce(F.col("year_no").cast("string"), F.lit("All Years"))
    return F.concat_ws(" | ", year, F.coalesce("store_type", F.lit("All Types")))


def _count_trading_stores(store_months: DataFrame) -> DataFrame:
    """Compute the exact distinct count of stores with open days per slice.

    A store has one type and one tier, so counts are additive across those dimensions. Stores only need
    deduplicating across the other three, which expands each input row 8 times instead of 32.
    """
    trading_months = _with_year_and_month(store_months.filter(F.col("open_days") > 0))
    distinct_stores = _aggregate_grouping_sets(
        trading_months, _NON_STORE_DIMENSIONS, always=["store", *STORE_DIMENSIONS]
    )
    fixed_keys = [
        *_NON_STORE_DIMENSIONS,
        *(f"by_{name}" for name in _NON_STORE_DIMENSIONS),
    ]
    counts = _aggregate_grouping_sets(
        distinct_stores, STORE_DIMENSIONS, fixed_keys, F.count("*").alias("n_stores")
    )
    return counts.select(
        "*", _sliced_by([F.col(f"by_{name}") for name in SLICE_DIMENSIONS])
    )


def _aggregate_grouping_sets(
    df: DataFrame, dimensions: Sequence[str], always: Sequence[str], *aggregates: Column
) -> DataFrame:
    grouping_sets = [
        [*always, *subset]
        for n in range(len(dimensions) + 1)
        for subset in combinations(dimensions, n)
    ]
    return df.groupingSets(grouping_sets, *always, *dimensions).agg(
        *_grouped_dimension_names(dimensions), *aggregates
    )


def _grouped_dimension_names(dimensions: Sequence[str]) -> list[Column]:
    """Return each dimension's name if it is in the grouping set, to distinguish null values from subtotals."""
    return [
        F.when(F.grouping(name) == 0, F.lit(name)).alias(f"by_{name}")
        for name in dimensions
    ]


def _sliced_by(dimension_names: Sequence[Column]) -> Column:
    joined_names = F.concat_ws(",", *dimension_names)
    return F.when(joined_names == "", "all").otherwise(joined_names).alias("sliced_by")


def _preset_sliced_by(dimensions: Sequence[str]) -> Column:
    """Build `sliced_by` from the dimensions that a preset filters on."""
    return _sliced_by(
        [F.when(F.col(name).isNotNull(), F.lit(name)) for name in dimensions]
    )


def _with_year_and_month(df: DataFrame) -> DataFrame:
    return df.withColumns(calendar_columns("month_start", "year_no", "month_no"))


def _normalise_presets(presets: DataFrame) -> DataFrame:
    return presets.select("preset_id", *SLICE_DIMENSIONS).withColumn(
        "store_type", F.upper("store_type")
    )


def _slice_key() -> Column:
    """Build a null-safe join key for a slice. Null struct fields compare equal in a join."""
    return F.struct("sliced_by", *SLICE_DIMENSIONS)


def _join_slice_measures(
    filters: DataFrame, slices: DataFrame, measure_names: Sequence[str]
) -> DataFrame:
    keyed_filters = filters.select("*", _preset_sliced_by(SLICE_DIMENSIONS)).withColumn(
        "slice", _slice_key()
    )
    return keyed_filters.join(
        slices.select(_slice_key().alias("slice"), *measure_names), "slice", "left"
    )
