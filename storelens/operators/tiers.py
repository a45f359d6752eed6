"""Assign bottom, mid and top revenue tiers so that stores are compared with peers of similar size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.codes import TIERS, translate
from storelens.operators.cleaning import (
    filter_open_rows,
    filter_trading_rows,
    filter_raw_open_rows,
)
from storelens.plans import ranking

NO_TIER = "No Tier"


def store_tiers(sales: DataFrame) -> DataFrame:
    """Compute the governed tiers from exact terciles of all-time store totals. Equal totals share a tier."""
    return compute_tiers_from_subtotals(filter_tiering_rows(sales), "sales_amount")


def filter_tiering_rows(sales: DataFrame) -> DataFrame:
    """Return the rows used for governed tiers: clean open days with a non-null store, even if the date is null."""
    return filter_open_rows(sales).filter(F.col("store").isNotNull())


def compute_tiers_from_subtotals(subtotals: DataFrame, amount_column: str) -> DataFrame:
    """Compute the governed tiers from any subtotals of `filter_tiering_rows`, avoiding a second scan of sales."""
    return with_tier(
        _aggregate_store_totals(subtotals, amount_column).filter(
            F.col("total_sales").isNotNull()
        )
    )


def with_tier(totals: DataFrame) -> DataFrame:
    """Add `tier` and `tier_rank` based on `total_sales`. Expects one row per store."""
    ranked = ranking.with_position(totals, ["total_sales", "store"])
    terciles = ranked.select(
        *(ranking.lower_quantile("total_sales", tercile, 3) for tercile in (1, 2))
    ).first()
    return _assign_tercile_tiers(ranked, F.lit(list(terciles))).select(
        *totals.columns, "tier", "tier_rank"
    )


def compute_approximate_tiers(
    sales: DataFrame, relative_error: float = 0.0001
) -> DataFrame:
    """Compute tiers from approximate terciles to avoid a global sort. Every row includes the cutoffs."""
    totals = _aggregate_store_totals(filter_tiering_rows(sales), "sales_amount")
    terciles = F.percentile_approx(
        "total_sales", [1 / 3, 2 / 3], round(1 / relative_error)
    )
    return _assign_tercile_tiers(totals, totals.select(terciles).scalar()).select(
        "store", "total_sales", "low_cut", "high_cut", "tier"
    )


def compute_equal_count_tiers(sales: DataFrame) -> DataFrame:
    """Compute the warehouse variant: three equal-count tiers by uncleaned totals. Store number breaks ties."""
    return _assign_equal_count_tiers(
        _aggregate_store_totals(filter_raw_open_rows(sales), "sales_amount"),
        "total_sales",
    )


def compute_yearly_tiers(sales: DataFrame) -> DataFrame:
    """Assign stores to three equal-count tiers independently for each calendar year."""
    totals = (
        filter_trading_rows(sales)
        .groupBy(F.year("sales_date").alias("year_no"), "store")
        .agg(F.sum("sales_amount").alias("annual_sales"))
    )
    return _assign_equal_count_tiers(totals, "annual_sales", by=["year_no"])


def tier_migration(yearly_tiers: DataFrame) -> DataFrame:
    """Count stores per tier transition between consecutive years of `compute_yearly_tiers` output."""
    # A store's tier is its `to_rank` in the same year and its `from_rank` in the next.
    current_year_row = ("year_no", F.lit(None), "tier_rank")
    next_year_row = (F.col("year_no") + 1, "tier_rank", F.lit(None))
    transitions = (
        yearly_tiers.select(
            "store",
            F.stack(F.lit(2), *current_year_row, *next_year_row).alias(
                "year_no", "from_rank", "to_rank"
            ),
        )
        .groupBy("year_no", "store")
        .agg(F.max("from_rank").alias("from_rank"), F.max("to_rank").alias("to_rank"))
        .groupBy("year_no", "from_rank", "to_rank")
        .agg(F.count("*").alias("n_stores"))
    )
    year_window = Window.partitionBy("year_no")
    has_both_years = (F.count("from_rank").over(year_window) > 0) & (
        F.count("to_rank").over(year_window) > 0
    )
    return (
        transitions.withColumn("is_comparable", has_both_years)
        .filter("is_comparable")
        .select(
            "year_no",
            translate("from_rank", TIERS).alias("from_tier"),
            translate("to_rank", TIERS).alias("to_tier"),
            "n_stores",
        )
        .fillna(NO_TIER)
    )


def _aggregate_store_totals(df: DataFrame, amount_column: str) -> DataFrame:
    return df.groupBy("store").agg(F.sum(amount_column).alias("total_sales"))


def _assign_tercile_tiers(totals: DataFrame, terciles: Column) -> DataFrame:
    """Assign tiers from an array of two cutoffs. A total equal to a cutoff gets the lower tier."""
    total = F.col("total_sales")
    rank = (
        F.when(total <= F.col("low_cut"), 1)
        .when(total <= F.col("high_cut"), 2)
        .otherwise(3)
    )
    return (
        totals.withColumn("cuts", terciles)
        .withColumns({"low_cut": F.col("cuts")[0], "high_cut": F.col("cuts")[1]})
        .withColumn("tier_rank", rank)
        .withColumn("tier", translate("tier_rank", TIERS))
    )


def _assign_equal_count_tiers(
    totals: DataFrame, total_column: str, by: Sequence[str] = ()
) -> DataFrame:
    ranked = ranking.with_position(totals, [total_column, "store"], by)
    bucketed = ranked.select(
        *totals.columns, ranking.equal_count_bucket(len(TIERS)).alias("tier_rank")
    )
    return bucketed.withColumn("tier", translate("tier_rank", TIERS))
