"""Check that every store reported each day exactly once. All checks run on uncleaned rows.

Reported days are encoded as one bitset per store and 64-day block, so the checks shuffle a small
fraction of the rows, and the number of blocks per store is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import bitsets
from storelens.functions.arithmetic import nan_to_null


def day_blocks(sales: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate `n_rows`, the `days` bitset, `first_date` and `last_date` per store and block of days.

    Rows with a null date form a separate block with no days. Also supports streaming DataFrames.
    """
    epoch_day = F.unix_date("sales_date")
    day_in_block = F.pmod(epoch_day, F.lit(bitsets.CAPACITY))
    return sales.groupBy("store", (epoch_day - day_in_block).alias("block_start")).agg(
        F.count("*").alias("n_rows"),
        bitsets.collect(day_in_block).alias("days"),
        F.min("sales_date").alias("first_date"),
        F.max("sales_date").alias("last_date"),
        *aggregates,
    )


def compute_store_coverage(blocks: DataFrame, *aggregates: Column) -> DataFrame:
    """Roll up `day_blocks` to `n_rows`, `days_present`, `first_date` and `last_date` per store."""
    return blocks.groupBy("store").agg(
        F.sum("n_rows").alias("n_rows"),
        F.coalesce(F.sum(bitsets.size("days")), F.lit(0)).alias("days_present"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *aggregates,
    )


def days_spanned(start_date: Column, end_date: Column) -> Column:
    """Return the number of days from `start_date` to `end_date` inclusive, or 0 if either is null."""
    return F.coalesce(F.datediff(end_date, start_date) + 1, F.lit(0)).cast("long")


def date_continuity(sales: DataFrame) -> DataFrame:
    """Count each store's missing days within the table's overall date range."""
    coverage = compute_store_coverage(
        day_blocks(sales.filter(F.col("store").isNotNull()))
    )
    missing_days = days_spanned(*_date_span(sales)) - F.col("days_present")
    return coverage.select(
        "store",
        "first_date",
        "last_date",
        "days_present",
        missing_days.alias("missing_days"),
    ).withColumn("has_gaps", F.col("missing_days") > 0)


def find_missing_date_runs(sales: DataFrame) -> DataFrame:
    """Find each store's runs of consecutive missing days within the table's overall date range."""
    blocks = day_blocks(sales.filter(F.col("store").isNotNull()))
    store_window = Window.partitionBy("store").orderBy("day")
    span_start, span_end = _date_span(sales)
    boundaries = _get_run_boundaries(blocks).withColumns(
        {
            "previous_day": F.lag("day").over(store_window),
            "next_day": F.lead("day").over(store_window),
            "span_start": span_start,
            "span_end": span_end,
        }
    )

    # A null day sorts first, so it has no next row only if the store never reported a date.
    is_first_day = F.col("day").isNotNull() & F.col("previous_day").isNull()
    never_reported = F.col("day").isNull() & F.col("next_day").isNull()
    gap_before = F.when(
        is_first_day | never_reported, _gap_between("previous_day", "day")
    )
    gap_after = F.when(F.col("ends_run"), _gap_between("day", "next_day"))
    gaps = boundaries.select(
        "store", "span_start", "span_end", F.inline(F.array(gap_before, gap_after))
    )

    is_leading = F.col("gap_start") == F.col("span_start")
    is_trailing = F.col("gap_end") == F.col("span_end")
    return gaps.filter(F.col("gap_start") <= F.col("gap_end")).select(
        "store",
        "gap_start",
        "gap_end",
        days_spanned(F.col("gap_start"), F.col("gap_end")).alias("gap_days"),
        F.when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
        .alias("gap_kind"),
    )


def duplicates(sales: DataFrame) -> DataFrame:
    """Find store-days with multiple rows. `n_versions` is 1 for exact duplicates and higher for conflicts."""
    value_columns = [
        nan_to_null("sales_amount").alias("sales_amount"),
        "customers",
        "is_open",
        "promo",
    ]
    versions = sales.groupBy("store", "sales_date", *value_columns).agg(
        F.count("*").alias("copies")
    )
    return (
        versions.groupBy("store", "sales_date")
        .agg(
            F.sum("copies").alias("n_rows"),
            (F.sum("copies") - 1).alias("duplicate_rows"),
            F.count("*").alias("n_versions"),
        )
        .filter(F.col("n_rows") > 1)
    )


def _date_span(sales: DataFrame) -> tuple[Column, Column]:
    return (
        sales.select(F.min("sales_date")).scalar(),
        sales.select(F.max("sales_date")).scalar(),
    )


def _get_run_boundaries(blocks: DataFrame) -> DataFrame:
    """Return the first and last `day` of each run of reported days in a block, or null for undated rows."""
    days, offset = F.col("days"), F.col("offset")
    run_starts = days.bitwiseAND(F.bitwise_not(F.shiftleft(days, 1)))
    run_ends = days.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(days, 1)))
    offsets = F.explode_outer(
        F.when(days.isNotNull(), bitsets.all_bit_positions())
    ).alias("offset")
    return (
        blocks.select("store", "block_start", "days", offsets)
        .filter(
            days.isNull() | bitsets.contains(run_starts.bitwiseOR(run_ends), offset)
        )
        .select(
            "store",
            F.date_from_unix_date(F.col("block_start") + offset).alias("day"),
            bitsets.contains(run_ends, offset).alias("ends_run"),
        )
    )


def _gap_between(previous_day_col: str, next_day_col: str) -> Column:
    """Return the range strictly between two reported days. A null bound extends it to `span_start` or `span_end`."""
    return F.struct(
        F.coalesce(F.date_add(previous_day_col, 1), "span_start").alias("gap_start"),
        F.coalesce(F.date_sub(next_day_col, 1), "span_end").alias("gap_end"),
    )
