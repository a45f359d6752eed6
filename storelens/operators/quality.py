"""Data quality gate: score the completeness of raw rows and route them to pass, review or block.

Only missing values lower the readiness score. Duplicates, invalid amounts and date gaps are reported
separately for the data owners.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.arithmetic import ColumnOrName, nan_to_null, divide_half_even
from storelens.functions.bands import AMBER, GREEN, RED
from storelens.functions.codes import translate
from storelens.functions.dates import week_start
from storelens.operators import cleaning, continuity
from storelens.runtime.staging import materialize_lookup

# Columns that should be non-null in every sales row.
REQUIRED_COLUMNS = (
    "store",
    "sales_date",
    "sales_amount",
    "customers",
    "is_open",
    "promo",
)

ROUTES = {GREEN: "pass", AMBER: "review", RED: "block"}

NULL_PCT_COLUMNS = tuple(f"{name}_null_pct" for name in REQUIRED_COLUMNS)
_NULL_COUNT_COLUMNS = tuple(f"{name}_nulls" for name in REQUIRED_COLUMNS)
_ROW_CHECKS = ("negative_rows", "closed_sales_rows", "clean_rows")


@dataclass(frozen=True)
class ReadinessThresholds:
    """Minimum readiness scores for an automatic pass (green) and for review (amber)."""

    green: float = 90
    amber: float = 70


def gate_status(
    score: Column, thresholds: ReadinessThresholds = ReadinessThresholds()
) -> Column:
    """Classify a readiness score as green, amber or red. A null score is red."""
    return (
        F.when(score >= thresholds.green, GREEN)
        .when(score >= thresholds.amber, AMBER)
        .otherwise(RED)
    )


def compute_readiness(
    sales: DataFrame,
    by: Sequence[ColumnOrName] = (),
    thresholds: ReadinessThresholds = ReadinessThresholds(),
) -> DataFrame:
    """Compute null rates, `readiness_score`, `gate_status` and `route` per group. Supports streaming input."""
    return _with_readiness_score(
        sales.groupBy(*by).agg(F.count("*").alias("n_rows"), *_null_counts()),
        thresholds,
    )


def compute_null_rates(sales: DataFrame) -> DataFrame:
    """Return one row per required column with its null count and null percentage."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(count).alias("null_rows"),
            F.col(pct).alias("null_pct"),
        )
        for name, count, pct in zip(
            REQUIRED_COLUMNS, _NULL_COUNT_COLUMNS, NULL_PCT_COLUMNS, strict=True
        )
    )
    return compute_readiness(sales).select(F.inline(F.array(*column_stats)))


def compute_store_week_routes(
    sales: DataFrame, thresholds: ReadinessThresholds = ReadinessThresholds()
) -> DataFrame:
    """Score and route each store-week. A null store or week forms its own group."""
    scored = compute_readiness(sales, ["store", week_start()], thresholds)
    return scored.select(
        "store", "week_start", "n_rows", "readiness_score", "gate_status", "route"
    )


def with_route(sales: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the `route` of each row's store-week.

    Nearly all weeks pass, so only the non-passing weeks are joined.
    """
    flagged_weeks = routes.filter(F.col("route") != ROUTES[GREEN]).select(
        F.col("store").alias("_store"), F.col("week_start").alias("_week"), "route"
    )
    join_condition = F.col("store").eqNullSafe(
        F.col("_store")
    ) & week_start().eqNullSafe(F.col("_week"))
    routed = sales.join(
        materialize_lookup(flagged_weeks, "held-weeks"), join_condition, "left"
    )
    return routed.drop("_store", "_week").fillna({"route": ROUTES[GREEN]})


def compute_file_routes(
    files: DataFrame,
    parsed_lines: DataFrame,
    thresholds: ReadinessThresholds = ReadinessThresholds(),
) -> DataFrame:
    """Score and route each input file based on its parsed lines. Files with no lines are blocked."""
    counts = parsed_lines.groupBy("file_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_malformed").alias("malformed_rows"),
        F.count_if(cleaning.is_clean()).alias("clean_rows"),
        *_null_counts(),
    )
    count_columns = ["n_rows", "malformed_rows", "clean_rows"]
    file_counts = (
        files.select("file_id", "file_name")
        .join(counts, "file_id", "left")
        .fillna(0, count_columns)
    )
    return _with_readiness_score(file_counts, thresholds).select(
        "file_id",
        "file_name",
        *count_columns,
        "readiness_score",
        "gate_status",
        "route",
    )


def build_quality_report(
    sales: DataFrame, thresholds: ReadinessThresholds = ReadinessThresholds()
) -> DataFrame:
    """Build a one-row report of all table-level quality checks in a single scan."""
    blocks = continuity.day_blocks(
        sales,
        *_null_counts(),
        F.count_if(cleaning.has_negative_sales()).alias("negative_rows"),
        F.count_if(cleaning.has_sales_while_closed()).alias("closed_sales_rows"),
        F.count_if(cleaning.is_clean()).alias("clean_rows"),
    )
    coverage = continuity.compute_store_coverage(
        blocks, *_sums_or_zero(*_NULL_COUNT_COLUMNS, *_ROW_CHECKS)
    )
    distinct_keys = F.col("days_present") + (F.col("sales_date_nulls") > 0).cast("long")
    coverage = coverage.withColumn("duplicate_rows", F.col("n_rows") - distinct_keys)

    # Stores with equal `days_present` have equal `missing_days`, so grouping leaves at most one row per day of the span.
    count_columns = ("n_rows", "duplicate_rows", *_NULL_COUNT_COLUMNS, *_ROW_CHECKS)
    known_store_days = F.when(F.col("store").isNotNull(), F.col("days_present")).alias(
        "days_present"
    )
    coverage_groups = coverage.groupBy(known_store_days).agg(
        F.count("store").alias("n_stores"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *_sums_or_zero(*count_columns),
    )
    global_window = Window.partitionBy()
    span_days = continuity.days_spanned(
        F.min("first_date").over(global_window), F.max("last_date").over(global_window)
    )
    stores_with_gaps = F.when(F.col("missing_days") > 0, F.col("n_stores"))
    totals = coverage_groups.withColumn(
        "missing_days", span_days - F.col("days_present")
    ).agg(
        *_sums_or_zero(*count_columns),
        F.coalesce(F.sum(stores_with_gaps), F.lit(0)).alias("stores_with_gaps"),
        F.coalesce(F.max("missing_days"), F.lit(0)).alias("max_gap_days"),
    )
    return _with_readiness_score(totals, thresholds).select(
        "n_rows",
        *NULL_PCT_COLUMNS,
        "readiness_score",
        "gate_status",
        "duplicate_rows",
        "negative_rows",
        "closed_sales_rows",
        "stores_with_gaps",
        "max_gap_days",
        "clean_rows",
    )


def _null_counts() -> list[Column]:
    columns = (
        nan_to_null(name) if name == "sales_amount" else F.col(name)
        for name in REQUIRED_COLUMNS
    )
    return [
        F.count_if(column.isNull()).alias(name)
        for column, name in zip(columns, _NULL_COUNT_COLUMNS, strict=True)
    ]


def _sums_or_zero(*names: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]


def _with_readiness_score(
    counts: DataFrame, thresholds: ReadinessThresholds
) -> DataFrame:
    """Score null counts in integer basis points, so floating-point error cannot change a group's route."""
    n_rows = F.when(F.col("n_rows") > 0, F.col("n_rows"))
    null_bps = [
        divide_half_even(F.col(name) * 10_000, n_rows) for name in _NULL_COUNT_COLUMNS
    ]
    null_rates = {
        name: bps / 100 for name, bps in zip(NULL_PCT_COLUMNS, null_bps, strict=True)
    }
    return (
        counts.withColumns(
            {**null_rates, "_present": sum(10_000 - bps for bps in null_bps)}
        )
        .withColumn(
            "readiness_score", divide_half_even(F.col("_present"), len(null_bps)) / 100
        )
        .withColumn("gate_status", gate_status(F.col("readiness_score"), thresholds))
        .withColumn("route", translate("gate_status", ROUTES))
        .drop("_present")
    )
