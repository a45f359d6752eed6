"""Benchmark stores against their peer groups: company, tier and store type.

A peer group can contain most of the stores, so its metrics are aggregated and joined back to avoid a
skewed window partition. Where that join is always broadcast, the date range bounds the group count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.arithmetic import percent, percent_change
from storelens.functions.codes import TIERS
from storelens.functions.dates import week_start
from storelens.operators import kpi, tiers
from storelens.operators.cleaning import filter_trading_rows
from storelens.operators.star import get_store_types
from storelens.plans.ranking import POSITION, with_position
from storelens.runtime.staging import materialize_lookup, stage
from storelens.sources.tables import create_small_dataframe

# Weekly metrics used to compare tiers, mapped to the column names of their averages.
_TIER_AVG_ALIASES = {
    "total_sales": "avg_weekly_sales",
    "sales_per_customer": "avg_sales_per_customer",
    "weekly_revenue_index": "avg_revenue_index",
}


def tier_benchmark(sales: DataFrame) -> DataFrame:
    """Average store-week metrics for the three tiers in one scan. A tier with any null average gets all zeros."""
    # Rows with a null date count towards a store's tier but are excluded from weekly metrics.
    has_date = F.col("sales_date").isNotNull()
    has_date_and_customers = has_date & kpi.has_customers()
    weekly_kpis = (
        tiers.filter_tiering_rows(sales)
        .groupBy("store", week_start())
        .agg(
            F.sum("sales_amount").alias("all_sales"),
            F.sum(F.when(has_date, F.col("sales_amount"))).alias("weekly_sales"),
            F.sum(F.when(has_date_and_customers, F.col("sales_amount"))).alias(
                "total_sales"
            ),
            F.sum(F.when(has_date_and_customers, F.col("customers"))).alias(
                "total_customers"
            ),
        )
        .transform(kpi.with_sales_per_customer)
        .transform(kpi.with_revenue_index)
    )
    store_totals = weekly_kpis.groupBy("store").agg(
        F.sum("all_sales").alias("total_sales"), *_sums_and_counts()
    )
    return _compute_tier_averages(tiers.with_tier(store_totals))


def tier_benchmark_from_kpis(
    store_tiers: DataFrame, conversion: DataFrame, revenue_index: DataFrame
) -> DataFrame:
    """Compute the same result as `tier_benchmark` from precomputed KPI tables."""
    weekly_kpis = conversion.unionByName(revenue_index, allowMissingColumns=True)
    return _compute_tier_averages(
        weekly_kpis.groupBy("store").agg(*_sums_and_counts()).join(store_tiers, "store")
    )


def revenue_share(sales: DataFrame) -> DataFrame:
    """Compute each store's monthly share of company revenue."""
    monthly_sales = kpi.monthly_sales(filter_trading_rows(sales))
    company_totals = monthly_sales.groupBy("month_start").agg(
        F.sum("monthly_sales").alias("company_sales")
    )
    return monthly_sales.join(F.broadcast(company_totals), "month_start").select(
        "store",
        "month_start",
        "monthly_sales",
        "company_sales",
        percent("monthly_sales", "company_sales").alias("revenue_share_pct"),
    )


def compare_revenue_to_tier(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compare each listed store's monthly revenue with the average of same-tier stores trading that month."""
    monthly_sales = stage(
        kpi.monthly_sales(tiers.filter_tiering_rows(sales)), "store-months"
    )
    store_tiers = tiers.compute_tiers_from_subtotals(
        monthly_sales, "monthly_sales"
    ).join(stores, "store", "left_semi")
    monthly_sales = monthly_sales.filter(F.col("month_start").isNotNull()).join(
        store_tiers, "store"
    )
    tier_averages = monthly_sales.groupBy("month_start", "tier").agg(
        F.avg("monthly_sales").alias("tier_avg_sales")
    )
    return monthly_sales.join(
        F.broadcast(tier_averages), ["month_start", "tier"]
    ).select(
        "store",
        "month_start",
        "tier",
        "monthly_sales",
        "tier_avg_sales",
        percent_change("monthly_sales", "tier_avg_sales").alias("vs_tier_pct"),
    )


def compare_store_to_type(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Rank stores within each non-null type, comparing daily sales and sales per customer with type averages."""
    store_totals = (
        filter_trading_rows(sales)
        .groupBy("store")
        .agg(
            F.sum("sales_amount").alias("revenue"),
            F.sum("customers").alias("customers"),
            F.count("*").alias("n_rows"),
        )
        .join(get_store_types(stores).filter(F.col("store_type").isNotNull()), "store")
        .withColumn("avg_daily_sales", F.col("revenue") / F.col("n_rows"))
    )
    ranked = with_position(
        store_totals, [F.desc("avg_daily_sales"), "store"], by=["store_type"]
    )
    type_averages = ranked.groupBy("store_type").agg(
        (F.sum("revenue") / F.sum("n_rows")).alias("type_avg_daily_sales"),
        F.try_divide(F.sum("revenue"), F.sum("customers")).alias(
            "type_sales_per_customer"
        ),
    )
    return ranked.join(
        materialize_lookup(type_averages, "type-peers"), "store_type"
    ).select(
        "store",
        "store_type",
        "avg_daily_sales",
        "type_avg_daily_sales",
        F.try_divide("revenue", "customers").alias("sales_per_customer"),
        "type_sales_per_customer",
        F.col(POSITION).alias("rank_in_type"),
    )


def _sums_and_counts() -> list[Column]:
    sums = [F.sum(metric).alias(f"sum_{metric}") for metric in _TIER_AVG_ALIASES]
    return sums + [F.count(metric).alias(f"n_{metric}") for metric in _TIER_AVG_ALIASES]


def _compute_tier_averages(store_totals: DataFrame) -> DataFrame:
    all_tiers = create_small_dataframe(
        store_totals.sparkSession, [(tier,) for tier in TIERS.values()], "tier string"
    )
    tier_averages = (
        store_totals.unionByName(all_tiers, allowMissingColumns=True)
        .groupBy("tier")
        .agg(
            *(
                F.try_divide(F.sum(f"sum_{metric}"), F.sum(f"n_{metric}")).alias(alias)
                for metric, alias in _TIER_AVG_ALIASES.items()
            )
        )
    )
    has_all_metrics = sum(
        F.col(name) for name in _TIER_AVG_ALIASES.values()
    ).isNotNull()
    output_columns = (
        F.when(has_all_metrics, F.col(name)).otherwise(0.0).alias(name)
        for name in _TIER_AVG_ALIASES.values()
    )
    return tier_averages.select("tier", *output_columns)
