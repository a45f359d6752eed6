"""Publishes the five governed KPI tables from the clean table."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.arithmetic import mean_of_rounded
from storelens.functions.codes import TIERS
from storelens.jobs.gate import CLEAN, read_clean_table
from storelens.operators import kpi, tiers
from storelens.plans import ranking
from storelens.runtime.concurrency import map_concurrently
from storelens.runtime.staging import stage
from storelens.sources.sinks import write_table

# Each function takes the pre-aggregated output of `kpi.condense`.
KPIS = {
    "weekly_revenue_index": kpi.weekly_revenue_index,
    "promo_lift": partial(kpi.promo_lift, weight="n_rows"),
    "customer_conversion": kpi.customer_conversion,
    "mom_growth": kpi.mom_growth,
    "store_tiers": tiers.store_tiers,
}


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Publish the KPI tables and return summary statistics, with one `figure` per `dataset` and `statistic`."""
    aggregated_df = preaggregate_sales(read_clean_table(spark, input_dir))
    return summarise(aggregated_df, _write_kpi_tables(aggregated_df, output_dir))


def publish(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the KPI tables and return them by name."""
    return _write_kpi_tables(
        preaggregate_sales(read_clean_table(spark, input_dir)), output_dir
    )


def preaggregate_sales(sales: DataFrame) -> DataFrame:
    """Pre-aggregate sales and stage the result, so all KPIs in a job share a single scan."""
    return stage(kpi.condense(sales), "condensed-sales")


def read_kpi_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the KPI tables from a run's output directory and return them by name."""
    return map_concurrently(lambda name: spark.read.parquet(f"{folder}/{name}"), KPIS)


def summarise(aggregated_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and summary statistics of each table as a sanity check on the run."""
    lift_df = tables["promo_lift"].select("promo_lift_pct", "store", "month_start")
    datasets = {
        CLEAN: aggregated_df,
        **tables,
        "promo_lift": ranking.with_position(lift_df, lift_df.columns),
    }
    statistics = {
        CLEAN: {
            "rows": F.zeroifnull(F.sum("n_rows")),
            "stores": F.count_distinct("store"),
        },
        "weekly_revenue_index": {
            "mean": mean_of_rounded("weekly_revenue_index", kpi.INDEX_DECIMALS)
        },
        "promo_lift": {"median": ranking.median("promo_lift_pct")},
        "customer_conversion": {
            "mean": mean_of_rounded("sales_per_customer", kpi.DECIMALS)
        },
        "mom_growth": {"mean": mean_of_rounded("mom_growth_pct", kpi.DECIMALS)},
        "store_tiers": {
            tier: F.count_if(F.col("tier") == tier) for tier in TIERS.values()
        },
    }
    return reduce(
        DataFrame.union,
        (_summarise_table(name, datasets[name], statistics[name]) for name in datasets),
    )


def _write_kpi_tables(
    aggregated_df: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    return map_concurrently(
        lambda name: write_table(KPIS[name](aggregated_df), f"{output_dir}/{name}"),
        KPIS,
    )


def _summarise_table(
    name: str, df: DataFrame, statistics: Mapping[str, Column]
) -> DataFrame:
    statistics = {"rows": F.count("*"), **statistics}
    stats_df = df.agg(
        *(
            expr.cast("double").alias(stat_name)
            for stat_name, expr in statistics.items()
        )
    )
    return stats_df.withColumn("dataset", F.lit(name)).unpivot(
        "dataset", list(statistics), "statistic", "figure"
    )
