"""Publishes the star schema for BI reporting: five fact tables and three dimensions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.bands import RED
from storelens.jobs import demand, gate, kpis
from storelens.operators import kpi, star
from storelens.operators.cleaning import clean_rows
from storelens.runtime import folders
from storelens.sources.sinks import write_table, write_tables
from storelens.sources.tables import SCHEMAS, read_folders, read_tables, table_path

DIMENSION_KEYS = {
    "dim_store": "store",
    "dim_date": "calendar_date",
    "dim_promo": "promo",
}

# Foreign key name -> (fact column, referenced dimension).
FOREIGN_KEYS = {
    "store": ("store", "dim_store"),
    "date": ("sales_date", "dim_date"),
    "promo": ("promo", "dim_promo"),
}

FACT_FOREIGN_KEYS = {
    "fact_sales": ("store", "date", "promo"),
    "fact_forecasts": ("store", "date"),
    "fact_kpi_index": ("store",),
    "fact_kpi_lift": ("store",),
    "fact_kpi_conversion": ("store",),
}

KPI_FACTS = {
    "fact_kpi_index": "weekly_revenue_index",
    "fact_kpi_lift": "promo_lift",
    "fact_kpi_conversion": "customer_conversion",
}


class QualityGateError(RuntimeError):
    """The refresh failed the quality gate. Its output may hold stale KPIs that must not be published with its sales."""


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Publish the star schema and return each table's counts of total rows and rows with unmatched foreign keys.

    `input_dir` is either a data directory or the output of a refresh. For a refresh, the stored KPIs and tiers
    are reused, and the cohort models' forecasts become `fact_forecasts`.
    """
    if folders.exists(spark, table_path(input_dir, "store_sales")):
        return publish(
            *read_tables(spark, input_dir, "store_sales", "stores", "forecasts"),
            output_dir,
        )
    if gate.read_status(spark, input_dir) == RED:
        raise QualityGateError(f"the gate of {input_dir} is red")
    sales = gate.read_clean_table(spark, input_dir)
    stores = gate.read_store_list(spark, input_dir)
    forecasts = read_folders(
        spark, [f"{input_dir}/{demand.FORECASTS}"], SCHEMAS["forecasts"]
    )
    return publish(
        sales, stores, forecasts, output_dir, kpis.read_kpi_tables(spark, input_dir)
    )


def publish(
    sales: DataFrame,
    stores: DataFrame,
    forecasts: DataFrame,
    output_dir: str,
    kpi_tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Write and audit the eight tables. Sales are scanned twice: to write `fact_sales`, then to pre-aggregate it."""
    fact_sales = write_table(
        clean_rows(sales).select(*star.FACT_COLUMNS), f"{output_dir}/fact_sales"
    )
    if kpi_tables:
        # Only the audit reads the pre-aggregated rows, so there is no benefit in staging them.
        aggregated_df, date_source_df = kpi.condense(fact_sales), fact_sales
    else:
        aggregated_df = date_source_df = kpis.preaggregate_sales(fact_sales)
        kpi_tables = {
            name: compute_kpi(aggregated_df) for name, compute_kpi in kpis.KPIS.items()
        }
    model_tables = {
        "fact_forecasts": forecasts,
        **{fact: kpi_tables[name] for fact, name in KPI_FACTS.items()},
        "dim_store": star.dim_store(stores, kpi_tables["store_tiers"]),
        "dim_date": star.dim_date(date_source_df, forecasts),
        "dim_promo": star.dim_promo(sales.sparkSession),
    }
    written_tables = write_tables(model_tables, output_dir)
    check_unique_keys(written_tables)
    audit_inputs = {"fact_sales": aggregated_df} | {
        name: df.withColumn("n_rows", F.lit(1)) for name, df in written_tables.items()
    }
    return reduce(
        DataFrame.unionByName,
        (_audit_table(name, audit_inputs) for name in audit_inputs),
    )


def read_model(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the tables of a published star schema and return them by name."""
    return {
        name: spark.read.parquet(f"{folder}/{name}")
        for name in (*FACT_FOREIGN_KEYS, *DIMENSION_KEYS)
    }


def register_views(spark: SparkSession, folder: str) -> None:
    """Register each table of a published star schema as a temporary view with the same name."""
    for name, df in read_model(spark, folder).items():
        df.createOrReplaceTempView(name)


def check_unique_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise `ValueError` if a dimension has duplicate keys, which would make reports double-count facts."""
    for name, key in DIMENSION_KEYS.items():
        duplicate = tables[name].groupBy(key).count().filter(F.col("count") > 1).first()
        if duplicate:
            raise ValueError(
                f"{name} has {duplicate['count']} rows for {key} {duplicate[key]}"
            )


def _audit_table(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows and unmatched foreign keys in a single pass, weighting each row by `n_rows`."""
    foreign_keys = FACT_FOREIGN_KEYS.get(name, ())
    key_counts_df = (
        tables[name]
        .groupBy(*(FOREIGN_KEYS[fk][0] for fk in foreign_keys))
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    counts = {"n_rows": F.zeroifnull(F.sum("n_rows"))} | {
        f"unmatched_{fk}": F.lit(None) for fk in FOREIGN_KEYS
    }
    for fk in foreign_keys:
        fact_column, dimension = FOREIGN_KEYS[fk]
        dim_keys_df = tables[dimension].select(
            F.col(DIMENSION_KEYS[dimension]).alias(dimension)
        )
        key_counts_df = key_counts_df.join(
            dim_keys_df, F.col(fact_column) == F.col(dimension), "left"
        )
        counts[f"unmatched_{fk}"] = F.zeroifnull(
            F.sum(F.when(F.col(dimension).isNull(), F.col("n_rows")))
        )
    agg_exprs = (
        expr.cast("long").alias(metric_name) for metric_name, expr in counts.items()
    )
    return key_counts_df.agg(F.lit(name).alias("table_name"), *agg_exprs)
