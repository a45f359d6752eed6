"""Data quality gate: validates delivered CSV files and writes a quality report and the clean table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import cleaning, quality
from storelens.operators.quality import (
    NULL_PCT_COLUMNS,
    REQUIRED_COLUMNS,
    ReadinessThresholds,
)
from storelens.runtime.concurrency import map_concurrently
from storelens.runtime.session import SMALL_PARTITION_CONF, session_settings
from storelens.runtime.staging import stage
from storelens.sources.deliveries import FIELDS_BY_SOURCE, LINE_COLUMNS, read_lines
from storelens.sources.extra_columns import pivot_extras
from storelens.sources.sinks import write_json, write_table

REPORT = "dq_report"
CLEAN = "clean"
QUARANTINE = "quarantine"
ROUTES = "routes"
ROUTED = "routed"
STORE_LIST = "store_list"


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    thresholds: ReadinessThresholds = ReadinessThresholds(),
    keep_extras: bool = False,
) -> DataFrame:
    """Validate the input files and return the quality report. The clean table is written regardless of gate status.

    `input_dir` contains `sales_files` and `store_files`, either as tables or as directories of CSV files.
    The clean table is partitioned by year, and the latest record per store is written to a separate table. With
    `keep_extras`, the clean table also includes all extra source columns and each row's source file and line.
    """
    # Stage the parsed rows: both outputs use them, and reading them back is much cheaper than reparsing.
    parsed_tables = map_concurrently(
        lambda name: stage(read_lines(spark, input_dir, name, keep_extras), name),
        FIELDS_BY_SOURCE,
    )
    sales, stores = parsed_tables["sales_files"].drop("is_malformed"), parsed_tables[
        "store_files"
    ].drop(*LINE_COLUMNS, "loaded_at")
    if keep_extras:
        sales, stores = pivot_extras(sales, "sales"), pivot_extras(stores, "store")
    else:
        sales = sales.drop(*LINE_COLUMNS)
    writers = {
        CLEAN: lambda: publish_clean_table(
            sales, output_dir, partition_by=["year_no"], stores=stores
        ),
        STORE_LIST: lambda: write_table(
            cleaning.get_latest_store_records(parsed_tables["store_files"]),
            f"{output_dir}/{STORE_LIST}",
        ),
        REPORT: lambda: publish_report(
            cleaning.with_store_attributes(sales, stores), output_dir, thresholds
        ),
    }
    return map_concurrently(lambda name: writers[name](), writers)[REPORT]


def publish_clean_table(
    sales: DataFrame,
    output_dir: str,
    partition_by: Sequence[str] = (),
    stores: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the clean table, joining attributes from `stores` if provided. Unrecognised columns pass through.

    A sort-merge join clusters rows by store, so each file holds a store's free-text values once. In input order,
    the values of a large retail chain overflow Parquet's dictionary and are then repeated for every row.
    """
    enriched_df = (
        sales
        if stores is None
        else cleaning.with_store_attributes(sales, stores.hint("merge"))
    )
    with session_settings(
        sales.sparkSession, {} if stores is None else SMALL_PARTITION_CONF
    ):
        return write_table(
            cleaning.build_clean_table(enriched_df),
            f"{output_dir}/{CLEAN}",
            partition_by,
        )


def read_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the clean table from a gate run's output directory."""
    return spark.read.parquet(f"{folder}/{CLEAN}")


def read_store_list(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest record per store from a gate run's output directory."""
    return spark.read.parquet(f"{folder}/{STORE_LIST}")


def read_status(spark: SparkSession, folder: str) -> str:
    """Read the gate status from a gate run's output directory."""
    return (
        spark.read.schema("gate_status string")
        .json(f"{folder}/{REPORT}")
        .first()
        .gate_status
    )


def publish_report(
    sales: DataFrame,
    output_dir: str,
    thresholds: ReadinessThresholds = ReadinessThresholds(),
) -> DataFrame:
    """Write the quality report as one nested JSON record and return it as a flat row."""
    report_df = quality.build_quality_report(sales, thresholds)
    null_pct_names = dict(zip(REQUIRED_COLUMNS, NULL_PCT_COLUMNS, strict=True))
    nested_df = report_df.select(
        F.struct(
            "n_rows", F.lit(len(sales.columns)).alias("n_columns"), "clean_rows"
        ).alias("shape"),
        F.struct(
            *(
                F.col(flat_name).alias(name)
                for name, flat_name in null_pct_names.items()
            )
        ).alias("null_pct"),
        F.struct("duplicate_rows", "negative_rows", "closed_sales_rows").alias(
            "integrity"
        ),
        F.struct("stores_with_gaps", "max_gap_days").alias("date_continuity"),
        "readiness_score",
        "gate_status",
    )
    null_pct_cols = [
        F.col("null_pct")[name].alias(flat_name)
        for name, flat_name in null_pct_names.items()
    ]
    written_df = write_json(nested_df, f"{output_dir}/{REPORT}")
    return written_df.select(
        "*", "shape.*", "integrity.*", "date_continuity.*", *null_pct_cols
    ).select(report_df.columns)


def publish_quarantine(sales: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the quarantine table with the rows rejected by cleaning and their rejection reasons."""
    return write_table(cleaning.rejected_rows(sales), f"{output_dir}/{QUARANTINE}")


def publish_routing(
    sales: DataFrame,
    output_dir: str,
    thresholds: ReadinessThresholds = ReadinessThresholds(),
) -> DataFrame:
    """Write all rows partitioned by `route` (`pass`, `review` or `block`) and return the route per store-week."""
    routes_df = write_table(
        quality.compute_store_week_routes(sales, thresholds), f"{output_dir}/{ROUTES}"
    )
    write_table(
        quality.with_route(sales, routes_df),
        f"{output_dir}/{ROUTED}",
        partition_by=["route"],
    )
    return routes_df
