"""End-to-end pipeline from delivered files to forecasts: quality gate, KPIs, analyses and models.

On completion, each stage writes a manifest listing its datasets. A restart skips stages whose manifest and
datasets are complete, unless the input files or the settings have changed.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from storelens.forecasting.cohorts import Boosting, Split
from storelens.forecasting.features import build_forecast_features
from storelens.functions.bands import RED
from storelens.jobs import demand, exploration, gate, kpis
from storelens.operators.quality import ReadinessThresholds
from storelens.runtime import folders
from storelens.sources import deliveries
from storelens.sources.sinks import write_table, write_tables
from storelens.sources.tables import create_small_dataframe

logger = logging.getLogger(__name__)

MANIFESTS = "receipts"

# Analyses charted on the dashboard. The exploration job also publishes their supporting tables.
CHARTED_ANALYSES = (
    "revenue_by_store_type",
    "monthly_revenue_trend",
    "promo_lift_histogram",
    "tier_benchmark",
    "mom_volatility",
    "index_heatmap",
)

Publisher = Callable[[], Mapping[str, DataFrame]]


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    thresholds: ReadinessThresholds = ReadinessThresholds(),
    split: Split = Split(),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Run or resume the refresh and list the published datasets. A red gate status blocks all downstream stages."""
    downstream_stages = {
        "kpi": partial(kpis.publish, spark, output_dir, output_dir),
        "analysis": partial(_publish_analyses, spark, output_dir),
        "forecast": partial(_publish_forecasts, spark, output_dir, split, boosting),
    }
    input_fingerprint = repr(
        (deliveries.compute_fingerprint(spark, input_dir), thresholds, split, boosting)
    )
    publish_gate = partial(_publish_gate, spark, input_dir, output_dir, thresholds)
    manifest_entries = _run_stage(
        spark, output_dir, "gate", publish_gate, built_on=input_fingerprint
    )
    status = gate.read_status(spark, output_dir)
    if status == RED:
        logger.warning(
            "The gate is red, so the later stages do not run. See %s/%s.",
            output_dir,
            gate.REPORT,
        )
    else:
        for stage, publish in downstream_stages.items():
            manifest_entries += _run_stage(
                spark, output_dir, stage, publish, built_on=manifest_entries[-1].attempt
            )
    summary_rows = [
        (entry.stage, entry.dataset, entry.n_rows, status) for entry in manifest_entries
    ]
    return create_small_dataframe(
        spark,
        summary_rows,
        "stage string, dataset string, n_rows bigint, gate_status string",
    )


def _run_stage(
    spark: SparkSession, folder: str, stage: str, publish: Publisher, built_on: str
) -> list[Row]:
    """Run a stage unless it is up to date, and return its manifest with one entry per dataset.

    The manifest records the upstream stage's attempt ID in `built_on`. Rerunning a stage therefore
    invalidates all downstream manifests, even if the run stops before reaching those stages.
    """
    manifest_path = f"{folder}/{MANIFESTS}/{stage}"
    if folders.is_complete(spark, manifest_path):
        manifest_df = spark.read.parquet(manifest_path)
        manifest = manifest_df.collect()
        outputs_complete = all(
            folders.is_complete(spark, f"{folder}/{entry.dataset}")
            for entry in manifest
        )
        if manifest and outputs_complete and manifest[0].built_on == built_on:
            logger.info("Stage %s is already finished.", stage)
            return manifest
        # Truncate the manifest first, so a partially overwritten stage is never treated as complete.
        write_table(
            create_small_dataframe(spark, [], manifest_df.schema.toDDL()), manifest_path
        )
    logger.info("Running stage %s.", stage)
    row_counts = (
        df.agg(F.lit(name).alias("dataset"), F.count("*").alias("n_rows"))
        for name, df in publish().items()
    )
    metadata_cols = {
        "stage": F.lit(stage),
        "attempt": F.lit(uuid.uuid4().hex),
        "built_on": F.lit(built_on),
    }
    return write_table(
        reduce(DataFrame.union, row_counts).withColumns(metadata_cols), manifest_path
    ).collect()


def _publish_gate(
    spark: SparkSession, input_dir: str, folder: str, thresholds: ReadinessThresholds
) -> dict[str, DataFrame]:
    report_df = gate.run(spark, input_dir, folder, thresholds)
    return {gate.REPORT: report_df, gate.CLEAN: gate.read_clean_table(spark, folder)}


def _publish_analyses(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    analyses = exploration.build_analyses(spark, folder)
    return write_tables({name: analyses[name] for name in CHARTED_ANALYSES}, folder)


def _publish_forecasts(
    spark: SparkSession, folder: str, split: Split, boosting: Boosting
) -> dict[str, DataFrame]:
    features_df = build_forecast_features(gate.read_clean_table(spark, folder))
    return {
        demand.FORECASTS: demand.publish_forecasts(features_df, folder, split, boosting)
    }
