"""Backfill an incremental job by replaying historical data in arrival order."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.runtime import folders
from storelens.runtime.staging import new_scratch_path
from storelens.sources.sinks import write_tables
from storelens.sources.tables import (
    ARRIVAL_COLUMNS,
    read_table,
    table_path,
    read_table_stream,
)
from storelens.streaming.job import StreamJob

DEFAULT_LOADS = 3


def split_into_loads(
    spark: SparkSession, data_dir: str, table_name: str, n_loads: int = DEFAULT_LOADS
) -> dict[str, DataFrame]:
    """Split an input table into equal arrival-time intervals. Return the loads keyed by load id, oldest first."""
    df = read_table(spark, data_dir, table_name)
    filters = _build_arrival_filters(df, ARRIVAL_COLUMNS[table_name], n_loads)
    return {
        load_id: df.filter(condition)
        for load_id, condition in zip(_load_ids(n_loads), filters, strict=True)
    }


def replay(job: StreamJob, data_dir: str, n_loads: int = DEFAULT_LOADS) -> DataFrame:
    """Run a new streaming job over the full history of its input tables and return its result.

    The tables are staged as separate loads, then moved one at a time into the job's source directory
    to simulate file arrival in production.
    """
    spark = job.spark
    staging_dir = new_scratch_path(spark, "waiting")
    inbox_dir = new_scratch_path(spark, "inbox")
    for name in job.inputs:
        write_tables(
            split_into_loads(spark, data_dir, name, n_loads),
            table_path(staging_dir, name),
        )
        folders.create(spark, table_path(inbox_dir, name))

    query = job.writer(
        *(read_table_stream(spark, inbox_dir, name) for name in job.inputs)
    ).start()
    try:
        for load_id in _load_ids(n_loads):
            for name in job.inputs:
                folders.move(
                    spark,
                    f"{table_path(staging_dir, name)}/{load_id}",
                    f"{table_path(inbox_dir, name)}/{load_id}",
                )
            query.processAllAvailable()
    finally:
        query.stop()
    return job.result()


def _load_ids(n_loads: int) -> list[str]:
    return [f"backfill-{n + 1}-of-{n_loads}" for n in range(n_loads)]


def _build_arrival_filters(
    df: DataFrame, arrival_col: str, n_loads: int
) -> list[Column]:
    """Build one filter per load. Each row matches exactly one; rows with a null arrival time match the first."""
    min_ts, max_ts = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    cutoffs = (
        min_ts and str(min_ts + (max_ts - min_ts) / n_loads * n)
        for n in range(1, n_loads)
    )
    cutoff_filters = (
        F.coalesce(F.col(arrival_col) >= F.lit(ts).cast("timestamp_ntz"), F.lit(False))
        for ts in cutoffs
    )
    start_filters = [F.lit(True), *cutoff_filters, F.lit(False)]
    return [
        after_start & ~after_end for after_start, after_end in pairwise(start_filters)
    ]
