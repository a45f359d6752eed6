"""Stage intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.runtime import folders
from storelens.runtime.session import session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 200_000

Stager = Callable[[DataFrame, str], DataFrame]

_WORKSPACE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
}
_scratch_paths: list[str] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a session on a single machine may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory and register it for deletion by `cleanup_scratch`."""
    path = f"{get_checkpoint_dir(spark)}/storelens-{label}-{uuid.uuid4().hex}"
    _scratch_paths.append(path)
    return path


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete the scratch directories created by this process. DataFrames backed by them become unreadable."""
    for path in list(_scratch_paths):
        _discard(spark, path)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to a Parquet staging table and read it back.

    This truncates lineage and gives Spark accurate size statistics. A join against the staged table is
    broadcast only if the table is small, and is otherwise a shuffle join, which Spark can split on a skewed key.
    Skew join optimization does not apply when joining directly to an aggregate.
    """
    return _store(rows.sparkSession, rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Stager]:
    """Yield a staging function for a job's intermediate tables, which are deleted on exit.

    Within the context, Spark forces skew join optimization, sends small Arrow batches to Python, and cleans up
    shuffle files as soon as each result is written. Materialize the job's final result with `stage` before exiting.
    """
    workspace_dir = new_scratch_path(spark, label)
    try:
        with session_settings(spark, _WORKSPACE_SETTINGS):
            yield lambda rows, name: _store(
                spark, rows, f"{workspace_dir}/{name}-{uuid.uuid4().hex}"
            )
    finally:
        _discard(spark, workspace_dir)


def broadcast_if_small(rows: DataFrame) -> DataFrame | None:
    """Add a broadcast hint to a narrow DataFrame, or return None if it exceeds `MAX_BROADCAST_ROWS`.

    The size check stops scanning once the limit is exceeded.
    """
    return F.broadcast(rows) if rows.offset(MAX_BROADCAST_ROWS).isEmpty() else None


def materialize_lookup(
    rows: DataFrame, label: str, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Stage a narrow, typically small aggregate for a join, adding a broadcast hint if it is within `max_rows`."""
    staged_df = stage(rows, label)
    return F.broadcast(staged_df) if staged_df.count() <= max_rows else staged_df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Use instead of `stage` when partitioning and order matter rather than size statistics."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def _store(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _discard(spark: SparkSession, scratch_path: str) -> None:
    _scratch_paths.remove(scratch_path)
    fs, hadoop_path = folders.get_fs_and_path(spark, scratch_path)
    fs.delete(hadoop_path, True)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="storelens-", ignore_cleanup_errors=True)
