"""Spark session configuration tuned for the jobs. All operators also work with a user-provided session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One store can account for a large share of rows, so split skewed joins even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Late data is never dropped, so streaming state never expires and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Sales rows expand to up to 20x their on-disk size during a sort. These settings split scans and large
# join partitions into partitions small enough to sort in memory.
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "24m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0",
}

# Maps (session, config key) to the original value followed by each active override, oldest first.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULT_SPARK_CONF`, overridden by `settings`. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("storelens").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Contexts may overlap, e.g. in micro-batches of concurrent streams."""
    override_token = object()
    with _conf_overrides_lock:
        current_conf = {key: spark.conf.get(key) for key in settings}
        for key, value in settings.items():
            _conf_overrides.setdefault((spark, key), {None: current_conf[key]})[
                override_token
            ] = value
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        with _conf_overrides_lock:
            for key in settings:
                values_by_token = _conf_overrides[spark, key]
                del values_by_token[override_token]
                spark.conf.set(key, next(reversed(values_by_token.values())))
                if len(values_by_token) == 1:
                    del _conf_overrides[spark, key]
