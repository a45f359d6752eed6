"""Task count estimates for stages that need far more memory than Spark infers from their shuffle size."""

from math import ceil

from pyspark.sql import DataFrame

from storelens.runtime import folders

INPUT_BYTES_PER_TASK = 8 << 20

_FILES_TO_MEASURE = 200


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate a task count from sampled input file sizes, with the default parallelism as a minimum."""
    spark = rows.sparkSession
    files = sorted(rows.inputFiles())
    stride = len(files) // _FILES_TO_MEASURE + 1
    sampled_paths = (
        folders.get_fs_and_path(spark, spark._jvm.java.net.URI(file))
        for file in files[::stride]
    )
    n_bytes = stride * sum(
        file_system.getFileStatus(path).getLen() for file_system, path in sampled_paths
    )
    return max(
        ceil(n_bytes / INPUT_BYTES_PER_TASK), spark.sparkContext.defaultParallelism
    )
