"""Exact ranks and order statistics for groups that are too large for one task.

`row_number`, `ntile` and `percentile` all shuffle a whole group into one partition. This module
range-partitions and sorts the rows instead. A row's position is its index within its partition plus
its group's row count in the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.arithmetic import ColumnOrName, integer_divide
from storelens.runtime.staging import materialize_lookup, stage

POSITION, GROUP_SIZE = "position", "group_size"


def with_position(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    n_partitions: int | None = None,
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    Rows that tie on `order_by` share a partition, so end `order_by` with a tiebreaker column.
    The `by` columns must not be null. Without `n_partitions`, Spark sizes the partitions by bytes.
    """
    sort_keys = [*by, *order_by]
    partitioned = (
        df.repartitionByRange(n_partitions, *sort_keys)
        if n_partitions
        else df.repartitionByRange(*sort_keys)
    )
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_row_id": F.monotonically_increasing_id(),
    }
    # Range bounds are sampled, so stage the result to give both reads below the same partitioning.
    staged = stage(
        partitioned.sortWithinPartitions(*sort_keys).withColumns(id_columns), "ranking"
    )
    running_window = Window.partitionBy(*by).orderBy("_slice")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = F.sum("n_rows").over(running_window) - F.col("n_rows")
    partition_offsets = (
        staged.groupBy(*by, "_slice")
        .agg(F.count("*").alias("n_rows"), F.min("_row_id").alias("first_id"))
        .select(
            *by,
            "_slice",
            (preceding_rows + 1 - F.col("first_id")).alias("_id_to_position"),
            F.sum("n_rows").over(group_window).alias(GROUP_SIZE),
        )
    )
    joined = staged.join(
        materialize_lookup(partition_offsets, "slices"), [*by, "_slice"]
    )
    position = F.col("_row_id") + F.col("_id_to_position")
    return joined.select(*df.columns, position.alias(POSITION), GROUP_SIZE)


def equal_count_bucket(n_buckets: int) -> Column:
    """Compute `ntile` over `with_position` output. Bucket sizes differ by at most one, larger buckets first."""
    group_size = F.col(GROUP_SIZE)
    bucket = F.lit(1)
    for bucket_no in range(1, n_buckets):
        last_position = integer_divide(group_size, n_buckets) * bucket_no + F.least(
            group_size % n_buckets, F.lit(bucket_no)
        )
        bucket += (F.col(POSITION) > last_position).cast("int")
    return bucket


def lower_quantile(column: str, numerator: int, denominator: int) -> Column:
    """Aggregate `with_position` output to the largest value at or below the interpolated quantile."""
    target_position = (
        integer_divide((F.col(GROUP_SIZE) - 1) * numerator, denominator) + 1
    )
    return F.max(F.when(F.col(POSITION) == target_position, F.col(column)))


def median(column: str) -> Column:
    """Aggregate `with_position` output to its middle value, or the mean of the middle two."""
    is_middle = F.abs(2 * F.col(POSITION) - F.col(GROUP_SIZE) - 1) <= 1
    return F.avg(F.when(is_middle, F.col(column)))
