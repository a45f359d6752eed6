"""Per-store lookback windows that handle skew, such as one store holding a third of all rows.

A window partitioned by store sorts a whole store in one task. That works for a shop with one row a day,
but not for a web shop with one row per transaction. Skewed stores are therefore ranked with a distributed
sort and split into blocks. Each block overlaps the previous one, so its window frames are complete.
"""

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storelens.functions.arithmetic import integer_divide
from storelens.plans.ranking import POSITION, with_position
from storelens.runtime.staging import materialize_lookup

MAX_STORE_ROWS = 200_000
_BLOCKS_PER_LIMIT, _BLOCKS_PER_SLICE = 8, 3
_MAX_RANGE_PARTITIONS = 50_000


def with_lookback_columns(
    df: DataFrame,
    order_by: Sequence[str],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    lookback_rows: int,
    max_store_rows: int = MAX_STORE_ROWS,
) -> DataFrame:
    """Add `seq`, the 1-based row number per store in `order_by` order, and the columns from `build_columns`.

    `build_columns` receives the ordered window and may read or count up to `lookback_rows` preceding rows.
    Stores with more than `max_store_rows` rows are split, which changes the plan but never the result.
    """
    skewed_stores = df.groupBy("store").count().filter(F.col("count") > max_store_rows)
    skewed_stores = materialize_lookup(skewed_stores, "long-stores")
    if skewed_stores.isEmpty():
        window = Window.partitionBy("store").orderBy(*order_by)
        return df.withColumns(
            {"seq": F.row_number().over(window).cast("long"), **build_columns(window)}
        )

    non_skewed_rows = df.join(skewed_stores, "store", "left_anti").withColumn(
        "_is_borrowed", F.lit(False)
    )
    blocks = _split_into_overlapping_blocks(
        df,
        skewed_stores,
        order_by,
        lookback_rows,
        block_rows=max(max_store_rows // _BLOCKS_PER_LIMIT, lookback_rows),
    )
    window = Window.partitionBy("store", "_block").orderBy(POSITION, *order_by)
    return (
        blocks.unionByName(non_skewed_rows, allowMissingColumns=True)
        .withColumns(
            {
                "seq": F.coalesce(POSITION, F.row_number().over(window)),
                **build_columns(window),
            }
        )
        .filter(~F.col("_is_borrowed"))
        .drop(POSITION, "_block", "_is_borrowed")
    )


def _split_into_overlapping_blocks(
    df: DataFrame,
    skewed_stores: DataFrame,
    order_by: Sequence[str],
    lookback_rows: int,
    block_rows: int,
) -> DataFrame:
    """Number the skewed stores' rows and copy the last `lookback_rows` rows of each block into the next."""
    # Salting spreads large runs of exact duplicates across partitions. This salt is stable across task retries.
    salted = df.join(skewed_stores, "store", "left_semi").withColumn(
        "_salt", F.spark_partition_id()
    )
    # Duplicates compress very well, so sizing partitions by bytes would coalesce them again.
    n_partitions = min(
        ceil(
            skewed_stores.agg(F.sum("count")).first()[0]
            / (_BLOCKS_PER_SLICE * block_rows)
        ),
        _MAX_RANGE_PARTITIONS,
    )
    ranked = with_position(salted, [*order_by, "_salt"], ["store"], n_partitions)
    primary_block = integer_divide(F.col(POSITION) - 1, block_rows)
    last_overlap_block = integer_divide(F.col(POSITION) - 1 + lookback_rows, block_rows)
    block = F.explode(F.sequence(primary_block, last_overlap_block)).alias("_block")
    return ranked.select(*df.columns, POSITION, block).withColumn(
        "_is_borrowed", F.col("_block") != primary_block
    )
