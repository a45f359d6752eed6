"""Lookup joins that handle skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.runtime.session import get_shuffle_partitions
from storelens.runtime.staging import broadcast_if_small

_SALT_COLUMN = "_lookup_salt"


def join_lookup_table(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], salt_by: Column
) -> DataFrame:
    """Left-join a narrow, materialized lookup table with unique keys, avoiding skewed partitions.

    A small table is broadcast. Otherwise `df` is salted by `salt_by`, which must be deterministic
    and vary within each key, and each lookup row is replicated for the salts that its key uses.
    A rare key needs one copy, and a hot key at most one per shuffle partition.
    """
    broadcast_lookup = broadcast_if_small(lookup)
    if broadcast_lookup is not None:
        return df.join(broadcast_lookup, join_keys, "left")
    salted = df.withColumn(
        _SALT_COLUMN,
        F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    salted_lookup = (
        salted.select(*join_keys, _SALT_COLUMN).distinct().join(lookup, join_keys)
    )
    return salted.join(salted_lookup, [*join_keys, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )
