"""Bitsets of small integers, stored in a single bigint.

Counting distinct days with a bitset needs only a simple partial aggregation. `count_distinct` would shuffle
one row per store and day, which is the entire fact table.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.arithmetic import ColumnOrName

CAPACITY = 64


def collect(position: Column) -> Column:
    """Aggregate a group's non-null bit positions (0 to 63) into a bitset. Merge bitsets with `bit_or`."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
    )


def size(bitset: ColumnOrName) -> Column:
    """Return the number of set bits."""
    return F.bit_count(bitset).cast("long")


def contains(bitset: ColumnOrName, position: ColumnOrName) -> Column:
    """Check whether the bit at `position` is set."""
    return F.bit_get(bitset, position) == 1


def all_bit_positions() -> Column:
    """Return an array of all valid bit positions."""
    return F.sequence(F.lit(0), F.lit(CAPACITY - 1))
