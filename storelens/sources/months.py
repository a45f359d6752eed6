"""Monthly partitioning for incrementally loaded tables, so each load reads only the affected partitions."""

from collections.abc import Collection, Mapping
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.arithmetic import ColumnOrName
from storelens.functions.dates import month_ordinal
from storelens.runtime import staging
from storelens.sources.sinks import create_overwrite_writer

MONTH_PARTITION_COLUMN = "stored_month"
_PACKED_KEY_COLUMN = "_packed_key"


def stored_month(date_column: ColumnOrName | None) -> Column:
    """Return the month ordinal used as a row's partition value. Rows without a date go to partition 0."""
    return F.lit(0) if date_column is None else F.zeroifnull(month_ordinal(date_column))


def write_by_month(
    df: DataFrame,
    path: str,
    *subpartition_columns: str,
    large_months: Collection[int] = (),
) -> None:
    """Write rows partitioned by `MONTH_PARTITION_COLUMN`, rebalancing to avoid small files.

    Spark splits any month that is too large for one task. The `large_months` have enough rows to justify
    one file per task, so they are written without another shuffle.
    """
    is_large = F.col(MONTH_PARTITION_COLUMN).isin(sorted(large_months))
    output_df = df.filter(~is_large).hint("rebalance", MONTH_PARTITION_COLUMN)
    if large_months:
        output_df = output_df.union(df.filter(is_large))
    create_overwrite_writer(output_df).parquet(
        path, partitionBy=[MONTH_PARTITION_COLUMN, *subpartition_columns]
    )


def count_rows_per_month(df: DataFrame, month: Column) -> dict[int, int]:
    """Return the row count of each non-empty month."""
    return dict(df.groupBy(month.alias(MONTH_PARTITION_COLUMN)).count().collect())


def select_broadcastable_months(row_counts: Mapping[int, int]) -> list[int]:
    """Select months, smallest first, while their combined row count fits within the broadcast limit."""
    months = sorted(row_counts, key=lambda month: (row_counts[month], month))
    running_totals = accumulate(row_counts[month] for month in months)
    return [
        month
        for month, total in zip(months, running_totals, strict=True)
        if total <= staging.MAX_BROADCAST_ROWS
    ]


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Filter rows with a null-safe semi join on `keys`, or an anti join if `how` is 'left_anti'."""
    if keys.columns == [_PACKED_KEY_COLUMN]:
        return df.join(
            keys,
            F.struct(*keys.schema[_PACKED_KEY_COLUMN].dataType.names)
            == F.col(_PACKED_KEY_COLUMN),
            how,
        )
    join_conditions = [
        F.col(f"stored.{name}").eqNullSafe(F.col(f"wanted.{name}"))
        for name in keys.columns
    ]
    return df.alias("stored").join(keys.alias("wanted"), join_conditions, how)


class Selection(NamedTuple):
    """A key filter made up of (row predicate, key values) pairs and the month partitions they cover."""

    groups: list[tuple[Column, DataFrame]]
    months: set[int]

    @classmethod
    def of(
        cls, keys: DataFrame, month: Column, stored_months: Collection[int]
    ) -> "Selection":
        """Build a filter from the keys in `stored_months`, broadcasting them if the distinct count is small enough.

        Otherwise, broadcast only the months with the fewest keys, so late-arriving rows in a large load
        do not trigger a shuffle of the full history.
        """
        counts = {
            ordinal: n
            for ordinal, n in count_rows_per_month(keys, month).items()
            if ordinal in stored_months
        }
        keys, broadcast_months = keys.filter(
            month.isin(sorted(counts))
        ), select_broadcastable_months(counts)
        broadcast_keys = (
            F.broadcast(keys)
            if len(broadcast_months) == len(counts)
            else staging.broadcast_if_small(keys.distinct())
        )
        if broadcast_keys is not None:
            return cls([(F.lit(True), broadcast_keys)], set(counts))
        is_broadcast = month.isin(broadcast_months)
        # Packing keys into a struct lets deduplication and the null-safe join share one shuffle.
        groups = [
            (
                ~is_broadcast,
                keys.filter(~is_broadcast)
                .select(F.struct(*keys.columns).alias(_PACKED_KEY_COLUMN))
                .distinct(),
            )
        ]
        if broadcast_months:
            groups.append((is_broadcast, F.broadcast(keys.filter(is_broadcast))))
        return cls(groups, set(counts))

    def apply(self, df: DataFrame) -> DataFrame:
        """Return rows matching the keys. In months with broadcast keys, unmatched rows are never shuffled."""
        return reduce(
            DataFrame.union,
            (
                filter_by_keys(df.filter(predicate), keys)
                for predicate, keys in self.groups
            ),
        )
