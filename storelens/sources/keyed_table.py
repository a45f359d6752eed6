"""Merge-on-read upserts on plain Parquet.

Each load writes only its changed rows to a separate folder partitioned by month, and readers take
the latest version of each key. A folder becomes visible once Spark writes its success marker, which
makes loads atomic and idempotent. A table supports only one writer at a time.
"""

import logging
from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.functions.arithmetic import ColumnOrName
from storelens.runtime import folders, staging
from storelens.runtime.session import SMALL_PARTITION_CONF, session_settings
from storelens.sources.months import (
    MONTH_PARTITION_COLUMN,
    Selection,
    select_broadcastable_months,
    filter_by_keys,
    count_rows_per_month,
    stored_month,
    write_by_month,
)
from storelens.sources.tables import read_folders

logger = logging.getLogger(__name__)

TOMBSTONE_COLUMN = "is_deleted"
_VERSION, _SNAPSHOT = "version", "is_snapshot"


class _PartitionVersion(NamedTuple):
    """One load's output for a month partition: either a delta or a full snapshot."""

    month: int
    version: int
    is_snapshot: bool
    path: str


class KeyedTable:
    """A Parquet table with one row per key. Key comparisons are null-safe.

    `dated_by` derives a row's partition date from its key. Once a month has `snapshot_every` active versions,
    the next load compacts it into a snapshot, which bounds the number of versions merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 8,
        dated_by: ColumnOrName | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.snapshot_every = snapshot_every
        self._month = stored_month(dated_by)
        self._stored_schema = f"{schema}, {TOMBSTONE_COLUMN} boolean, {_VERSION} int"

    def read(
        self,
        matching: DataFrame | None = None,
        as_of: str | None = None,
        before: str | None = None,
    ) -> DataFrame:
        """Read the current table, or time travel to just after load `as_of` or just before load `before`.

        `matching` restricts the read to the given key values. It must include the key column used by `dated_by`.
        """
        load_ids = self._load_ids()
        n_loads = (
            load_ids.index(as_of) + 1
            if as_of
            else load_ids.index(before) if before else len(load_ids)
        )
        parts = _get_active_versions(self._parts(load_ids[:n_loads]))
        months = {part.month for part in parts}
        selection = (
            Selection.of(matching, self._month, months)
            if parts and matching is not None
            else None
        )
        parts = [
            part
            for part in parts
            if selection is None or part.month in selection.months
        ]
        version_counts = Counter(part.month for part in parts)
        df = self._versions(
            [part for part in parts if version_counts[part.month] == 1], selection
        )
        if to_merge := [part for part in parts if version_counts[part.month] > 1]:
            latest = (
                self._patched(to_merge)
                if selection is None
                else self._newest(self._versions(to_merge, selection))
            )
            df = df.unionByName(latest)
        return df.filter(~F.col(TOMBSTONE_COLUMN)).select(self.columns)

    def written_by(self, load_id: str) -> DataFrame:
        """Return the rows inserted or updated by a load."""
        load_ids = self._load_ids()
        version = load_ids.index(load_id)
        df = self._versions(
            [part for part in self._parts(load_ids) if part.version == version]
        )
        return df.filter(
            (F.col(_VERSION) == version) & ~F.col(TOMBSTONE_COLUMN)
        ).select(self.columns)

    def fold_in(self, batch: DataFrame, merge_expr: Column, load_id: str) -> None:
        """Upsert a batch that may contain duplicate keys.

        `merge_expr` aggregates each key's incoming and existing rows into a struct.
        """
        row_counts = count_rows_per_month(batch, self._month)
        large_months = [
            month
            for month, count in row_counts.items()
            if count > staging.MAX_BROADCAST_ROWS
        ]
        with session_settings(self.spark, SMALL_PARTITION_CONF):
            df = batch.select(self.columns).unionByName(
                self.read(matching=batch.select(self.keys))
            )
            changes = (
                df.groupBy(self.keys)
                .agg(merge_expr.alias("combined"))
                .select(*self.keys, "combined.*")
            )
            self.upsert(changes, load_id, large_months)

    def upsert(
        self, changes: DataFrame, load_id: str, large_months: Collection[int] = ()
    ) -> None:
        """Insert or replace one row per key, or delete the key if the optional `is_deleted` column is true.

        This is a no-op if `load_id` was already applied. Rows in `large_months` are written without rebalancing.
        """
        folders.validate_load_id(load_id)
        load_ids = self._load_ids()
        if load_id in load_ids:
            logger.info("%s already has load %s.", self.path, load_id)
            return
        version = len(load_ids)
        parts = _get_active_versions(self._parts(load_ids))
        is_deleted = (
            F.col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in changes.columns
            else F.lit(False)
        )
        df = changes.select(
            *self.columns,
            is_deleted.alias(TOMBSTONE_COLUMN),
            F.lit(version).alias(_VERSION),
        )
        to_compact = [
            month
            for month, n in Counter(part.month for part in parts).items()
            if n >= self.snapshot_every
        ]
        if to_compact:
            df = self._newest(
                self._versions(
                    [part for part in parts if part.month in to_compact]
                ).unionByName(df)
            )
            # Keep this load's tombstones so a month still gets a snapshot when all its rows are deleted.
            df = df.filter(~F.col(TOMBSTONE_COLUMN) | (F.col(_VERSION) == version))
        df = df.withColumns(
            {
                MONTH_PARTITION_COLUMN: self._month,
                _SNAPSHOT: self._month.isin(to_compact),
            }
        )
        write_by_month(
            df,
            f"{self.path}/{_folder_name(version, load_id)}",
            _SNAPSHOT,
            large_months=large_months,
        )

    def superseded_folders(self) -> list[str]:
        """List folders superseded by snapshots. They can be expired at the cost of time travel to earlier versions."""
        parts = self._parts(self._load_ids())
        return sorted(
            part.path for part in set(parts) - set(_get_active_versions(parts))
        )

    def _load_ids(self) -> list[str]:
        return [
            name.partition("-")[2]
            for name in folders.list_complete_subfolders(self.spark, self.path)
        ]

    def _parts(self, load_ids: Sequence[str]) -> list[_PartitionVersion]:
        version_by_folder = {
            _folder_name(version, load_id): version
            for version, load_id in enumerate(load_ids)
        }
        parts = []
        for path in folders.glob_paths(
            self.spark, f"{self.path}/*/{MONTH_PARTITION_COLUMN}=*/{_SNAPSHOT}=*"
        ):
            load_folder, month, is_snapshot = (
                name.rpartition("=")[2] for name in path.split("/")[-3:]
            )
            if load_folder in version_by_folder:
                parts.append(
                    _PartitionVersion(
                        int(month),
                        version_by_folder[load_folder],
                        is_snapshot == "true",
                        path,
                    )
                )
        return parts

    def _versions(
        self, parts: Sequence[_PartitionVersion], selection: Selection | None = None
    ) -> DataFrame:
        df = read_folders(
            self.spark, [part.path for part in parts], self._stored_schema
        )
        return df if selection is None else selection.apply(df)

    def _patched(self, parts: Sequence[_PartitionVersion]) -> DataFrame:
        """Return the latest row per key for entire months. Where deltas are small, only changed keys are shuffled."""
        base_by_month = {part.month: part for part in sorted(parts, reverse=True)}
        deltas = [part for part in parts if part != base_by_month[part.month]]
        broadcast_months = select_broadcastable_months(
            count_rows_per_month(self._versions(deltas), self._month)
        )
        if not broadcast_months:
            return self._newest(self._versions(parts))
        bases = [base_by_month[month] for month in broadcast_months]
        base_df = self._versions(bases)
        remaining_df = self._versions([part for part in parts if part not in bases])
        changed_keys = F.broadcast(
            self._versions(
                [part for part in deltas if part.month in broadcast_months]
            ).select(self.keys)
        )
        merge_candidates = remaining_df.unionByName(
            filter_by_keys(base_df, changed_keys)
        )
        return filter_by_keys(base_df, changed_keys, "left_anti").unionByName(
            self._newest(merge_candidates)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.keys]
        return df.groupBy(self.keys).agg(
            *(F.max_by(name, _VERSION).alias(name) for name in value_columns)
        )


def _folder_name(version: int, load_id: str) -> str:
    return f"{version:010d}-{load_id}"


def _get_active_versions(parts: Sequence[_PartitionVersion]) -> list[_PartitionVersion]:
    """Return each month's partition versions from its latest snapshot onward."""
    last_snapshots = {
        part.month: part.version for part in sorted(parts) if part.is_snapshot
    }
    return [part for part in parts if part.version >= last_snapshots.get(part.month, 0)]
