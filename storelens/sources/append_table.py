"""Idempotent appends to plain Parquet. Each load has its own directory and becomes visible once complete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storelens.runtime import folders
from storelens.sources.months import (
    MONTH_PARTITION_COLUMN,
    Selection,
    stored_month,
    write_by_month,
)
from storelens.sources.tables import read_folders


class AppendTable:
    """An append-only table. If `dated_by` is set, each load is partitioned by the month of that column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, dated_by: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._month = stored_month(dated_by)

    def append(self, df: DataFrame, load_id: str) -> DataFrame:
        """Append a load unless it is already committed, and return its stored rows."""
        folders.validate_load_id(load_id)
        load_dir = f"{self.path}/{_folder_name(load_id)}"
        if not folders.is_complete(self.spark, load_dir):
            write_by_month(
                df.select(
                    *StructType.fromDDL(self.schema).names,
                    self._month.alias(MONTH_PARTITION_COLUMN),
                ),
                load_dir,
            )
        return read_folders(
            self.spark,
            folders.glob_paths(self.spark, f"{load_dir}/{MONTH_PARTITION_COLUMN}=*"),
            self.schema,
        )

    def read(
        self, without: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read all committed loads, optionally excluding the load ID given in `without`.

        If `matching` is given, read only the rows that match it on its columns, which must include `dated_by`.
        """
        committed_loads = set(
            folders.list_complete_subfolders(self.spark, self.path)
        ) - {_folder_name(without or "")}
        partition_paths = folders.glob_paths(
            self.spark, f"{self.path}/*/{MONTH_PARTITION_COLUMN}=*"
        )
        month_by_path = {
            path: int(path.rpartition("=")[2])
            for path in partition_paths
            if path.split("/")[-2] in committed_loads
        }
        if matching is None or not month_by_path:
            return read_folders(self.spark, list(month_by_path), self.schema)
        selection = Selection.of(matching, self._month, set(month_by_path.values()))
        selected_paths = [
            path for path, month in month_by_path.items() if month in selection.months
        ]
        return selection.apply(read_folders(self.spark, selected_paths, self.schema))


def _folder_name(load_id: str) -> str:
    return f"load={load_id}"
