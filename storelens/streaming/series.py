"""Totals per store and period, stored so that each load recomputes only the affected rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources.keyed_table import KeyedTable


class StoreSeries(KeyedTable):
    """A time series table with one row per `store` and `period`.

    Trends skip periods without sales, so adjacent rows can be arbitrarily far apart in time. An index
    table lists each store's periods in a single row, so neighbours can be found without scanning history.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, period_col: str):
        super().__init__(
            spark, path, schema, ["store", period_col], dated_by=period_col
        )
        self._period = period_col
        index_schema = "store bigint, periods array<date>, neighbours array<date>"
        self._directory = KeyedTable(
            spark, f"{path}_periods", index_schema, ["store"], snapshot_every=3
        )

    def around(self, revised_df: DataFrame, load_id: str, reach: int) -> DataFrame:
        """Return the revised rows plus `reach` rows on either side per store. Must be called for every load.

        `is_affected` marks revised rows and rows with a revised row among their `reach` preceding rows.
        Only unchanged rows are read from the table, so this works before or after the load is written.
        """
        neighbours_df = self.read(matching=self._neighbours(revised_df, load_id, reach))
        df = revised_df.select(*self.columns, F.lit(True).alias("is_revised"))
        df = df.unionByName(neighbours_df.withColumn("is_revised", F.lit(False)))
        lookback_window = (
            Window.partitionBy("store").orderBy(self._period).rowsBetween(-reach, 0)
        )
        return df.withColumn(
            "is_affected", F.bool_or("is_revised").over(lookback_window)
        ).drop("is_revised")

    def _neighbours(self, revised_df: DataFrame, load_id: str, reach: int) -> DataFrame:
        """Upsert a load's periods into the index and return the keys of unchanged rows within `reach` rows of them."""

        def slice_periods(pos: Column) -> Column:
            return F.slice(
                "periods",
                F.greatest(pos - reach, F.lit(1)),
                F.least(pos, F.lit(reach + 1)) + reach,
            )

        index_df = self._directory.read(matching=revised_df.select("store")).drop(
            "neighbours"
        )
        positions = F.transform(
            "revised", lambda period: F.array_position("periods", period).cast("int")
        )
        index_updates_df = (
            revised_df.groupBy("store")
            .agg(F.collect_list(self._period).alias("revised"))
            .join(index_df, "store", "left")
            .withColumn(
                "periods",
                F.sort_array(
                    F.array_union(F.coalesce("periods", "revised"), "revised")
                ),
            )
            .withColumn(
                "neighbours",
                F.array_except(
                    F.flatten(F.transform(positions, slice_periods)), "revised"
                ),
            )
        )
        self._directory.upsert(index_updates_df, load_id)
        return self._directory.written_by(load_id).select(
            "store", F.explode("neighbours").alias(self._period)
        )
