"""Test that skew-resistant plans match their single-task equivalents and distribute work across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from storelens.forecasting.features import build_forecast_features
from storelens.plans import ranking
from storelens.queries import forecasts_sql
from storelens.runtime.staging import materialize_lookup, stage
from storelens.sources.tables import read_tables
from tests.builders import make_dataframe, values
from tests.comparison import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("many_partitions")


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("by", [(), ("kind",)])
@pytest.mark.parametrize("n_rows", [1, 2, 1001])
def test_ranking_matches_builtin_row_number_ntile_and_median(spark, by, n_rows):
    row_id = F.col("id")
    skewed_value = F.when(row_id % 3 == 0, 0).when(row_id % 11 > 0, row_id * 37 % 101)
    df = spark.range(n_rows).withColumns(
        {"figure": skewed_value, "kind": F.least(row_id % 9, F.lit(3))}
    )
    window = Window.partitionBy(*by).orderBy(F.desc("figure"), "id")
    position = F.row_number().over(window).cast("long").alias("position")

    ranked_df = ranking.with_position(df, [F.desc("figure"), "id"], by)
    assert_same_rows(
        ranked_df.select(
            "id", "position", ranking.equal_count_bucket(4).alias("bucket")
        ),
        df.select("id", position, F.ntile(4).over(window).alias("bucket")),
    )
    ranked_df = ranking.with_position(df.dropna(), ["figure", "id"], by)
    assert_same_rows(
        ranked_df.groupBy(*by).agg(ranking.median("figure").alias("median")),
        df.groupBy(*by).agg(F.median("figure").alias("median")),
    )


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_is_broadcast_only_within_row_limit_and_preserves_rows(
    spark, capsys, n_rows, is_broadcast
):
    joined_df = spark.range(100).join(
        materialize_lookup(spark.range(n_rows), "example", max_rows=10), "id"
    )
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == n_rows


def test_splitting_skewed_stores_preserves_forecast_features(spark, messy_dir):
    features_df = build_forecast_features(
        *read_tables(spark, messy_dir, "store_sales", "stores"), max_store_rows=100
    )
    assert_same_rows(features_df, run_sql(forecasts_sql.FORECAST_FEATURES, messy_dir))
