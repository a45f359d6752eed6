"""Tests for optimizations that limit shuffle volume, file size and task memory at scale, using small tables."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from storelens.plans import sizing
from storelens.queries import quality, reporting
from storelens.runtime import staging
from storelens.sources.append_table import AppendTable
from storelens.sources.sinks import write_table
from storelens.streaming.merges import StoreDays
from tests.builders import (
    day,
    listing,
    make_sale,
    make_dataframe,
    values,
    write_data_folder,
)
from tests.recording import computed_tables, rows_shuffled


def make_daily_sales(spark, day_offsets, n_stores=5):
    return make_dataframe(
        spark,
        [
            make_sale(on=day(n), store=store)
            for n in day_offsets
            for store in range(n_stores)
        ],
    )


def test_late_rows_in_large_load_do_not_shuffle_full_history(
    spark, many_partitions, tmp_path, monkeypatch
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", 20)
    table = AppendTable(
        spark, str(tmp_path), "store bigint, sales_date date", dated_by="sales_date"
    )
    table.append(make_daily_sales(spark, range(-90, 6)), "history")
    matched_df = table.read(
        matching=make_daily_sales(spark, [-80, -50, -20, *range(60)]).select(
            "store", "sales_date"
        )
    )
    assert matched_df.count() == 5 * 9
    assert rows_shuffled(matched_df) <= 5 * (31 + 6)


def test_merge_shuffles_large_load_once_without_shuffling_history(
    spark, many_partitions, tmp_path, monkeypatch
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", 20)
    table = StoreDays(spark, str(tmp_path))
    table.merge(make_daily_sales(spark, range(-60, 0)), "history")
    with computed_tables(spark) as computed_dfs:
        table.merge(make_daily_sales(spark, [-50, -20, *range(60)]), "large")
    assert sum(map(rows_shuffled, computed_dfs)) < 1.5 * 310
    assert rows_shuffled(table.read()) <= 20
    assert values(table.read().groupBy("n_reports").count(), "n_reports", "count") == [
        (1, 590),
        (2, 10),
    ]


def test_yoy_growth_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_TASK", 1)

    def add_file_and_count_partitions():
        folder = write_data_folder(tmp_path / "two words", store_sales=[make_sale()])
        return reporting.yoy_growth(spark, folder).rdd.getNumPartitions()

    assert 2 * add_file_and_count_partitions() == add_file_and_count_partitions()


def read_store_ids_by_file(df):
    return [
        pq.ParquetFile(urlparse(file).path).read()["store"].to_pylist()
        for file in df.inputFiles()
    ]


def test_clean_table_files_are_sorted_by_store(spark, tmp_path):
    sales = [make_sale(on=day(n), store=store) for n in range(4) for store in range(5)]
    folder = write_data_folder(
        tmp_path, store_sales=sales, stores=map(listing, range(4))
    )
    store_ids_by_file = read_store_ids_by_file(quality.clean_sales_table(spark, folder))
    assert sum(map(len, store_ids_by_file)) == 20 and all(
        store_ids == sorted(store_ids) for store_ids in store_ids_by_file
    )


def test_write_table_partitions_by_year_without_sorting(spark, tmp_path):
    sales = make_daily_sales(spark, [-400, 0, -399, 400]).selectExpr(
        "*", "year(sales_date) AS year_no"
    )
    written_df = write_table(sales, str(tmp_path), partition_by=["year_no"])
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert values(written_df.groupBy("year_no").count(), "count") == [5, 5, 10]
