"""Test that streaming jobs recover from mid-batch failures and update published results for late-arriving data."""

import pytest

from storelens.operators import kpi
from storelens.queries import incremental_sql
from storelens.sources.tables import read_table_stream
from storelens.streaming.ingest import CsvIngest
from storelens.streaming.live_kpis import ForecastAccuracy, WeeklyRevenueIndex
from storelens.streaming.monitors import DuplicateMonitor, StoreWeekRouting
from tests.builders import (
    day,
    make_delivered_files,
    make_sale,
    make_dataframe,
    values,
    write_data_folder,
)
from tests.comparison import assert_same_rows, run_sql
from tests.messy_chain import generate_dirty_tables


def deliver_and_process(job, input_dir, **rows_by_table):
    """Write the input rows, run the job until all available data is processed, and return its result."""
    data_dir = write_data_folder(input_dir, **rows_by_table)
    streams = (read_table_stream(job.spark, data_dir, name) for name in job.inputs)
    job.writer(*streams).trigger(availableNow=True).start().awaitTermination()
    return job.result()


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        pytest.param(CsvIngest, incremental_sql.STREAM_CSV_INGEST, id="ingest"),
        pytest.param(
            StoreWeekRouting, incremental_sql.STREAM_STORE_WEEK_ROUTING, id="routing"
        ),
        pytest.param(
            DuplicateMonitor, incremental_sql.STREAM_DUPLICATE_MONITOR, id="duplicates"
        ),
        pytest.param(
            WeeklyRevenueIndex, incremental_sql.STREAM_WEEKLY_REVENUE_INDEX, id="index"
        ),
        pytest.param(
            ForecastAccuracy, incremental_sql.STREAM_FORECAST_ACCURACY, id="accuracy"
        ),
    ],
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, tmp_path, messy_dir, job_type, statement
):
    class FailAfterWriteJob(job_type):
        def store(self, batch, load_id):
            super().store(batch, load_id)
            raise RuntimeError("power cut")

    tables = generate_dirty_tables()
    first_batch, second_batch, third_batch = (
        {name: tables[name][start::3] for name in job_type.inputs} for start in range(3)
    )
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")

    deliver_and_process(job_type(spark, job_dir), input_dir, **first_batch)
    with pytest.raises(Exception, match="power cut"):
        deliver_and_process(
            FailAfterWriteJob(spark, job_dir), input_dir, **second_batch
        )
    assert_same_rows(
        deliver_and_process(job_type(spark, job_dir), input_dir, **third_batch),
        run_sql(statement, messy_dir),
    )


def test_late_row_updates_only_its_week_and_next_four_weeks(spark, tmp_path):
    job = WeeklyRevenueIndex(spark, str(tmp_path / "job"))
    initial_df = deliver_and_process(
        job, tmp_path, store_sales=[make_sale(100.0, day(7 * n)) for n in range(10)]
    )
    assert set(values(initial_df, "index_status")) == {"AMBER"}

    updated_df = deliver_and_process(
        job, tmp_path, store_sales=[make_sale(100.0, day(21))]
    )
    statuses = [
        status for _, status in values(updated_df, "week_start", "index_status")
    ]
    assert statuses == ["AMBER", "GREEN", "RED", "RED", "RED", "RED", "AMBER", "AMBER"]
    assert values(job.index.written_by("batch-1"), "week_start") == [
        day(7 * n) for n in range(3, 8)
    ]


@pytest.mark.parametrize("unfinished", ["weekly_sales", "weekly_revenue_index"])
def test_revenue_index_recovers_from_incomplete_write_to_either_table(
    spark, tmp_path, unfinished
):
    job = WeeklyRevenueIndex(spark, str(tmp_path))
    history = [make_sale(100.0, day(7 * n)) for n in range(10)]
    late_rows = [make_sale(100.0, day(21))]
    job.store(job.transform(make_dataframe(spark, history)), "history")
    updated_week_df = job.transform(make_dataframe(spark, [history[3], *late_rows]))
    job.store(updated_week_df, "late")
    next(tmp_path.glob(f"{unfinished}/*late/_SUCCESS")).unlink()
    job.store(updated_week_df, "late")

    columns = ("week_start", "weekly_sales", "weekly_revenue_index")
    assert values(job.result(), *columns) == values(
        kpi.weekly_revenue_index(make_dataframe(spark, history + late_rows)), *columns
    )
    assert sum(values(job.totals.read(), "weekly_sales")) == 1100


def test_small_batch_writes_one_file_per_month_partition(spark, tmp_path):
    job = WeeklyRevenueIndex(spark, str(tmp_path / "job"))
    deliver_and_process(
        job,
        tmp_path,
        store_sales=[
            make_sale(on=day(n), store=store) for n in (0, 35) for store in range(40)
        ],
    )
    assert len(job.totals.read().inputFiles()) == 2


def test_late_rows_can_unblock_a_week(spark, tmp_path):
    job = StoreWeekRouting(spark, str(tmp_path / "job"))
    assert values(
        deliver_and_process(
            job, tmp_path, store_sales=[make_sale(None, customers=None)]
        ),
        "route",
    ) == ["block"]
    assert values(
        deliver_and_process(job, tmp_path, store_sales=[make_sale()] * 3),
        "n_rows",
        "route",
    ) == [(4, "pass")]


def test_quarantined_lines_are_traceable_to_source_file(spark, tmp_path):
    job = CsvIngest(spark, str(tmp_path / "job"))
    # Synthetic file with one valid line, one with negative sales and one truncated line.
    deliver_and_process(
        job,
        tmp_path,
        sales_files=make_delivered_files("Store,Sales,Customers\n1,5,1\n1,-5,1\n1,5"),
    )
    assert values(job.clean.read(), "line_no") == [2]
    assert values(
        job.quarantine.read(), "file_id", "line_no", "reason", "is_malformed"
    ) == [
        (1, 3, "negative_sales", False),
        (1, 4, "missing_sales", True),
    ]


def test_streams_csv_directory_in_small_batches(spark, tmp_path):
    (tmp_path / "sales_files").mkdir()
    # Synthetic files with different column orders.
    (tmp_path / "sales_files" / "north.csv").write_text("Store,Sales,Customers\n1,5,1")
    (tmp_path / "sales_files" / "south.csv").write_text(
        "Customers,Sales,Store\r\n1,7,2\r\n"
    )
    job = CsvIngest(spark, str(tmp_path / "job"))
    file_stream = read_table_stream(spark, str(tmp_path), "sales_files", batch_bytes=1)
    job.writer(file_stream).trigger(availableNow=True).start().awaitTermination()
    assert values(job.result(), "store", "clean_sales") == [(1, 5), (2, 7)]
    assert len(list((tmp_path / "job" / "clean").iterdir())) == 2
