"""Tests that a nightly incremental load reads and shuffles only affected data, regardless of history size."""

import pytest

from storelens.runtime import staging
from storelens.streaming.live_kpis import ForecastAccuracy, WeeklyRevenueIndex
from storelens.streaming.merges import CurrentForecasts, MonthlyGrowth, StoreDays
from storelens.streaming.monitors import DuplicateMonitor
from tests.builders import day, forecast, make_sale, make_dataframe
from tests.recording import computed_tables, count_input_file_rows, rows_shuffled


def apply_load(job, day_offsets, load_id):
    sales = make_dataframe(
        job.spark,
        [make_sale(on=day(n), store=store) for n in day_offsets for store in range(3)],
    )
    forecasts = make_dataframe(
        job.spark,
        [forecast(on=day(n), store=store) for n in day_offsets for store in range(3)],
        "forecasts",
    )
    if hasattr(job, "merge"):
        job.merge(forecasts if isinstance(job, CurrentForecasts) else sales, load_id)
    else:
        job.store(job.transform(*[sales, forecasts][: len(job.inputs)]), load_id)


@pytest.mark.parametrize(
    "job_type",
    [
        WeeklyRevenueIndex,
        ForecastAccuracy,
        DuplicateMonitor,
        StoreDays,
        CurrentForecasts,
        MonthlyGrowth,
    ],
)
def test_rows_read_and_shuffled_stay_constant_when_history_doubles(
    spark, tmp_path, monkeypatch, job_type
):
    # Keep staging tables after the load so that the recorded DataFrames can be recomputed.
    monkeypatch.setattr(staging, "_discard", lambda spark, path: None)

    def measure_load_cost(n_history_days):
        job = job_type(spark, str(tmp_path / str(n_history_days)))
        apply_load(job, range(-n_history_days, 10), "history")
        with computed_tables(spark) as computed_dfs:
            apply_load(job, [10, -20], "night")
        return count_input_file_rows(computed_dfs), sum(
            map(rows_shuffled, computed_dfs)
        )

    n_rows_read, n_rows_shuffled = measure_load_cost(150)
    assert n_rows_read > 0 and n_rows_shuffled > 0
    assert measure_load_cost(300) == (n_rows_read, n_rows_shuffled)
