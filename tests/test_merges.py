"""Tests that incremental merges are idempotent and independent of load order."""

from datetime import date, datetime

import pytest

from storelens.queries import incremental_sql, kpis_sql
from storelens.runtime import staging
from storelens.streaming.merges import CurrentForecasts, MonthlyGrowth, StoreDays
from storelens.streaming.replay import split_into_loads
from tests.builders import make_sale, make_dataframe, values, write_data_folder
from tests.comparison import assert_same_rows, run_sql
from tests.messy_chain import generate_dirty_tables


@pytest.mark.parametrize(
    ("table_type", "source", "statement"),
    [
        pytest.param(
            StoreDays, "store_sales", incremental_sql.STORE_DAY_UPSERT, id="store days"
        ),
        pytest.param(
            CurrentForecasts,
            "forecasts",
            incremental_sql.FORECAST_UPSERT,
            id="forecasts",
        ),
        pytest.param(MonthlyGrowth, "store_sales", kpis_sql.MOM_GROWTH, id="growth"),
    ],
)
@pytest.mark.parametrize("max_rows", [0, 100_000], ids=["large loads", "small loads"])
def test_merge_handles_out_of_order_and_duplicate_loads(
    spark, tmp_path, messy_dir, monkeypatch, max_rows, table_type, source, statement
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", max_rows)
    rows = generate_dirty_tables()[source]
    table = table_type(spark, str(tmp_path))
    for load_no in (2, 0, 2, 1, 0):
        table.merge(make_dataframe(spark, rows[load_no::3], source), f"part-{load_no}")
    assert_same_rows(table.read(), run_sql(statement, messy_dir))


@pytest.mark.parametrize(
    ("arrivals", "sizes"),
    [
        ([datetime.min, datetime(5000, 1, 1), datetime.max, None], [2, 1, 1]),
        ([datetime(2024, 1, 1)] * 2, [0, 0, 2]),
        ([None] * 2, [2, 0, 0]),
    ],
)
def test_backfill_loads_contain_every_row_exactly_once(
    spark, tmp_path, arrivals, sizes
):
    folder = write_data_folder(
        tmp_path, store_sales=[make_sale(loaded_at=loaded_at) for loaded_at in arrivals]
    )
    assert [
        load.count() for load in split_into_loads(spark, folder, "store_sales").values()
    ] == sizes


def months(spark, totals_by_month):
    return make_dataframe(
        spark,
        [
            make_sale(total, date(2024, month, 1))
            for month, total in totals_by_month.items()
        ],
    )


def test_late_load_inserts_updates_and_deletes_when_retried_after_partial_write(
    spark, tmp_path
):
    growth_table = MonthlyGrowth(spark, str(tmp_path))
    growth_table.merge(
        months(spark, {1: 100.0, 2: 110.0, 4: 55.0, 5: 110.0}), "published"
    )
    late_sales = months(spark, {3: 0.0, 5: 55.0})
    growth_table.merge(late_sales, "late")
    next(tmp_path.glob("mom_growth/*late/_SUCCESS")).unlink()
    growth_table.merge(late_sales, "late")

    changes = values(
        growth_table.restatements("published"),
        "month_start",
        "old_growth_pct",
        "new_growth_pct",
        "change_kind",
    )
    assert [change[1:] for change in changes] == [
        (10, 10, "unchanged"),
        (None, -100, "inserted"),
        (-50, None, "deleted"),
        (100, 200, "updated"),
    ]
