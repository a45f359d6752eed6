"""Tests for the cost of building the monthly report from the clean table at scale, using small tables."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from storelens.forecasting.features import build_forecast_features
from storelens.jobs import kpis, star_schema
from storelens.operators import kpi, star
from storelens.sources.tables import create_small_dataframe
from tests.builders import day, forecast, listing, make_sale, make_dataframe, values
from tests.recording import computed_tables, rows_shuffled

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_monthly_report_preaggregates_by_store_month_and_weights_rows_equally(
    spark, many_partitions
):
    sales = [
        make_sale(1.0, sales_date, store)
        for store in (1, 2, 3, None)
        for sales_date in (JANUARY, FEBRUARY)
    ] * 2000
    kpi_rows = [
        (1, JANUARY, 1.0),
        (1, JANUARY, 2.0),
        (1, JANUARY, None),
        (2, JANUARY, 6.0),
    ]
    star_tables = {
        "fact_sales": make_dataframe(spark, sales).coalesce(2),
        "fact_kpi_index": create_small_dataframe(
            spark, kpi_rows, "store long, week_start date, weekly_revenue_index double"
        ),
        "fact_kpi_lift": create_small_dataframe(
            spark, kpi_rows, "store long, month_start date, promo_lift_pct double"
        ),
        "fact_kpi_conversion": create_small_dataframe(
            spark, kpi_rows, "store long, week_start date, sales_per_customer double"
        ),
        "fact_forecasts": make_dataframe(
            spark, [forecast(5.0, actual_sales=4.0), forecast(None)], "forecasts"
        ),
        "dim_store": make_dataframe(
            spark, [listing(1, "A"), listing(2, "A")], "stores"
        ).withColumn("tier", F.lit("Top Tier")),
    }
    report = star.build_monthly_report(star_tables)
    sales_only_metrics = (4000, None, None, None, 0, None, None)
    assert values(report, *report.columns) == [
        (JANUARY, None, None, *sales_only_metrics),
        (JANUARY, "A", "Top Tier", 4000, 3, 3, 3, 1, 4, 5),
        (FEBRUARY, None, None, *sales_only_metrics),
        (FEBRUARY, "A", "Top Tier", *sales_only_metrics),
    ]
    assert rows_shuffled(report) < 100


def test_star_schema_skips_sales_preaggregation_when_kpis_are_provided(spark, tmp_path):
    sales = make_dataframe(
        spark,
        [make_sale(on=day(n), store=store) for n in range(-2, 2) for store in (1, 2)],
    )
    kpi_tables = {
        name: compute(kpi.condense(sales)) for name, compute in kpis.KPIS.items()
    }
    stores = make_dataframe(spark, [listing()], "stores")
    forecasts = make_dataframe(spark, [], "forecasts")
    with computed_tables(spark) as computed_dfs:
        audit = star_schema.publish(sales, stores, forecasts, str(tmp_path), kpi_tables)
    counts = values(audit, "table_name", "n_rows", "unmatched_store", "unmatched_date")
    assert {("fact_sales", 8, 4, 0), ("dim_date", 365 + 366, None, None)} <= set(counts)
    assert kpi.condense(sales).columns not in [df.columns for df in computed_dfs]
