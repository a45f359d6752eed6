"""DuckDB reference SQL for the final results of the `incremental` queries, computed in batch over full tables."""

from storelens.queries.common_sql import (
    FACTS,
    FIGURES,
    IS_CLEAN,
    MONTH,
    TRADING,
    band,
    percent,
)
from storelens.queries.kpis_sql import MOM_GROWTH, WEEKLY_REVENUE_INDEX, mom_growth_sql
from storelens.queries.quality_sql import DQ_STORE_WEEK_ROUTING, READ_SALES_CSV

STREAM_CSV_INGEST = f"""
SELECT store, {MONTH} AS month_start, count(*) FILTER {IS_CLEAN} AS clean_rows,
    count(*) - clean_rows AS rejected_rows, sum(sales_amount) FILTER {IS_CLEAN} AS clean_sales
FROM ({READ_SALES_CSV}) GROUP BY store, month_start"""

STREAM_STORE_WEEK_ROUTING = (
    f"SELECT * EXCLUDE (gate_status) FROM ({DQ_STORE_WEEK_ROUTING})"
)

STREAM_DUPLICATE_MONITOR = """
SELECT store, count(*) AS n_rows, count(DISTINCT sales_date) AS days_present,
    n_rows - days_present AS duplicate_rows, min(sales_date) AS first_date, max(sales_date) AS last_date,
    last_date - first_date + 1 - days_present AS inner_missing_days
FROM store_sales WHERE store IS NOT NULL AND sales_date IS NOT NULL GROUP BY store"""

STREAM_WEEKLY_REVENUE_INDEX = f"""
SELECT *, {band("weekly_revenue_index", ">= 1.05", ">= 0.95")} AS index_status FROM ({WEEKLY_REVENUE_INDEX})"""

STREAM_FORECAST_ACCURACY = f"""
SELECT {MONTH} AS month_start, sales.promo, count(*) AS n_rows,
    {percent("sum(abs(forecast_sales - sales_amount))", "sum(sales_amount)")} AS wape_pct,
    {percent("sum(forecast_sales - sales_amount)", "sum(sales_amount)")} AS bias_pct,
    wape_pct < 20 AND bias_pct BETWEEN -5 AND 5 AS on_target
FROM {TRADING} sales JOIN {FIGURES} USING (store, sales_date) GROUP BY month_start, sales.promo"""

STORE_DAY_UPSERT = f"""
SELECT store, sales_date, sales_amount, customers, is_open, promo, loaded_at, count(*) OVER same_day AS n_reports
FROM {FACTS} WINDOW same_day AS (PARTITION BY store, sales_date)
QUALIFY row_number() OVER (same_day ORDER BY
    loaded_at DESC, sales_amount DESC, customers DESC, is_open DESC NULLS LAST, promo DESC NULLS LAST) = 1"""

FORECAST_UPSERT = f"""
SELECT store, sales_date, promo, forecast_sales, actual_sales, issued_at
FROM (SELECT * REPLACE (if(isnan(actual_sales), NULL, actual_sales) AS actual_sales) FROM {FIGURES})
QUALIFY row_number() OVER (PARTITION BY store, sales_date ORDER BY
    issued_at DESC, forecast_sales DESC, promo DESC NULLS LAST, actual_sales DESC NULLS LAST) = 1"""

_FIRST_LOAD = f"(SELECT * FROM {TRADING} WHERE loaded_at < TIMESTAMP '2015-06-02')"

INCREMENTAL_KPI_REFRESH = f"""
SELECT store, month_start, earlier.mom_growth_pct AS old_growth_pct, later.mom_growth_pct AS new_growth_pct,
    CASE WHEN old_growth_pct IS NULL THEN 'inserted' WHEN new_growth_pct IS NULL THEN 'deleted'
        WHEN earlier.monthly_sales = later.monthly_sales AND earlier.prev_month_sales = later.prev_month_sales
        THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM (SELECT * FROM ({mom_growth_sql(_FIRST_LOAD)}) WHERE prev_month_sales <> 0) earlier
FULL JOIN ({MOM_GROWTH}) later USING (store, month_start)"""
