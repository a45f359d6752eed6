"""DuckDB reference SQL for the job outputs in `job_runs` that do not depend on a fitted model."""

from storelens.queries import analysis_sql, kpis_sql, quality_sql
from storelens.queries.common_sql import CLEAN, IS_CLEAN, MONTH, TRADING
from storelens.queries.quality_sql import (
    DQ_REPORT,
    READ_SALES_CSV,
    READ_STORE_CSV,
    extra_values_sql,
    quality_report_sql,
)
from storelens.queries.reporting_sql import DIM_DATE

_DELIVERED_ROWS = f"""(
    SELECT sales.*, delivered_at AS loaded_at, store_type, assortment, competition_distance
    FROM ({READ_SALES_CSV}) sales JOIN sales_files USING (file_id) LEFT JOIN ({READ_STORE_CSV}) USING (store))"""

_KPIS = {
    "weekly_revenue_index": kpis_sql.WEEKLY_REVENUE_INDEX,
    "promo_lift": kpis_sql.PROMO_LIFT,
    "customer_conversion": kpis_sql.CUSTOMER_CONVERSION,
    "mom_growth": kpis_sql.MOM_GROWTH,
    "store_tiers": kpis_sql.STORE_TIERS,
}

QUALITY_GATE_JOB = quality_report_sql(_DELIVERED_ROWS)

GATE_EXTRA_COLUMNS = f"""
WITH clean AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, sales.file_id, sales.line_no, store, sales_date, sales_amount, store_type,
        listed.file_id AS list_id, listed.line_no AS list_line
    FROM ({READ_SALES_CSV}) sales LEFT JOIN ({READ_STORE_CSV}) listed USING (store) WHERE {IS_CLEAN}
), extras AS (
    SELECT row_no, 'sales' AS extra_source, extra_name, extra_value FROM clean
    JOIN ({extra_values_sql("sales_files", "Store,Date,Sales,Customers,Open,Promo,StateHoliday")}) USING (file_id, line_no)
    UNION ALL SELECT row_no, 'store', extra_name, extra_value FROM clean
    JOIN ({extra_values_sql("store_files", "Store,StoreType,Assortment,CompetitionDistance,SiteNotes")}) listed
        ON listed.file_id = list_id AND listed.line_no = list_line
)
SELECT * EXCLUDE (row_no, list_id, list_line) FROM clean LEFT JOIN extras USING (row_no)"""

_STATISTICS = [
    *((dataset, "rows", "count(*)") for dataset in ("clean", *_KPIS)),
    ("clean", "stores", "count(DISTINCT store)"),
    ("weekly_revenue_index", "mean", "avg(weekly_revenue_index)"),
    ("promo_lift", "median", "median(promo_lift_pct)"),
    ("customer_conversion", "mean", "avg(sales_per_customer)"),
    ("mom_growth", "mean", "avg(mom_growth_pct)"),
    *(
        ("store_tiers", tier, f"count(*) FILTER (tier = '{tier}')")
        for tier in ("Bottom Tier", "Mid Tier", "Top Tier")
    ),
]

KPI_ENGINE_JOB = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{statistic}' AS statistic, ({agg_expr})::DOUBLE AS figure
    FROM ({_KPIS.get(dataset, CLEAN)})"""
    for dataset, statistic, agg_expr in _STATISTICS
)

EXPLORATION_JOB = f"""
SELECT *,
    (SELECT store_type FROM ({analysis_sql.REVENUE_BY_STORE_TYPE}) WHERE rank_no = 1) AS top_store_type,
    (SELECT month_start FROM ({analysis_sql.MONTHLY_REVENUE_TREND}) WHERE is_peak) AS peak_month,
    (SELECT month_start FROM ({analysis_sql.MONTHLY_REVENUE_TREND}) WHERE is_trough) AS trough_month,
    (SELECT median_lift_pct FROM ({analysis_sql.PROMO_LIFT_SUMMARY})) AS median_lift_pct,
    (SELECT negative_lift_pct FROM ({analysis_sql.PROMO_LIFT_SUMMARY})) AS negative_lift_pct,
    (SELECT DISTINCT overall_avg_pct FROM ({analysis_sql.MOM_VOLATILITY})) AS overall_avg_pct,
    (SELECT DISTINCT max_std_pct FROM ({analysis_sql.MOM_VOLATILITY})) AS max_std_pct,
    (SELECT store FROM ({analysis_sql.TOP_STORES_BY_INDEX}) WHERE rank_no = 1) AS top_index_store
FROM ({analysis_sql.DATASET_OVERVIEW})"""

_UNMATCHED_STORE = (
    "count(*) FILTER (store IS NULL OR store NOT IN (SELECT store FROM stores))"
)

STAR_SCHEMA_JOB = f"""
SELECT 'fact_sales' AS table_name, count(*) AS n_rows, {_UNMATCHED_STORE} AS unmatched_store,
    count(*) - count(sales_date) AS unmatched_date,
    count(*) FILTER (promo IS NULL OR promo NOT IN (0, 1)) AS unmatched_promo
FROM {CLEAN}
UNION ALL SELECT 'fact_forecasts', count(*), {_UNMATCHED_STORE}, count(*) - count(sales_date), NULL FROM forecasts
UNION ALL SELECT 'fact_kpi_index', count(*), {_UNMATCHED_STORE}, NULL, NULL FROM ({kpis_sql.WEEKLY_REVENUE_INDEX})
UNION ALL SELECT 'fact_kpi_lift', count(*), {_UNMATCHED_STORE}, NULL, NULL FROM ({kpis_sql.PROMO_LIFT})
UNION ALL SELECT 'fact_kpi_conversion', count(*), {_UNMATCHED_STORE}, NULL, NULL
    FROM ({kpis_sql.CUSTOMER_CONVERSION})
UNION ALL SELECT 'dim_store', count(*), NULL, NULL, NULL FROM stores
UNION ALL SELECT 'dim_date', count(*), NULL, NULL, NULL FROM ({DIM_DATE})
UNION ALL SELECT 'dim_promo', 2, NULL, NULL, NULL"""

_ANALYSES = {
    "revenue_by_store_type": (
        f"SELECT DISTINCT upper(store_type) FROM {CLEAN} WHERE is_open = 1 AND store_type IS NOT NULL"
    ),
    "monthly_revenue_trend": analysis_sql.MONTHLY_REVENUE_TREND,
    "promo_lift_histogram": analysis_sql.PROMO_LIFT_HISTOGRAM,
    "tier_benchmark": analysis_sql.TIER_BENCHMARK,
    "mom_volatility": analysis_sql.MOM_VOLATILITY,
    "index_heatmap": analysis_sql.INDEX_HEATMAP,
}
_TEST_ROWS = f"""
    WITH eligible AS (
        SELECT store, sales_date, sales_amount, promo, sales_date >= DATE '2015-01-01' AS is_test FROM {TRADING}
        QUALIFY row_number() OVER (PARTITION BY store ORDER BY
            sales_date, loaded_at, sales_amount, promo NULLS FIRST, competition_distance NULLS FIRST) > 364
            AND competition_distance IS NOT NULL AND promo IN (0, 1)
    )
    SELECT * FROM eligible WINDOW cohort AS (PARTITION BY promo)
    QUALIFY is_test AND count_if(is_test) OVER cohort >= 100 AND count_if(NOT is_test) OVER cohort >= 500"""
_LATER_STAGES = {
    "kpi": _KPIS,
    "analysis": _ANALYSES,
    "forecast": {"cohort_forecast": _TEST_ROWS},
}
_LATER_SIZES = " UNION ALL ".join(
    f"SELECT '{stage}', '{dataset}', count(*) FROM ({query})"
    for stage, datasets in _LATER_STAGES.items()
    for dataset, query in datasets.items()
)

FULL_REFRESH_JOB = f"""
WITH store_sales AS MATERIALIZED {_DELIVERED_ROWS}, report AS MATERIALIZED ({DQ_REPORT}), sizes AS (
    SELECT 'gate' AS stage, 'dq_report' AS dataset, count(*) AS n_rows FROM report
    UNION ALL SELECT 'gate', 'clean', clean_rows FROM report
    UNION ALL {_LATER_SIZES}
)
SELECT * FROM (SELECT *, (SELECT gate_status FROM report) AS gate_status FROM sizes)
WHERE stage = 'gate' OR gate_status <> 'RED'"""

# Expected rows of `reporting_model_job` when the gate status is not RED, excluding the forecast total.
MONTHLY_MODEL_REPORT = f"""
WITH store_sales AS MATERIALIZED {_DELIVERED_ROWS}, facts AS (
    SELECT store, sales_date, sales_amount FROM {CLEAN} WHERE is_open = 1
    UNION ALL BY NAME SELECT store, week_start AS sales_date, weekly_revenue_index
        FROM ({kpis_sql.WEEKLY_REVENUE_INDEX})
    UNION ALL BY NAME SELECT store, month_start AS sales_date, promo_lift_pct FROM ({kpis_sql.PROMO_LIFT})
    UNION ALL BY NAME SELECT store, week_start AS sales_date, sales_per_customer FROM ({kpis_sql.CUSTOMER_CONVERSION})
    UNION ALL BY NAME SELECT store, sales_date, sales_amount AS actual_sales FROM ({_TEST_ROWS})
), listed AS (
    SELECT store, upper(store_type) AS store_type, tier
    FROM ({quality_sql.CURRENT_STORE_LIST}) LEFT JOIN ({kpis_sql.STORE_TIERS}) USING (store)
)
SELECT {MONTH} AS month_start, store_type, tier, sum(sales_amount) AS total_sales,
    avg(weekly_revenue_index) AS avg_index, avg(promo_lift_pct) AS avg_lift_pct,
    avg(sales_per_customer) AS avg_sales_per_customer, count(actual_sales) AS n_forecasts,
    sum(actual_sales) AS total_actual
FROM facts LEFT JOIN listed USING (store) GROUP BY ALL HAVING total_sales IS NOT NULL"""
