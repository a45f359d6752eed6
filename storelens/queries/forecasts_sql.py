"""DuckDB reference SQL for the results in `forecasts` that do not depend on a fitted model."""

from storelens.queries.analysis_sql import MOM_VOLATILITY
from storelens.queries.common_sql import FIGURES, MONTH, TRADING, percent, rounded

_NUMBERED_ROWS = f"""(
    SELECT store,
        row_number() OVER (PARTITION BY store ORDER BY sales_date, loaded_at, sales_amount, promo NULLS FIRST) AS seq,
        sales_date, sales_amount, promo
    FROM {TRADING})"""
_WINDOWS = """WINDOW history AS (PARTITION BY store ORDER BY seq),
    four_weeks AS (PARTITION BY store ORDER BY seq ROWS BETWEEN 34 PRECEDING AND 7 PRECEDING),
    twelve_weeks AS (PARTITION BY store ORDER BY seq ROWS BETWEEN 90 PRECEDING AND 7 PRECEDING)"""
_WAPE = percent("sum(abs(forecast_sales - sales_amount))", "sum(sales_amount)")
_BIAS = percent("sum(forecast_sales - sales_amount)", "sum(sales_amount)")

FORECAST_FEATURES = f"""
SELECT store, seq, sales_date, sales_amount, promo,
    lag(sales_amount, 7) OVER history AS lag_1w, lag(sales_amount, 14) OVER history AS lag_2w,
    lag(sales_amount, 28) OVER history AS lag_4w, lag(sales_amount, 364) OVER history AS lag_52w,
    CASE WHEN count(*) OVER four_weeks = 28 THEN avg(sales_amount) OVER four_weeks END AS rolling_mean_4w,
    CASE WHEN count(*) OVER four_weeks = 28 THEN stddev_samp(sales_amount) OVER four_weeks END AS rolling_std_4w,
    CASE WHEN count(*) OVER twelve_weeks = 84 THEN avg(sales_amount) OVER twelve_weeks END AS rolling_mean_12w,
    (isodow(sales_date) - 1)::INTEGER AS day_of_week, week(sales_date)::INTEGER AS week_of_year,
    month(sales_date)::INTEGER AS month_no, (day(sales_date + 1) = 1)::INTEGER AS is_month_end,
    if(isnan(competition_distance), NULL, competition_distance) AS competition_distance,
    coalesce(list_position(['a', 'b', 'c', 'd'], store_type), 0) - 1 AS store_type_enc,
    coalesce(list_position(['a', 'b', 'c'], assortment), 0) - 1 AS assortment_enc
FROM {_NUMBERED_ROWS} LEFT JOIN stores USING (store) {_WINDOWS}"""

BASELINE_FORECAST = f"""
SELECT *, CASE WHEN count(*) OVER four_weeks >= 7 THEN avg(sales_amount) OVER four_weeks END AS forecast_sales
FROM {_NUMBERED_ROWS} {_WINDOWS}"""

_SCORED_ROWS = f"(SELECT * FROM ({BASELINE_FORECAST}) WHERE forecast_sales IS NOT NULL AND sales_amount > 0)"

BASELINE_ACCURACY = f"""
SELECT count(*) AS n_rows, {rounded(_WAPE, 2)} AS wape_pct, {rounded(_BIAS, 2)} AS bias_pct,
    {rounded("avg(abs(forecast_sales - sales_amount) / sales_amount) * 100", 2)} AS mape_pct
FROM {_SCORED_ROWS}"""

VOLATILITY_VS_FORECAST_ERROR = f"""
SELECT month_start, std_growth_pct,
    (row_number() OVER (ORDER BY std_growth_pct DESC NULLS LAST, month_start))::INTEGER AS volatility_rank,
    coalesce(n, 0) AS n_scored, baseline_wape_pct, baseline_bias_pct
FROM ({MOM_VOLATILITY}) LEFT JOIN (
    SELECT {MONTH} AS month_start, count(*) AS n, {_WAPE} AS baseline_wape_pct, {_BIAS} AS baseline_bias_pct
    FROM {_SCORED_ROWS} GROUP BY ALL
) USING (month_start)"""

FORECAST_GAIN_OVER_BASELINE = f"""
WITH latest AS (
    SELECT store, sales_date, forecast_sales AS planned FROM {FIGURES}
    QUALIFY row_number() OVER (PARTITION BY store, sales_date ORDER BY issued_at DESC, forecast_sales DESC) = 1
)
SELECT store, promo, count(*) AS n_rows, {_WAPE} AS baseline_wape_pct,
    {percent("sum(abs(planned - sales_amount))", "sum(sales_amount)")} AS planner_wape_pct,
    {percent("baseline_wape_pct - planner_wape_pct", "baseline_wape_pct")} AS wape_reduction_pct
FROM ({BASELINE_FORECAST}) JOIN latest USING (store, sales_date)
WHERE forecast_sales IS NOT NULL AND promo IN (0, 1) GROUP BY store, promo"""

COHORT_SPLIT = f"""
WITH parts AS (
    SELECT promo, sales_amount,
        CASE WHEN lag_52w IS NULL OR competition_distance IS NULL THEN 'dropped'
            WHEN sales_date < DATE '2015-01-01' THEN 'train' ELSE 'test' END AS part
    FROM ({FORECAST_FEATURES})
)
SELECT cohort, count(*) FILTER (part = 'dropped') AS n_dropped,
    count(*) FILTER (part = 'train') AS n_train, count(*) FILTER (part = 'test') AS n_test,
    coalesce(sum(sales_amount) FILTER (part = 'train'), 0) AS train_sales,
    coalesce(sum(sales_amount) FILTER (part = 'test'), 0) AS test_sales,
    n_train >= 500 AND n_test >= 100 AS is_trained
FROM (VALUES (0, 'Non-Promo'), (1, 'Promo')) cohorts (promo, cohort) LEFT JOIN parts USING (promo)
GROUP BY cohort"""

# Expected rows of `store_seasonal_forecast`, excluding the forecast values.
SEASONAL_TEST_DAYS = f"""
SELECT *, avg(actual_sales) FILTER (sales_date < DATE '2015-01-01') OVER history AS train_mean
FROM (SELECT store, sales_date, sum(sales_amount) AS actual_sales FROM {TRADING} GROUP BY ALL)
WINDOW history AS (PARTITION BY store)
QUALIFY sales_date >= DATE '2015-01-01' AND count_if(sales_date < DATE '2015-01-01') OVER history >= 56"""

SHORT_HISTORY_ROWS = f"""
WITH naive AS ({BASELINE_FORECAST}),
chain AS (SELECT promo, avg(sales_amount) AS mean_sales FROM naive WHERE sales_date < DATE '2015-01-01' GROUP BY promo)
SELECT store, seq, sales_date, promo, sales_amount AS actual_sales,
       coalesce(forecast_sales, mean_sales, 0) AS naive_sales
FROM naive LEFT JOIN chain USING (promo)
WHERE sales_date >= DATE '2015-01-01' AND seq <= 364 AND promo IN (0, 1)"""
