"""DuckDB reference SQL for the queries in `kpis`."""

from storelens.queries.common_sql import (
    CLEAN,
    MONTH,
    TIER_NAME,
    TRADING,
    UNCLEANED,
    WEEK,
    change,
    percent,
    rounded,
)

_RAW_OPEN_ROWS = (
    f"(SELECT * FROM {UNCLEANED} WHERE is_open = 1 AND sales_date IS NOT NULL)"
)


def _revenue_index_sql(source: str, predicate: str) -> str:
    return f"""
    SELECT *, avg(weekly_sales) OVER earlier AS rolling_4wk_avg,
        {rounded("weekly_sales / nullif(rolling_4wk_avg, 0)", 3)} AS weekly_revenue_index
    FROM (SELECT store, {WEEK} AS week_start, sum(sales_amount) AS weekly_sales FROM {source} GROUP BY ALL)
    WINDOW earlier AS (PARTITION BY store ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
    QUALIFY {predicate}"""


def _promo_averages_sql(source: str) -> str:
    return f"""(
    SELECT store, {MONTH} AS month_start,
        avg(sales_amount) FILTER (promo = 0) AS ordinary, avg(sales_amount) FILTER (promo = 1) AS promoted
    FROM {source} GROUP BY ALL)"""


def mom_growth_sql(source: str) -> str:
    """Build SQL for monthly sales and month-over-month growth from `source`, including each store's first month."""
    return f"""
    SELECT *, lag(monthly_sales) OVER (PARTITION BY store ORDER BY month_start) AS prev_month_sales,
        {rounded(change("monthly_sales", "prev_month_sales"), 2)} AS mom_growth_pct
    FROM (SELECT store, {MONTH} AS month_start, sum(sales_amount) AS monthly_sales FROM {source} GROUP BY ALL)"""


WEEKLY_REVENUE_INDEX = _revenue_index_sql(
    TRADING, "count(*) OVER earlier >= 2 AND rolling_4wk_avg <> 0"
)

WAREHOUSE_REVENUE_INDEX = _revenue_index_sql(
    _RAW_OPEN_ROWS, "rolling_4wk_avg IS NOT NULL"
)

PROMO_LIFT = f"""
SELECT store, month_start, ordinary AS sales_no_promo, promoted AS sales_promo,
    {rounded(change("promoted", "ordinary"), 2)} AS promo_lift_pct
FROM {_promo_averages_sql(TRADING)} WHERE promoted IS NOT NULL AND ordinary <> 0"""

WAREHOUSE_PROMO_LIFT = f"""
SELECT store, month_start, {rounded("promoted", 2)} AS sales_promo, {rounded("ordinary", 2)} AS sales_no_promo,
    {rounded(change("promoted", "ordinary"), 2)} AS promo_lift_pct
FROM {_promo_averages_sql(_RAW_OPEN_ROWS)} WHERE promoted IS NOT NULL AND ordinary IS NOT NULL"""

CUSTOMER_CONVERSION = f"""
SELECT store, {WEEK} AS week_start, sum(sales_amount) AS total_sales, sum(customers)::BIGINT AS total_customers,
    {rounded("total_sales / total_customers", 2)} AS sales_per_customer
FROM {TRADING} WHERE customers > 0 GROUP BY store, week_start"""

MOM_GROWTH = f"SELECT * FROM ({mom_growth_sql(TRADING)}) WHERE prev_month_sales <> 0"

WAREHOUSE_MOM_GROWTH = mom_growth_sql(_RAW_OPEN_ROWS)

STORE_TIERS = f"""
WITH totals AS (
    SELECT store, sum(sales_amount) AS total_sales FROM {CLEAN}
    WHERE is_open = 1 AND store IS NOT NULL GROUP BY store
), placed AS (
    SELECT *, rank() OVER (ORDER BY total_sales) - 1 AS smaller, count(*) OVER () AS n,
        CASE WHEN smaller <= (n - 1) // 3 THEN 1 WHEN smaller <= 2 * (n - 1) // 3 THEN 2 ELSE 3 END AS tier_rank
    FROM totals
)
SELECT store, total_sales, {TIER_NAME} AS tier, tier_rank FROM placed"""

STORE_TIERS_EQUAL_COUNT = f"""
SELECT *, (ntile(3) OVER (ORDER BY total_sales NULLS FIRST, store NULLS FIRST))::INTEGER AS tier_rank,
    {TIER_NAME} AS tier
FROM (SELECT store, sum(sales_amount) AS total_sales FROM {UNCLEANED} WHERE is_open = 1 GROUP BY store)"""

STORE_TIERS_YEARLY = f"""
SELECT *, (ntile(3) OVER (PARTITION BY year_no ORDER BY annual_sales, store))::INTEGER AS tier_rank,
    {TIER_NAME} AS tier
FROM (
    SELECT year(sales_date)::INTEGER AS year_no, store, sum(sales_amount) AS annual_sales
    FROM {TRADING} GROUP BY ALL
)"""

TIER_MIGRATION = f"""
WITH tiers AS ({STORE_TIERS_YEARLY})
SELECT year_no, coalesce(earlier.tier, 'No Tier') AS from_tier, coalesce(tiers.tier, 'No Tier') AS to_tier,
    count(*) AS n_stores
FROM (SELECT year_no + 1 AS year_no, store, tier FROM tiers) earlier FULL JOIN tiers USING (year_no, store)
WHERE year_no IN (SELECT year_no FROM tiers) AND year_no - 1 IN (SELECT year_no FROM tiers)
GROUP BY ALL"""

FORECAST_ACCURACY = f"""
WITH pairs AS (
    SELECT sales.promo, sales_amount AS a, if(isnan(forecast_sales), NULL, forecast_sales) AS f
    FROM {_RAW_OPEN_ROWS} sales JOIN forecasts USING (store, sales_date)
)
SELECT promo, count(*) AS n_rows,
    {rounded(percent("sum(abs(a - f))", "sum(a)"), 2)} AS wape_pct,
    {rounded(percent("sum(f - a)", "sum(a)"), 2)} AS bias_pct,
    {rounded("avg(abs(a - f) / nullif(a, 0)) * 100", 2)} AS mape_pct
FROM pairs GROUP BY promo"""
