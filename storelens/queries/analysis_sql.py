"""DuckDB reference SQL for the queries in `analysis`."""

from storelens.queries.common_sql import (
    CLEAN,
    MONTH,
    TRADING,
    TYPES,
    band,
    change,
    percent,
)
from storelens.queries.kpis_sql import (
    CUSTOMER_CONVERSION,
    MOM_GROWTH,
    PROMO_LIFT,
    STORE_TIERS,
    WAREHOUSE_REVENUE_INDEX,
    WEEKLY_REVENUE_INDEX,
)
from storelens.queries.reporting_sql import (
    REVENUE_INDEX_CALENDAR,
    REVENUE_TO_TRAILING_28D,
)

_DATED_OPEN = f"(SELECT * FROM {CLEAN} WHERE is_open = 1 AND sales_date IS NOT NULL)"
_TRIMMED_LIFTS = f"""(SELECT *, round(promo_lift_pct * 100)::BIGINT AS cents
    FROM ({PROMO_LIFT}) WHERE promo_lift_pct BETWEEN -60 AND 250)"""

DATASET_OVERVIEW = f"""
SELECT count(*) AS n_rows, count(DISTINCT store) AS n_stores,
    min(sales_date) AS first_date, max(sales_date) AS last_date
FROM {CLEAN}"""

REVENUE_BY_STORE_TYPE = f"""
SELECT store_type, sum(sales_amount) AS total_revenue, avg(sales_amount) AS avg_daily_sales,
    (row_number() OVER (ORDER BY total_revenue DESC, store_type))::INTEGER AS rank_no
FROM {CLEAN} JOIN {TYPES} USING (store) WHERE is_open = 1 AND store_type IS NOT NULL GROUP BY store_type"""

MONTHLY_REVENUE_TREND = f"""
SELECT month_start, year(month_start)::INTEGER AS year_no, strftime(month_start, '%b') AS month_name,
    total_revenue, avg_daily_sales, avg(avg_daily_sales) OVER () AS overall_avg,
    row_number() OVER (ORDER BY avg_daily_sales DESC, month_start) = 1 AS is_peak,
    row_number() OVER (ORDER BY avg_daily_sales, month_start) = 1 AS is_trough
FROM (
    SELECT {MONTH} AS month_start, sum(sales_amount) AS total_revenue, avg(sales_amount) AS avg_daily_sales
    FROM {_DATED_OPEN} GROUP BY ALL
)"""

SEASONALITY_PROFILE = f"""
SELECT *, avg(avg_daily_sales) OVER () AS annual_avg, avg_daily_sales / nullif(annual_avg, 0) AS seasonal_index,
    row_number() OVER (ORDER BY avg_daily_sales DESC, month_no) = 1 AS is_peak,
    row_number() OVER (ORDER BY avg_daily_sales, month_no) = 1 AS is_trough
FROM (
    SELECT month(sales_date)::INTEGER AS month_no, strftime(sales_date, '%b') AS month_name,
        avg(sales_amount) AS avg_daily_sales
    FROM {_DATED_OPEN} GROUP BY ALL
)"""

PROMO_LIFT_SUMMARY = f"""
SELECT count(*) AS n_kept, (SELECT count(*) FROM ({PROMO_LIFT})) - count(*) AS n_trimmed,
    median(promo_lift_pct) AS median_lift_pct, avg((promo_lift_pct < 0)::INTEGER) * 100 AS negative_lift_pct
FROM {_TRIMMED_LIFTS}"""

PROMO_LIFT_HISTOGRAM = f"""
WITH kept AS {_TRIMMED_LIFTS}, bins AS (
    SELECT unnest(range(1, 61))::INTEGER AS bin_no,
        min(cents) - if(min(cents) = max(cents), 50, 0) AS lo,
        max(cents) + if(min(cents) = max(cents), 50, 0) AS hi
    FROM kept HAVING count(*) > 0
), edges AS (
    SELECT bin_no, 60 * lo + (hi - lo) * (bin_no - 1) AS low, 60 * lo + (hi - lo) * bin_no AS high FROM bins
)
SELECT bin_no, low / 6000 AS bin_low, high / 6000 AS bin_high,
    (SELECT count(*) FROM kept WHERE 60 * cents >= low AND (60 * cents < high OR bin_no = 60)) AS n_values
FROM edges"""

PROMO_LIFT_BY_STORE_TYPE = f"""
WITH fenced AS (
    SELECT *, quantile_cont(cents, 0.25) OVER same_type AS low, quantile_cont(cents, 0.75) OVER same_type AS high,
        cents BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS inside
    FROM {_TRIMMED_LIFTS} JOIN {TYPES} USING (store) WHERE store_type IS NOT NULL
    WINDOW same_type AS (PARTITION BY store_type)
)
SELECT store_type, count(*) AS n_values,
    min(low) / 100 AS q1, median(cents) / 100 AS median_lift, min(high) / 100 AS q3,
    min(promo_lift_pct) FILTER (inside) AS whisker_low, max(promo_lift_pct) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers,
    (row_number() OVER (ORDER BY median_lift DESC, store_type))::INTEGER AS rank_no
FROM fenced GROUP BY store_type"""

PROMO_TARGETING = f"""
SELECT store, store_type, count(*) AS n_months, count(*) FILTER (cents < 0) AS negative_months,
    median(cents) / 100 AS median_lift_pct, median(cents) > 0 AS is_target
FROM {_TRIMMED_LIFTS} LEFT JOIN {TYPES} USING (store) GROUP BY store, store_type"""

TIER_BENCHMARK = f"""
WITH tiers AS ({STORE_TIERS}), complete AS (
    SELECT * FROM (
        SELECT tier, avg(weeks.total_sales) AS sales, avg(sales_per_customer) AS basket
        FROM ({CUSTOMER_CONVERSION}) weeks JOIN tiers USING (store) GROUP BY tier
    ) JOIN (
        SELECT tier, avg(weekly_revenue_index) AS trend
        FROM ({WEEKLY_REVENUE_INDEX}) JOIN tiers USING (store) GROUP BY tier
    ) USING (tier)
)
SELECT tier, coalesce(sales, 0) AS avg_weekly_sales, coalesce(basket, 0) AS avg_sales_per_customer,
    coalesce(trend, 0) AS avg_revenue_index
FROM (SELECT unnest(['Bottom Tier', 'Mid Tier', 'Top Tier']) AS tier) LEFT JOIN complete USING (tier)"""

STORE_VS_TYPE_BENCHMARK = f"""
SELECT store, store_type, avg(sales_amount) AS avg_daily_sales,
    sum(sum(sales_amount)) OVER peers / sum(count(*)) OVER peers AS type_avg_daily_sales,
    sum(sales_amount) / nullif(sum(customers), 0) AS sales_per_customer,
    sum(sum(sales_amount)) OVER peers / nullif(sum(sum(customers)) OVER peers, 0) AS type_sales_per_customer,
    row_number() OVER (peers ORDER BY avg(sales_amount) DESC, store) AS rank_in_type
FROM {TRADING} JOIN {TYPES} USING (store) WHERE store_type IS NOT NULL GROUP BY store, store_type
WINDOW peers AS (PARTITION BY store_type)"""

MOM_VOLATILITY = f"""
SELECT *, avg_growth_pct - std_growth_pct AS band_low, avg_growth_pct + std_growth_pct AS band_high,
    avg(avg_growth_pct) OVER () AS overall_avg_pct, max(std_growth_pct) OVER () AS max_std_pct
FROM (
    SELECT month_start, count(*) AS n_stores, avg(mom_growth_pct) AS avg_growth_pct,
        stddev_samp(mom_growth_pct) AS std_growth_pct
    FROM ({MOM_GROWTH}) GROUP BY month_start
)"""

TOP_STORES_BY_INDEX = f"""
SELECT (row_number() OVER (ORDER BY avg(round(weekly_revenue_index * 1000)) DESC, store))::INTEGER AS rank_no,
    store, count(*) AS n_weeks, avg(weekly_revenue_index) AS avg_revenue_index
FROM ({WEEKLY_REVENUE_INDEX}) GROUP BY store QUALIFY rank_no <= 20"""

INDEX_HEATMAP = f"""
WITH top AS ({TOP_STORES_BY_INDEX})
SELECT * FROM (
    SELECT store, date_trunc('month', week_start)::DATE AS month_start,
        avg(weekly_revenue_index) AS avg_revenue_index
    FROM ({WEEKLY_REVENUE_INDEX}) SEMI JOIN top USING (store) GROUP BY ALL
) QUALIFY dense_rank() OVER (ORDER BY month_start DESC) <= 18"""

_BANDS = ", ".join(
    band(column, ">= 1.05", ">= 0.95")
    for column in ("governed_index", "sql_index", "calendar_index")
)

REVENUE_INDEX_RECONCILIATION = f"""
WITH governed AS ({WEEKLY_REVENUE_INDEX}), warehouse AS ({WAREHOUSE_REVENUE_INDEX}),
    calendar AS ({REVENUE_INDEX_CALENDAR}), ratios AS ({REVENUE_TO_TRAILING_28D})
SELECT store, week_start, governed.weekly_revenue_index AS governed_index,
    warehouse.weekly_revenue_index AS sql_index, revenue_index AS calendar_index,
    revenue_ratio AS trailing_ratio, list_unique([{_BANDS}]) > 1 AS bands_differ
FROM governed FULL JOIN warehouse USING (store, week_start)
FULL JOIN calendar USING (store, week_start) FULL JOIN ratios USING (store, week_start)
WHERE store IS NOT NULL"""

RED_WEEK_ATTRIBUTION = f"""
SELECT store, week_start, weekly_revenue_index, count(*) OVER same_week AS week_stores,
    count(*) FILTER (weekly_revenue_index < 0.95) OVER same_week AS week_red_stores,
    CASE WHEN week_red_stores > week_stores / 2 THEN 'chain' ELSE 'store' END AS cause
FROM ({WEEKLY_REVENUE_INDEX}) WINDOW same_week AS (PARTITION BY week_start)
QUALIFY weekly_revenue_index < 0.95"""

BELOW_TREND_STREAKS = f"""
WITH red AS (
    SELECT *, lag(week_start) OVER (PARTITION BY store ORDER BY week_start) IS DISTINCT FROM week_start - 7 AS opens
    FROM ({WEEKLY_REVENUE_INDEX}) WHERE weekly_revenue_index < 0.95
)
SELECT store, min(week_start) AS first_week, max(week_start) AS last_week, count(*) AS n_weeks,
    min(weekly_revenue_index) AS min_index, sum(rolling_4wk_avg - weekly_sales) AS shortfall
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY store ORDER BY week_start) AS streak FROM red)
GROUP BY store, streak HAVING count(*) >= 2"""

# Exact values of the distinct counts that `active_stores_approx` estimates.
EXACT_ACTIVE_STORES = f"""
SELECT period_label, count(*) AS n_rows, sum(sales_amount) AS total_sales,
    count(DISTINCT store) AS approx_stores, count(DISTINCT (store, sales_date)) AS approx_store_days,
    total_sales / approx_stores AS sales_per_store
FROM (
    SELECT *, unnest([strftime(sales_date, '%Y-%m'), strftime(sales_date, '%Y'), 'all']) AS period_label
    FROM {TRADING}
) GROUP BY period_label"""

# Clustering features used by `store_segmentation`.
STORE_PROFILES = f"""
SELECT store, upper(trim(store_type)) AS store_type, upper(trim(assortment)) AS assortment,
    avg(sales_amount) AS avg_daily_sales, sum(sales_amount) / nullif(sum(customers), 0) AS sales_per_customer,
    {change("avg(sales_amount) FILTER (promo = 1)", "avg(sales_amount) FILTER (promo = 0)")} AS promo_lift_pct,
    {percent("sum(if(isodow(sales_date) >= 6, sales_amount, 0))", "sum(sales_amount)")} AS weekend_share_pct,
    {percent("stddev_samp(sales_amount)", "avg(sales_amount)")} AS variation_pct
FROM {TRADING} LEFT JOIN stores USING (store) GROUP BY ALL"""
