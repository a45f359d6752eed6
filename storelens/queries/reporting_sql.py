"""DuckDB SQL equivalents of the queries in `reporting`."""

from storelens.queries.common_sql import (
    CLEAN,
    FACTS,
    FIGURES,
    MONTH,
    TRADING,
    TYPES,
    WEEK,
    band,
    change,
    percent,
)
from storelens.queries.kpis_sql import STORE_TIERS

_SLICE_DIMENSIONS = ("year_no", "month_no", "store_type", "tier", "promo")
_INDEX_STATUS = band("revenue_index", ">= 1.05", ">= 0.95")
_WEEKLY_SALES = f"(SELECT store, {WEEK} AS week_start, sum(sales_amount) AS weekly_sales FROM {TRADING} GROUP BY ALL)"
_MONTHLY_SALES = f"(SELECT store, {MONTH} AS month_start, sum(sales_amount) AS monthly_sales FROM {TRADING} GROUP BY ALL)"
_CHAIN_LEVEL_FACTS = f"(SELECT * REPLACE (0 AS store) FROM {FACTS})"


def _sales_between_sql(start_date: str, end_date: str, facts_sql: str = FACTS) -> str:
    """Build a correlated subquery for a store's open-day sales in a date range. Requires an outer `period` alias."""
    return f"""(SELECT sum(sales_amount) FROM {facts_sql} fact
        WHERE is_open = 1 AND fact.store = period.store AND sales_date BETWEEN {start_date} AND {end_date})"""


def _daily_lift_sql(source_sql: str, group_keys: str) -> str:
    return f"""(
    SELECT {group_keys}, {change("avg(total) FILTER (promo = 1)", "avg(total) FILTER (promo = 0)")} AS lift
    FROM (
        SELECT {group_keys}, sales_date, promo, sum(sales_amount) AS total
        FROM (SELECT *, {MONTH} AS month_start, year(sales_date)::INTEGER AS year_no FROM {source_sql})
        WHERE is_open = 1 GROUP BY ALL
    ) GROUP BY ALL)"""


def _month_matrix_sql(facts_sql: str) -> str:
    return f"""
    SELECT *, avg_weekly_sales / nullif(rolling_4wk_avg, 0) AS revenue_index, {_INDEX_STATUS} AS index_status
    FROM (
        SELECT store, month_start, avg_weekly_sales,
            {_sales_between_sql("monday - 27", "monday", facts_sql)} / 4 AS rolling_4wk_avg
        FROM (
            SELECT store, {MONTH} AS month_start, date_trunc('week', last_day(sales_date))::DATE AS monday,
                sum(sales_amount) FILTER (is_open = 1) / count(DISTINCT {WEEK}) AS avg_weekly_sales
            FROM {facts_sql} GROUP BY ALL
        ) period WHERE avg_weekly_sales IS NOT NULL
    )"""


def _year_to_date_sql(facts_sql: str) -> str:
    return f"""
    SELECT *, {change("sales_ytd", "ytd_prior_year")} AS ytd_growth_pct,
        {change("sales_ytd", "month_prior_year")} AS ytd_vs_month_pct
    FROM (
        SELECT store, month_start,
            {_sales_between_sql("date_trunc('year', month_start)", "last_day(month_start)", facts_sql)} AS sales_ytd,
            {_sales_between_sql("date_trunc('year', year_ago)", "last_day(year_ago)", facts_sql)} AS ytd_prior_year,
            {_sales_between_sql("year_ago", "last_day(year_ago)", facts_sql)} AS month_prior_year
        FROM (
            SELECT *, month_start - INTERVAL 1 YEAR AS year_ago FROM (
                SELECT store,
                    unnest(generate_series(min({MONTH}), max({MONTH}), INTERVAL 1 MONTH))::DATE AS month_start
                FROM {facts_sql} WHERE is_open = 1 GROUP BY store
            )
        ) period
    )"""


DIM_DATE = """
WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(sales_date)), 1, 1), make_date(year(max(sales_date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS d
    FROM (SELECT sales_date FROM store_sales UNION ALL SELECT sales_date FROM forecasts)
)
SELECT d AS calendar_date, year(d)::INTEGER AS year_no, quarter(d)::INTEGER AS quarter_no,
    month(d)::INTEGER AS month_no, date_trunc('month', d)::DATE AS month_start, strftime(d, '%b') AS month_name,
    date_trunc('week', d)::DATE AS week_start, week(d)::INTEGER AS week_no,
    (isodow(d) - 1)::INTEGER AS day_of_week, isodow(d) >= 6 AS is_weekend
FROM days"""

DIM_STORE = f"""
SELECT store, upper(store_type) AS store_type, assortment,
    if(isnan(competition_distance), NULL, competition_distance) AS competition_distance, tier
FROM stores LEFT JOIN ({STORE_TIERS}) USING (store)"""

SALES_STAR = f"""
SELECT store, sales_date, sales_amount, customers, is_open, promo, store_type, assortment, tier,
    year(sales_date)::INTEGER AS year_no, quarter(sales_date)::INTEGER AS quarter_no,
    month(sales_date)::INTEGER AS month_no, {WEEK} AS week_start, isodow(sales_date) >= 6 AS is_weekend,
    CASE promo WHEN 0 THEN 'No Promo' WHEN 1 THEN 'Promo' END AS promo_label
FROM {CLEAN} LEFT JOIN ({DIM_STORE}) USING (store)"""

_STAR_FACTS = (
    f"(SELECT * FROM ({SALES_STAR}) WHERE store IS NOT NULL AND sales_date IS NOT NULL)"
)
_SLICED_BY = ", ".join(
    f"CASE WHEN grouping({name}) = 0 THEN '{name}' END" for name in _SLICE_DIMENSIONS
)

SALES_MEASURES_BY_SLICE = f"""
SELECT coalesce(nullif(concat_ws(',', {_SLICED_BY}), ''), 'all') AS sliced_by, {", ".join(_SLICE_DIMENSIONS)},
    sum(sales_amount) FILTER (is_open = 1) AS total_sales,
    (sum(customers) FILTER (is_open = 1))::BIGINT AS total_customers,
    count(*) FILTER (is_open = 1) AS open_days,
    sum(sales_amount) FILTER (is_open = 1 AND promo_label = 'Promo') AS promo_sales,
    sum(sales_amount) FILTER (is_open = 1 AND promo_label = 'No Promo') AS non_promo_sales,
    total_sales / count(DISTINCT week_start) AS avg_weekly_sales,
    total_sales / count(DISTINCT store) FILTER (is_open = 1) AS sales_per_store,
    total_sales / nullif(total_customers, 0) AS sales_per_customer
FROM {_STAR_FACTS} GROUP BY CUBE ({", ".join(_SLICE_DIMENSIONS)}) HAVING count(*) > 0"""

_MATCHES_STORE = """(p.store_type IS NULL OR upper(p.store_type) = f.store_type)
    AND (p.tier IS NULL OR p.tier = f.tier)"""

PRESET_MEASURES = f"""
SELECT preset_id,
    coalesce(p.year_no::VARCHAR, 'All Years') || ' | ' || coalesce(upper(p.store_type), 'All Types')
        AS selection_label,
    sum(sales_amount) FILTER ({_MATCHES_STORE}) AS total_sales,
    (sum(customers) FILTER ({_MATCHES_STORE}))::BIGINT AS total_customers,
    count(store) FILTER ({_MATCHES_STORE}) AS open_days,
    count(DISTINCT store) FILTER ({_MATCHES_STORE}) AS n_stores,
    sum(sales_amount) AS company_sales, {percent("total_sales", "company_sales")} AS revenue_share_pct
FROM slicer_presets p LEFT JOIN {_STAR_FACTS} f
    ON f.is_open = 1 AND (p.year_no IS NULL OR p.year_no = f.year_no)
    AND (p.month_no IS NULL OR p.month_no = f.month_no) AND (p.promo IS NULL OR p.promo = f.promo)
GROUP BY preset_id, selection_label"""

PRESET_TIME_COMPARISON = f"""
WITH p AS (
    SELECT *, coalesce(month_no, 1) AS first_month, coalesce(month_no, 12) AS last_month FROM slicer_presets
    WHERE year_no IS NOT NULL AND (month_no IS NULL OR month_no BETWEEN 1 AND 12)
)
SELECT preset_id,
    sum(sales_amount) FILTER (f.year_no = p.year_no AND f.month_no BETWEEN first_month AND last_month)
        AS period_sales,
    sum(sales_amount) FILTER (f.year_no * 12 + f.month_no = p.year_no * 12 + first_month - 1)
        AS prior_month_sales,
    sum(sales_amount) FILTER (f.year_no = p.year_no AND f.month_no <= last_month) AS sales_ytd,
    sum(sales_amount) FILTER (f.year_no = p.year_no - 1 AND f.month_no BETWEEN first_month AND last_month)
        AS prior_year_sales,
    sum(sales_amount) FILTER (f.year_no = p.year_no - 1 AND f.month_no <= last_month) AS ytd_prior_year,
    {change("period_sales", "prior_month_sales")} AS mom_growth_pct,
    {change("period_sales", "prior_year_sales")} AS yoy_growth_pct
FROM p LEFT JOIN {_STAR_FACTS} f
    ON f.is_open = 1 AND (p.promo IS NULL OR p.promo = f.promo) AND {_MATCHES_STORE}
GROUP BY preset_id"""

_TRADING_WITH_STORE_TYPE = f"(SELECT * FROM {TRADING} LEFT JOIN {TYPES} USING (store))"

PROMO_TABLE = f"""
SELECT totals.*, {change("promo_sales", "non_promo_sales")} AS lift_totals_pct, lift AS lift_daily_pct
FROM (
    SELECT store_type, sum(sales_amount) FILTER (promo = 1) AS promo_sales,
        sum(sales_amount) FILTER (promo = 0) AS non_promo_sales
    FROM {_TRADING_WITH_STORE_TYPE} GROUP BY store_type
) totals JOIN {_daily_lift_sql(_TRADING_WITH_STORE_TYPE, "store_type")} lifts ON lifts.store_type IS NOT DISTINCT FROM totals.store_type"""

NEGATIVE_LIFT_STORE_SHARE = f"""
SELECT year_no, store_type, count(*) AS n_stores, count(*) FILTER (lift < 0) AS negative_stores,
    negative_stores / n_stores * 100 AS negative_share_pct
FROM {_daily_lift_sql(_TRADING_WITH_STORE_TYPE, "year_no, store_type, store")} GROUP BY year_no, store_type"""

REVENUE_INDEX_CALENDAR = f"""
SELECT *, weekly_sales / nullif(rolling_4wk_avg, 0) AS revenue_index, {_INDEX_STATUS} AS index_status
FROM (SELECT *, {_sales_between_sql("week_start - 27", "week_start")} / 4 AS rolling_4wk_avg FROM {_WEEKLY_SALES} period)"""

REVENUE_TO_TRAILING_28D = f"""
SELECT *, weekly_sales / nullif(trailing_28d_sales, 0) AS revenue_ratio
FROM (SELECT *, {_sales_between_sql("week_start - 22", "week_start + 5")} AS trailing_28d_sales FROM {_WEEKLY_SALES} period)"""

STORES_ABOVE_BELOW_TREND = f"""
SELECT week_start, store_type, count(*) AS n_stores, count(*) FILTER (revenue_index > 1) AS stores_above,
    count(*) FILTER (revenue_index < 0.95) AS stores_below
FROM ({REVENUE_INDEX_CALENDAR}) LEFT JOIN {TYPES} USING (store) GROUP BY ALL"""

STORE_MONTH_MATRIX = _month_matrix_sql(FACTS)

MOM_GROWTH_CALENDAR = f"""
SELECT later.*, earlier.monthly_sales AS prior_month_sales,
    {change("later.monthly_sales", "earlier.monthly_sales")} AS mom_growth_pct,
    {band("mom_growth_pct", "> 5", "> 0")} AS mom_status
FROM {_MONTHLY_SALES} later LEFT JOIN {_MONTHLY_SALES} earlier
    ON earlier.store = later.store AND earlier.month_start + INTERVAL 1 MONTH = later.month_start"""

YOY_GROWTH = f"""
WITH totals AS (
    SELECT store, grain, date_trunc(grain, sales_date)::DATE AS period_start, sum(sales_amount) AS period_sales
    FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM {TRADING}) GROUP BY ALL
), period AS (
    SELECT *, (period_start - INTERVAL 1 YEAR)::DATE AS first_day,
        CASE grain WHEN 'week' THEN (period_start + 6 - INTERVAL 1 YEAR)::DATE
            WHEN 'month' THEN last_day(first_day) ELSE last_day(first_day + INTERVAL 2 MONTH) END AS final_day
    FROM totals
)
SELECT *, {change("period_sales", "prior_year_sales")} AS yoy_growth_pct,
    {band("yoy_growth_pct", "> 5", ">= 0")} AS yoy_status
FROM (
    SELECT * EXCLUDE (first_day, final_day), {_sales_between_sql("first_day", "final_day")} AS prior_year_sales
    FROM period
)"""

YTD_GROWTH = _year_to_date_sql(FACTS)

FORECAST_ERROR_VS_ALL_SALES = f"""
WITH period AS (
    SELECT store, {MONTH} AS month_start, sum(forecast_sales) AS total_forecast,
        sum(abs(forecast_sales - coalesce(actual, 0))) AS abs_error
    FROM {FIGURES} LEFT JOIN (
        SELECT store, sales_date, sum(sales_amount) AS actual FROM {FACTS} GROUP BY ALL
    ) USING (store, sales_date)
    GROUP BY ALL
)
SELECT *, {percent("abs_error", "total_sales")} AS wape_pct, {change("total_forecast", "total_sales")} AS bias_pct,
    {band("wape_pct", "<= 15", "<= 25")} AS wape_status
FROM (SELECT *, {_sales_between_sql("month_start", "last_day(month_start)")} AS total_sales FROM period)"""

FORECAST_ERROR_VS_RECORDED = f"""
SELECT store, promo, sum(forecast_sales) AS total_forecast, sum(actual_sales) AS total_actual,
    sum(abs(forecast_sales - actual_sales)) AS abs_error,
    {percent("abs_error", "total_actual")} AS wape_pct, {change("total_forecast", "total_actual")} AS bias_pct,
    (wape_pct <= 20)::INTEGER AS wape_on_target, {band("wape_pct", "< 20", "<= 30")} AS wape_status,
    {band("abs(bias_pct)", "< 5", "<= 10")} AS bias_status
FROM forecasts WHERE store IS NOT NULL AND NOT isnan(forecast_sales) AND NOT isnan(actual_sales)
GROUP BY store, promo"""

STORE_REVENUE_SHARE = f"""
SELECT *, sum(monthly_sales) OVER (PARTITION BY month_start) AS company_sales,
    {percent("monthly_sales", "company_sales")} AS revenue_share_pct
FROM {_MONTHLY_SALES}"""

REVENUE_VS_TIER_AVG = f"""
SELECT store, month_start, tier, monthly_sales,
    avg(monthly_sales) OVER (PARTITION BY month_start, tier) AS tier_avg_sales,
    {change("monthly_sales", "tier_avg_sales")} AS vs_tier_pct
FROM {_MONTHLY_SALES} JOIN ({DIM_STORE}) USING (store)"""

KPI_CARDS = f"""
WITH errors AS (
    SELECT {MONTH} AS month_start,
        {percent("sum(abs(forecast_sales - sales_amount))", "sum(sales_amount)")} AS wape
    FROM {TRADING} JOIN {FIGURES} USING (store, sales_date) GROUP BY ALL
), chain AS (
    SELECT * FROM ({_month_matrix_sql(_CHAIN_LEVEL_FACTS)})
    JOIN ({_year_to_date_sql(_CHAIN_LEVEL_FACTS)}) USING (store, month_start)
    JOIN {_daily_lift_sql(FACTS, "month_start")} USING (month_start)
    LEFT JOIN errors USING (month_start)
)
SELECT month_start, 'sales_ytd' AS card, sales_ytd AS card_value, NULL AS card_status FROM chain
UNION ALL SELECT month_start, 'yoy_growth', ytd_growth_pct, {band("ytd_growth_pct", "> 5", ">= 0")} FROM chain
UNION ALL SELECT month_start, 'revenue_index', revenue_index, {band("revenue_index", "> 1.05", ">= 0.9")} FROM chain
UNION ALL SELECT month_start, 'promo_lift', lift, {band("lift", "> 10", ">= 0")} FROM chain
UNION ALL SELECT month_start, 'wape', wape, {band("wape", "< 20", "<= 30")} FROM chain"""

_MATCHES_DATES = "(p.year_no IS NULL OR p.year_no = f.year_no) AND (p.month_no IS NULL OR p.month_no = f.month_no)"

PRESET_KPI_CARDS = f"""
WITH facts AS MATERIALIZED {_STAR_FACTS}, anchors AS (
    SELECT preset_id, max({MONTH}) AS anchor
    FROM slicer_presets p JOIN facts f ON is_open = 1 AND {_MATCHES_DATES} GROUP BY ALL
), kept AS (
    SELECT preset_id, anchor, store, sales_date, f.promo, if(is_open = 1, sales_amount, NULL) AS sold,
        {_MATCHES_DATES} AS selected, year(anchor) - f.year_no AS years_back, f.month_no <= month(anchor) AS to_date
    FROM slicer_presets p JOIN anchors USING (preset_id)
    JOIN facts f ON (p.promo IS NULL OR p.promo = f.promo) AND {_MATCHES_STORE}
), totals AS (
    SELECT preset_id,
        sum(sold) FILTER (to_date AND years_back = 0) AS ytd, sum(sold) FILTER (to_date AND years_back = 1) AS last_ytd,
        sum(sold) FILTER (selected) / count(DISTINCT {WEEK}) FILTER (selected) AS weekly,
        sum(sold) FILTER (date_trunc('week', last_day(anchor))::DATE - sales_date BETWEEN 0 AND 27) / 4 AS trend,
        sum(sold) FILTER (selected AND promo = 1)
            / count(DISTINCT sales_date) FILTER (selected AND promo = 1 AND sold IS NOT NULL) AS promoted,
        sum(sold) FILTER (selected AND promo = 0)
            / count(DISTINCT sales_date) FILTER (selected AND promo = 0 AND sold IS NOT NULL) AS ordinary
    FROM kept GROUP BY preset_id
), errors AS (
    SELECT preset_id, {percent("sum(abs(forecast_sales - sold))", "sum(sold)")} AS wape,
        {percent("sum(forecast_sales - sold)", "sum(sold)")} AS bias
    FROM kept JOIN {FIGURES} USING (store, sales_date) WHERE selected GROUP BY preset_id
), figures AS (
    SELECT *, {change("ytd", "last_ytd")} AS growth, weekly / nullif(trend, 0) AS ratio,
        {change("promoted", "ordinary")} AS lift
    FROM slicer_presets LEFT JOIN totals USING (preset_id) LEFT JOIN errors USING (preset_id)
), cards AS (
    SELECT preset_id, 'sales_ytd' AS card, ytd AS card_value, NULL AS card_status FROM figures
    UNION ALL SELECT preset_id, 'yoy_growth', growth, {band("growth", "> 5", ">= 0")} FROM figures
    UNION ALL SELECT preset_id, 'revenue_index', ratio, {band("ratio", "> 1.05", ">= 0.9")} FROM figures
    UNION ALL SELECT preset_id, 'promo_lift', lift, {band("lift", "> 10", ">= 0")} FROM figures
    UNION ALL SELECT preset_id, 'wape', wape, {band("wape", "< 20", "<= 30")} FROM figures
    UNION ALL SELECT preset_id, 'bias', bias, {band("abs(bias)", "< 5", "<= 10")} FROM figures
)
SELECT *, CASE card_status WHEN 'GREEN' THEN '#1A7A4A' WHEN 'AMBER' THEN '#E59B1C' WHEN 'RED' THEN '#B03A2E' END
    AS card_color
FROM cards"""

STORE_ACTION_LIST = f"""
SELECT row_number() OVER (ORDER BY revenue_index NULLS LAST, store) AS rank_no,
    store, month_start, tier, monthly_sales, revenue_index, index_status, mom_growth_pct
FROM ({MOM_GROWTH_CALENDAR}) JOIN ({STORE_MONTH_MATRIX}) USING (store, month_start)
LEFT JOIN ({DIM_STORE}) USING (store)
WHERE month_start = (SELECT max(month_start) FROM {_MONTHLY_SALES})"""

STORE_DETAIL = f"""
WITH recent AS (
    SELECT * FROM {_MONTHLY_SALES} QUALIFY month_start > max(month_start) OVER () - INTERVAL 12 MONTH
), pages AS (
    SELECT store, unnest((
        SELECT generate_series(max(month_start) - INTERVAL 11 MONTH, max(month_start), INTERVAL 1 MONTH) FROM recent
    ))::DATE AS month_start
    FROM (SELECT DISTINCT store FROM recent)
)
SELECT store, month_start, monthly_sales, revenue_index, index_status, lift AS promo_lift_pct
FROM pages LEFT JOIN recent USING (store, month_start)
LEFT JOIN ({STORE_MONTH_MATRIX}) USING (store, month_start)
LEFT JOIN {_daily_lift_sql(FACTS, "store, month_start")} USING (store, month_start)"""
