"""DuckDB SQL equivalents of the queries in `quality`."""

from storelens.queries.common_sql import CLEAN, IS_CLEAN, MONTH, UNCLEANED, WEEK

_REQUIRED_COLUMNS = (
    "store",
    "sales_date",
    "sales_amount",
    "customers",
    "is_open",
    "promo",
)
_NULL_RATE_EXPRS = {
    name: f"round_even((count(*) - count({name})) * 10000 / count(*), 0)"
    for name in _REQUIRED_COLUMNS
}
_SCORE = f"round_even((60000 - ({' + '.join(_NULL_RATE_EXPRS.values())})) / 6, 0) / 100"
_STATUS = "CASE WHEN readiness_score >= 90 THEN 'GREEN' WHEN readiness_score >= 70 THEN 'AMBER' ELSE 'RED' END"
_ROUTE = "CASE gate_status WHEN 'GREEN' THEN 'pass' WHEN 'AMBER' THEN 'review' ELSE 'block' END"


def _csv_lines_sql(table: str) -> str:
    return rf"""
    WITH split AS (
        SELECT file_id, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
        FROM {table}
    ), numbered AS (
        SELECT file_id, generate_subscripts(lines, 1)::BIGINT AS line_no, unnest(lines) AS line FROM split
    ), parsed AS (
        SELECT *, list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        ) AS cells
        FROM numbered
    )
    SELECT body.file_id, body.line_no, body.cells, head.cells AS names,
        len(body.cells) <> len(head.cells) AS is_malformed
    FROM parsed body JOIN parsed head ON head.file_id = body.file_id AND head.line_no = 1
    WHERE body.line_no > 1 AND body.line <> ''"""


def _csv_value_sql(header: str, data_type: str) -> str:
    cell_expr = f"trim(CASE WHEN NOT is_malformed THEN cells[list_position(names, '{header}')] END, ' ')"
    if data_type == "VARCHAR":
        return f"CASE WHEN {cell_expr} NOT IN ('', 'NA', 'NaN', 'n/a', 'null') THEN {cell_expr} END"
    pattern = {"DATE": r"\d{4}-\d\d-\d\d", "DOUBLE": r"-?\d+(\.\d+)?"}.get(
        data_type, r"-?\d+(\.0+)?"
    )
    return f"CASE WHEN regexp_full_match({cell_expr}, '{pattern}') THEN try_cast({cell_expr} AS {data_type}) END"


def extra_values_sql(table: str, known_headers: str) -> str:
    """Build SQL that extracts each line's non-null values in unrecognized columns from a table of CSV files."""
    return f"""
    SELECT file_id, line_no, extra_name, trim(cells[list_position(names, extra_name)], ' ') AS extra_value
    FROM (SELECT *, unnest(list_distinct(names)) AS extra_name FROM ({_csv_lines_sql(table)}) WHERE NOT is_malformed)
    WHERE extra_name NOT IN string_split(',{known_headers}', ',')
        AND extra_value NOT IN ('', 'NA', 'NaN', 'n/a', 'null')"""


def quality_report_sql(source_sql: str) -> str:
    """Build the data quality report SQL for a sales subquery. The input must not contain NaN values."""
    null_pct_columns = ", ".join(
        f"{basis_points} / 100 AS {name}_null_pct"
        for name, basis_points in _NULL_RATE_EXPRS.items()
    )
    return f"""
    WITH checked AS {source_sql}, gaps AS (
        SELECT (SELECT max(sales_date) - min(sales_date) + 1 FROM checked) - count(DISTINCT sales_date) AS days
        FROM checked WHERE store IS NOT NULL GROUP BY store
    )
    SELECT count(*) AS n_rows, {null_pct_columns}, {_SCORE} AS readiness_score, {_STATUS} AS gate_status,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT store, sales_date FROM checked)) AS duplicate_rows,
        count(*) FILTER (sales_amount < 0) AS negative_rows,
        count(*) FILTER (is_open = 0 AND sales_amount > 0) AS closed_sales_rows,
        (SELECT count(*) FROM gaps WHERE days > 0) AS stores_with_gaps,
        (SELECT coalesce(max(days), 0) FROM gaps) AS max_gap_days,
        count(*) FILTER {IS_CLEAN} AS clean_rows
    FROM checked"""


READ_SALES_CSV = f"""
SELECT file_id, line_no,
    {_csv_value_sql("Store", "BIGINT")} AS store,
    {_csv_value_sql("Date", "DATE")} AS sales_date,
    {_csv_value_sql("Sales", "DOUBLE")} AS sales_amount,
    {_csv_value_sql("Customers", "BIGINT")} AS customers,
    {_csv_value_sql("Open", "INTEGER")} AS is_open,
    {_csv_value_sql("Promo", "INTEGER")} AS promo,
    {_csv_value_sql("StateHoliday", "VARCHAR")} AS state_holiday,
    is_malformed
FROM ({_csv_lines_sql("sales_files")})"""

READ_STORE_CSV = f"""
SELECT file_id, line_no,
    {_csv_value_sql("Store", "BIGINT")} AS store,
    {_csv_value_sql("StoreType", "VARCHAR")} AS store_type,
    {_csv_value_sql("Assortment", "VARCHAR")} AS assortment,
    {_csv_value_sql("CompetitionDistance", "DOUBLE")} AS competition_distance,
    {_csv_value_sql("SiteNotes", "VARCHAR")} AS site_notes,
    is_malformed
FROM ({_csv_lines_sql("store_files")})"""

CURRENT_STORE_LIST = f"""
SELECT store, store_type, assortment, competition_distance, site_notes, count(*) OVER listings AS n_listings
FROM ({READ_STORE_CSV}) JOIN store_files USING (file_id) WHERE store IS NOT NULL
WINDOW listings AS (PARTITION BY store)
QUALIFY row_number() OVER (listings ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1"""

CLEAN_SALES_TABLE = f"""
SELECT *, {WEEK} AS week_start, {MONTH} AS month_start, year(sales_date)::INTEGER AS year_no
FROM {CLEAN} LEFT JOIN stores USING (store)"""

DQ_REPORT = quality_report_sql(UNCLEANED)

DQ_NULL_RATES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows, {basis_points} / 100 AS null_pct
    FROM {UNCLEANED}"""
    for name, basis_points in _NULL_RATE_EXPRS.items()
)

DQ_REJECTED_ROWS = f"""
SELECT store, sales_date, sales_amount, customers, is_open, promo, loaded_at,
    CASE WHEN sales_amount IS NULL THEN 'missing_sales'
        WHEN customers IS NULL THEN 'missing_customers'
        WHEN sales_amount < 0 THEN 'negative_sales'
        WHEN is_open = 0 AND sales_amount > 0 THEN 'sales_while_closed' END AS reason
FROM {UNCLEANED} WHERE reason IS NOT NULL"""

DQ_DUPLICATES = f"""
SELECT store, sales_date, count(*) AS n_rows, count(*) - 1 AS duplicate_rows,
    count(DISTINCT row(sales_amount, customers, is_open, promo)) AS n_versions
FROM {UNCLEANED} GROUP BY store, sales_date HAVING count(*) > 1"""

DQ_DATE_CONTINUITY = """
SELECT *, missing_days > 0 AS has_gaps FROM (
    SELECT store, min(sales_date) AS first_date, max(sales_date) AS last_date,
        count(DISTINCT sales_date) AS days_present,
        (SELECT coalesce(max(sales_date) - min(sales_date) + 1, 0) FROM store_sales) - days_present AS missing_days
    FROM store_sales WHERE store IS NOT NULL GROUP BY store
)"""

DQ_MISSING_DATE_RUNS = """
WITH expected AS (
    SELECT store, unnest((SELECT generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY)
        FROM store_sales))::DATE AS sales_date
    FROM (SELECT DISTINCT store FROM store_sales WHERE store IS NOT NULL)
), missing AS (
    SELECT *, sales_date - (row_number() OVER (PARTITION BY store ORDER BY sales_date))::INTEGER AS run,
        sales_date = (SELECT min(sales_date) FROM store_sales) AS is_first,
        sales_date = (SELECT max(sales_date) FROM store_sales) AS is_last
    FROM expected ANTI JOIN store_sales USING (store, sales_date)
)
SELECT store, min(sales_date) AS gap_start, max(sales_date) AS gap_end, count(*) AS gap_days,
    CASE WHEN bool_or(is_first) AND bool_or(is_last) THEN 'whole' WHEN bool_or(is_first) THEN 'leading'
        WHEN bool_or(is_last) THEN 'trailing' ELSE 'inner' END AS gap_kind
FROM missing GROUP BY store, run"""

DQ_STORE_WEEK_ROUTING = f"""
SELECT store, {WEEK} AS week_start, count(*) AS n_rows, {_SCORE} AS readiness_score,
    {_STATUS} AS gate_status, {_ROUTE} AS route
FROM {UNCLEANED} GROUP BY store, week_start"""

DQ_FILE_ROUTING = f"""
WITH scored AS (
    SELECT file_id, count(*) AS n, count(*) FILTER (is_malformed) AS malformed,
        count(*) FILTER {IS_CLEAN} AS clean, {_SCORE} AS readiness_score
    FROM ({READ_SALES_CSV}) GROUP BY file_id
)
SELECT file_id, file_name, coalesce(n, 0) AS n_rows, coalesce(malformed, 0) AS malformed_rows,
    coalesce(clean, 0) AS clean_rows, readiness_score, {_STATUS} AS gate_status, {_ROUTE} AS route
FROM sales_files LEFT JOIN scored USING (file_id)"""
