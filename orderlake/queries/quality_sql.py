"""DuckDB reference SQL for the cleaning and audit queries."""

from orderlake.queries.shared_sql import (
    ANY_DATE,
    CLEAN_RAW,
    DASHED_DATE,
    FIRST_FAILURE,
    IS_INCOMPLETE,
    ISO_DATE,
    SALES_COLUMNS_SQL,
    SLASHED_DATE,
    TOTAL_ORDERS,
    TOTAL_REVENUE,
    VALID_RAW,
    cents,
    is_missing,
    quality_report,
    to_utc,
    with_amounts,
)
from orderlake.schema import SALES, SALES_COLUMNS, STRING

_RAW_IN_UTC = f"(SELECT * REPLACE ({to_utc('loaded_at')} AS loaded_at) FROM raw_orders)"

CLEAN_ORDERS = f"SELECT * FROM {CLEAN_RAW}"

QUALITY_REPORT = quality_report("raw_orders")

QUARANTINE_REJECTED_ROWS = f"""
SELECT *, if(row_number() OVER (PARTITION BY {SALES_COLUMNS_SQL} ORDER BY loaded_at, source_file) > 1,
             'duplicate', {FIRST_FAILURE}) AS reason
FROM {_RAW_IN_UTC}
QUALIFY reason IS NOT NULL
"""

QUALITY_REPORT_PER_LOAD = f"""
SELECT *, (rows_read - rows_written) / rows_read AS rejected_share
FROM ({quality_report(_RAW_IN_UTC, "source_file, loaded_at")})
"""

RULE_OVERLAP = f"""
SELECT {IS_INCOMPLETE} AS has_null,
       coalesce(quantity <= 0, false) AS bad_quantity,
       coalesce(revenue < 0, false) AS bad_revenue,
       coalesce(unit_price <= 0, false) AS bad_unit_price,
       coalesce(customer_rating NOT BETWEEN 0 AND 5 AND NOT isnan(customer_rating), false)
           AS bad_rating,
       count(*) AS row_count, count(DISTINCT ({SALES_COLUMNS_SQL})) AS distinct_rows
FROM raw_orders
GROUP BY ALL
"""


def _profile_column(column: str) -> str:
    numeric_expr = f"CAST({f'length({column})' if SALES[column].dataType == STRING else column} AS DOUBLE)"
    any_other_missing = " OR ".join(
        is_missing(name) for name in SALES_COLUMNS if name != column
    )
    return f"""
SELECT '{column}' AS column_name, count(*) - count({column}) AS null_count,
       count(*) FILTER (isnan({numeric_expr})) AS nan_count,
       count(*) FILTER ({is_missing(column)} AND NOT ({any_other_missing})) AS only_missing_count,
       count(DISTINCT {column}) FILTER (NOT isnan({numeric_expr})) AS distinct_count,
       min({numeric_expr}) FILTER (isfinite({numeric_expr})) AS min_value,
       max({numeric_expr}) FILTER (isfinite({numeric_expr})) AS max_value
FROM raw_orders
"""


COLUMN_PROFILE = "UNION ALL".join(map(_profile_column, SALES_COLUMNS))

CONFLICTING_ORDER_IDS = f"""
SELECT order_id, count(*) AS row_count, count(DISTINCT source_file) AS files,
       count(DISTINCT customer_id) AS customers, count(DISTINCT {SLASHED_DATE}) AS dates,
       count(DISTINCT region) AS regions, count(DISTINCT payment_method) AS payment_methods
FROM raw_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING greatest(customers, dates, regions, payment_methods) > 1
"""

RECOVER_ORDER_DATES = f"""
SELECT order_date AS date_text,
       CASE WHEN {SLASHED_DATE} IS NOT NULL THEN 'M/d/yyyy'
            WHEN {DASHED_DATE} IS NOT NULL THEN 'MM-dd-yyyy'
            WHEN {ISO_DATE} IS NOT NULL THEN 'yyyy-MM-dd' END AS matched_format,
       {ANY_DATE} AS parsed_date, count(*) AS row_count
FROM raw_orders
WHERE order_date IS NOT NULL
GROUP BY order_date
"""

ARRIVAL_LAG = f"""
WITH lags AS (
    SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month, {SLASHED_DATE} AS day,
           CAST(CAST(loaded_at AS DATE) - {SLASHED_DATE} AS INTEGER) AS lag
    FROM {_RAW_IN_UTC}
), ranked AS (
    SELECT *, 100 * count(lag) OVER (PARTITION BY load_month ORDER BY lag) AS reached,
           count(lag) OVER (PARTITION BY load_month) AS dated
    FROM lags
)
SELECT load_month, count(*) AS row_count, count(*) - count(lag) AS undated_rows,
       count(*) FILTER (lag > 7) AS late_rows, count(*) FILTER (lag < 0) AS future_rows,
       count(DISTINCT date_trunc('month', day)) AS order_months,
       min(lag) FILTER (reached >= 50 * dated) AS median_lag_days,
       min(lag) FILTER (reached >= 99 * dated) AS p99_lag_days
FROM ranked
GROUP BY load_month
"""

OVERLAPPING_FILES = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS file_rows
    FROM (SELECT DISTINCT {SALES_COLUMNS_SQL}, source_file FROM {VALID_RAW})
)
SELECT a.source_file AS file_a, b.source_file AS file_b, a.file_rows AS rows_a,
       b.file_rows AS rows_b, count(*) AS shared_rows,
       count(*) / least(a.file_rows, b.file_rows) AS containment
FROM held a JOIN held b USING ({SALES_COLUMNS_SQL})
WHERE a.source_file < b.source_file
GROUP BY 1, 2, 3, 4
"""

LINKED_FILE_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.source_file AS near, b.source_file AS far
    FROM raw_orders a JOIN raw_orders b USING (order_id)
), reached(source_file, origin) AS (
    SELECT DISTINCT source_file, source_file FROM raw_orders
    UNION
    SELECT far, origin FROM reached JOIN links ON near = source_file WHERE origin < far
), members AS (
    SELECT source_file, min(origin) AS group_file FROM reached GROUP BY source_file
), sizes AS (
    SELECT group_file, count(DISTINCT source_file) AS group_size,
           count(DISTINCT order_id) AS group_orders
    FROM members JOIN raw_orders USING (source_file)
    GROUP BY group_file
)
SELECT source_file, group_file, group_size, group_orders FROM members JOIN sizes USING (group_file)
"""

REVENUE_MISMATCHES = f"""
SELECT {SALES_COLUMNS_SQL}, net_amount, {cents("revenue - net_amount")} AS difference
FROM {with_amounts("processed_orders")}
WHERE abs(difference) > 0.01::DOUBLE
"""

_AUDIT_CHECKS = {
    "undated": f"{SLASHED_DATE} IS NULL",
    "discount_out_of_range": "discount < 0 OR discount > 1",
    "negative_delivery_days": "delivery_days < 0",
    "zero_gross": "quantity * unit_price < 0.005::DOUBLE",
}

UNCHECKED_VALUE_AUDIT = "UNION ALL".join(f"""
SELECT '{name}' AS check_name, count(*) AS row_count, {TOTAL_ORDERS}, {TOTAL_REVENUE},
       count(*) / (SELECT nullif(count(*), 0) FROM processed_orders) AS row_share
FROM processed_orders
WHERE {condition}
""" for name, condition in _AUDIT_CHECKS.items())

PRICE_OUTLIERS = """
SELECT *, if(unit_price > median_price, 'high', 'low') AS direction
FROM (
    SELECT *, quantile_disc(unit_price, 0.5) OVER (PARTITION BY product_category) AS median_price
    FROM processed_orders
)
WHERE unit_price > median_price * 20 OR unit_price < median_price / 20
"""

DATE_PARSE_CHECK = f"""
SELECT if(parsed_date IS NULL, 'failed', 'parsed') AS outcome,
       CAST(row_number() OVER (alike ORDER BY row_count DESC, date_text) AS INTEGER) AS position, *,
       CAST(sum(row_count) OVER alike AS BIGINT) AS outcome_rows,
       sum(row_count) OVER alike / sum(row_count) OVER () AS outcome_share
FROM (
    SELECT order_date AS date_text, {SLASHED_DATE} AS parsed_date, count(*) AS row_count
    FROM processed_orders
    GROUP BY order_date
)
WINDOW alike AS (PARTITION BY parsed_date IS NULL)
QUALIFY position <= 10
"""
