"""DuckDB reference SQL for the individual cleaning and enrichment steps."""

from orderlake.queries.shared_sql import (
    ANY_DATE,
    IS_INCOMPLETE,
    SALES_COLUMNS_SQL,
    VALID_RAW,
    quality_report,
    with_amounts,
)

DROP_DUPLICATE_ROWS = f"SELECT DISTINCT {SALES_COLUMNS_SQL} FROM raw_orders"

DROP_INCOMPLETE_ROWS = (
    f"SELECT {SALES_COLUMNS_SQL} FROM raw_orders WHERE NOT {IS_INCOMPLETE}"
)

DROP_INVALID_ROWS = f"SELECT {SALES_COLUMNS_SQL} FROM {VALID_RAW}"

QUALITY_REPORT_JSON = f"""
SELECT CAST(json_object(
    'Rows Read', rows_read,
    'Duplicate Rows Removed', duplicate_rows_removed,
    'Null Rows Removed', null_rows_removed,
    'Invalid Quantity Removed', invalid_quantity_removed,
    'Invalid Revenue Removed', invalid_revenue_removed,
    'Invalid Unit Price Removed', invalid_unit_price_removed,
    'Invalid Rating Removed', invalid_rating_removed,
    'Rows Written', rows_written
) AS VARCHAR) AS report
FROM ({quality_report("raw_orders")})
"""

ORDER_AMOUNTS = f"SELECT * FROM {with_amounts('processed_orders')}"

PARSE_DATES_WITH_FALLBACKS = f"""
SELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month
FROM (SELECT * REPLACE ({ANY_DATE} AS order_date) FROM processed_orders)
"""
