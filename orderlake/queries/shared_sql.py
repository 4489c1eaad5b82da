"""DuckDB expressions and subqueries shared by the ``*_sql`` modules."""

from __future__ import annotations

from orderlake.schema import DOUBLE, INT, LONG, SALES, SALES_COLUMNS

SALES_COLUMNS_SQL = ", ".join(SALES_COLUMNS)


def exact(expr: str) -> str:
    """Cast a double to DECIMAL via VARCHAR, since DuckDB prints doubles in their shortest form."""
    return f"TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 19))"


def cents(expr: str) -> str:
    return f"CAST(round({exact(expr)}, 2) AS DOUBLE)"


def money_sum(expr: str, window: str = "") -> str:
    return f"CAST(round(coalesce(sum({exact(expr)}) {window}, 0), 2) AS DOUBLE)"


def rounded_mean(expr: str) -> str:
    """Build an expression for the exact mean, rounded to two decimal places.

    Uses integer arithmetic because DuckDB performs decimal division in floating point.
    """
    total = f"sum({exact(expr)})"
    half_cents = f"CAST(floor(abs({total}) * 200) AS HUGEINT)"
    return f"CAST(sign({total}) * (({half_cents} + count(*)) // (2 * count(*))) AS DOUBLE) / 100"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def _parse_date(expr: str, regex: str, date_format: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '{regex}') AND NOT contains({expr}, '0000') "
        f"THEN CAST(try_strptime({expr}, '{date_format}') AS DATE) END"
    )


SLASHED_DATE = _parse_date("order_date", r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y")
DASHED_DATE = _parse_date("order_date", r"\d{2}-\d{2}-\d{4}", "%m-%d-%Y")
ISO_DATE = _parse_date("order_date", r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d")
ANY_DATE = f"coalesce({SLASHED_DATE}, {DASHED_DATE}, {ISO_DATE})"


def is_missing(column: str) -> str:
    is_double = SALES[column].dataType == DOUBLE
    return (
        f"({column} IS NULL OR isnan({column}))" if is_double else f"({column} IS NULL)"
    )


IS_INCOMPLETE = "(" + " OR ".join(map(is_missing, SALES_COLUMNS)) + ")"

FIRST_FAILURE = f"""CASE
    WHEN {IS_INCOMPLETE} THEN 'null_value'
    WHEN quantity <= 0 THEN 'invalid_quantity'
    WHEN revenue < 0 THEN 'invalid_revenue'
    WHEN unit_price <= 0 THEN 'invalid_unit_price'
    WHEN customer_rating NOT BETWEEN 0 AND 5 THEN 'invalid_rating'
END"""

VALID_RAW = f"(SELECT * FROM raw_orders WHERE {FIRST_FAILURE} IS NULL)"
CLEAN_RAW = f"(SELECT DISTINCT {SALES_COLUMNS_SQL} FROM {VALID_RAW})"


def delivery_category(days: str) -> str:
    return f"CASE WHEN {days} <= 2 THEN 'Fast' WHEN {days} <= 5 THEN 'Medium' ELSE 'Slow' END"


def with_amounts(relation: str) -> str:
    derived_columns = {
        "gross_amount": cents("quantity * unit_price"),
        "discount_amount": cents("gross_amount * discount"),
        "net_amount": cents("gross_amount - discount_amount"),
        "gst": cents("net_amount * 0.18::DOUBLE"),
        "final_amount": cents("net_amount + gst"),
        "profit_margin": f"if(gross_amount = 0, 0, {cents('revenue / gross_amount * 100')})",
        "delivery_category": delivery_category("delivery_days"),
    }
    for name, expr in derived_columns.items():
        relation = f"(SELECT *, {expr} AS {name} FROM {relation})"
    return relation


def curated(processed_relation: str) -> str:
    return f"""(
    SELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month
    FROM (SELECT * REPLACE ({SLASHED_DATE} AS order_date) FROM {with_amounts(processed_relation)})
)"""


CURATED = curated("processed_orders")
DATED = f"(SELECT * FROM {CURATED} WHERE order_date IS NOT NULL)"

TOTAL_ORDERS = "count(DISTINCT order_id) AS total_orders"
TOTAL_QUANTITY = "CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity_sold"
TOTAL_REVENUE = f"{money_sum('revenue')} AS total_revenue"
MEAN_RATING = f"{rounded_mean('customer_rating')} AS average_customer_rating"
MEAN_DAYS = f"{rounded_mean('delivery_days')} AS average_delivery_days"
KPI_MEASURES = (
    f"{TOTAL_ORDERS}, {TOTAL_QUANTITY}, {TOTAL_REVENUE}, {MEAN_RATING}, {MEAN_DAYS}"
)
INVOICE_MEASURES = f"""
    {money_sum("gross_amount")} AS gross_sales, {money_sum("discount_amount")} AS total_discount,
    {money_sum("net_amount")} AS net_sales, {money_sum("gst")} AS total_gst,
    {money_sum("final_amount")} AS final_sales"""


def sales_summary(processed_relation: str) -> str:
    return f"""
SELECT region, product_category, year, month, {KPI_MEASURES}, {INVOICE_MEASURES},
       {rounded_mean("profit_margin")} AS average_profit_margin
FROM {curated(processed_relation)}
GROUP BY ALL
"""


def quality_report(relation: str, group_keys: str = "") -> str:
    """Build the quality report query for ``relation``, grouped by comma-separated ``group_keys``."""
    group_keys = f"{group_keys}," if group_keys else ""
    return f"""
SELECT {group_keys}
       count(*) AS rows_read,
       count(*) FILTER (reason = 'duplicate') AS duplicate_rows_removed,
       count(*) FILTER (reason = 'null_value') AS null_rows_removed,
       count(*) FILTER (reason = 'invalid_quantity') AS invalid_quantity_removed,
       count(*) FILTER (reason = 'invalid_revenue') AS invalid_revenue_removed,
       count(*) FILTER (reason = 'invalid_unit_price') AS invalid_unit_price_removed,
       count(*) FILTER (reason = 'invalid_rating') AS invalid_rating_removed,
       count(*) FILTER (reason IS NULL) AS rows_written
FROM (
    SELECT *, if(row_number() OVER (PARTITION BY {group_keys} {SALES_COLUMNS_SQL}) > 1,
                 'duplicate', {FIRST_FAILURE}) AS reason
    FROM {relation}
)
GROUP BY ALL
"""


def cells(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell))"""


def is_number(cell: str) -> str:
    return rf"regexp_full_match({cell}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"


def cell_text(column: str) -> str:
    return f"nullif(cells[list_position(header, '{column}')], '')"


def cell_value(column: str) -> str:
    text = cell_text(column)
    data_type = SALES[column].dataType
    if data_type == DOUBLE:
        return f"if({is_number(text)}, TRY_CAST(trim({text}) AS DOUBLE), NULL)"
    if data_type in (INT, LONG):
        decimal_expr = f"TRY_CAST(trim({text}) AS DECIMAL(38, 18))"
        int_expr = f"TRY_CAST({decimal_expr} AS {data_type.simpleString()})"
        return f"if({is_number(text)} AND {decimal_expr} = floor({decimal_expr}), {int_expr}, NULL)"
    return text


VALIDATION_RESULTS = rf"""(
    SELECT *, CASE
        WHEN NOT starts_with(object_key, 'landing/') THEN 'ignored'
        WHEN NOT ends_with(lower(object_key), '.csv') THEN 'invalid_type'
        WHEN octet_length(content) = 0 THEN 'empty'
        WHEN lines IS NULL THEN 'unreadable'
        WHEN len(absent) > 0 THEN 'missing_columns'
        ELSE 'accepted' END AS reason
    FROM (
        SELECT *, list_filter({list(SALES_COLUMNS)}, lambda name: name NOT IN header) AS absent
        FROM (
            SELECT *, {cells("lines[1]")} AS header
            FROM (
                SELECT *, regexp_split_to_array(try(decode(content)), '\r?\n') AS lines
                FROM landing_files
            )
        )
    )
)"""

STATUS_CODE = """CASE
    WHEN reason IN ('ignored', 'accepted') THEN 200
    WHEN reason IN ('invalid_type', 'empty', 'missing_columns') THEN 400
    ELSE 500 END"""

ACCEPTED_UPLOADS = f"(SELECT * FROM {VALIDATION_RESULTS} WHERE reason = 'accepted')"

DATA_LINES = f"""(
    SELECT *, {cells("line_text")} AS cells
    FROM (
        SELECT upload_id, header, unnest(lines) AS line_text,
               generate_subscripts(lines, 1) AS line_number
        FROM {ACCEPTED_UPLOADS}
    )
    WHERE line_number > 1 AND line_text <> ''
)"""

UPLOAD_ROWS = f"""(
    SELECT upload_id, {", ".join(f"{cell_value(name)} AS {name}" for name in SALES_COLUMNS)},
           list_transform(
               list_filter(
                   range(1, len(header) + 1),
                   lambda i: header[i] NOT IN {SALES_COLUMNS}
                             OR list_position(header, header[i]) < i),
               lambda i: header[i] || '=' || nullif(cells[i], '')) AS extras
    FROM {DATA_LINES}
)"""

CLEAN_UPLOAD_ROWS = f"""(
    SELECT DISTINCT * FROM {UPLOAD_ROWS}
    WHERE {FIRST_FAILURE} IS NULL AND list_count(extras) = len(extras)
)"""

NOTIFICATIONS = """(
    SELECT event_id, received_at, records,
           records[1].bucket AS bucket, records[1].object_key AS object_key
    FROM upload_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)"""

NOTIFICATIONS_WITH_UPLOADS = f"""(
    SELECT n.event_id, n.received_at, n.bucket, n.object_key, f.upload_id
    FROM {NOTIFICATIONS} n
    LEFT JOIN landing_files f
           ON f.bucket = n.bucket AND f.object_key = n.object_key AND f.uploaded_at <= n.received_at
    QUALIFY row_number() OVER (
        PARTITION BY n.event_id ORDER BY f.uploaded_at DESC, f.upload_id DESC) = 1
)"""
