"""DuckDB reference SQL for streaming job output after all available data is processed."""

from orderlake.queries.shared_sql import (
    ACCEPTED_UPLOADS,
    CLEAN_RAW,
    CLEAN_UPLOAD_ROWS,
    NOTIFICATIONS_WITH_UPLOADS,
    KPI_MEASURES,
    SALES_COLUMNS_SQL,
    STATUS_CODE,
    TOTAL_REVENUE,
    VALID_RAW,
    VALIDATION_RESULTS,
    curated,
    money_sum,
    quality_report,
    to_utc,
)

INGEST_ON_ARRIVAL = f"""
WITH runs AS (
    SELECT upload_id, any_value(len(list_filter(lines[2:], lambda line: line <> ''))) AS rows_read,
           any_value(uploaded_at) AS uploaded_at
    FROM {ACCEPTED_UPLOADS}
    GROUP BY upload_id
), figures AS (
    SELECT upload_id, rows_read, count(order_id) AS rows_written,
           count(DISTINCT (region, product_category, year, month))
               FILTER (order_id IS NOT NULL) AS summary_rows,
           {TOTAL_REVENUE}, {money_sum("final_amount")} AS final_sales
    FROM runs LEFT JOIN {curated(CLEAN_UPLOAD_ROWS)} USING (upload_id)
    GROUP BY ALL
)
SELECT upload_id, reason, figures.* EXCLUDE (upload_id),
       upload_id IN (SELECT upload_id FROM runs ORDER BY uploaded_at DESC, upload_id DESC LIMIT 1)
           AS is_current
FROM {VALIDATION_RESULTS} LEFT JOIN figures USING (upload_id)
"""

STREAM_UPLOAD_NOTICES = f"""
SELECT event_id, {to_utc("received_at")} AS received_at,
       if(reason IN ('ignored', 'invalid_type'), NULL, upload_id) AS upload_id,
       {STATUS_CODE} AS status_code, reason
FROM (
    SELECT n.event_id, n.received_at, upload_id,
           CASE WHEN n.bucket IS NULL OR n.object_key IS NULL THEN 'bad_event'
                WHEN NOT starts_with(n.object_key, 'landing/') THEN 'ignored'
                WHEN NOT ends_with(lower(n.object_key), '.csv') THEN 'invalid_type'
                ELSE coalesce(v.reason, 'not_found') END AS reason
    FROM {NOTIFICATIONS_WITH_UPLOADS} n LEFT JOIN {VALIDATION_RESULTS} v USING (upload_id)
)
"""

STREAM_CURATED_ORDERS = f"SELECT * FROM {curated(CLEAN_RAW)}"

STREAM_SALES_SUMMARY = f"""
SELECT region, product_category, year, month, {KPI_MEASURES} FROM {curated(CLEAN_RAW)} GROUP BY ALL
"""

STREAM_DAILY_QUALITY = quality_report(
    f"(SELECT *, CAST({to_utc('loaded_at')} AS DATE) AS load_date FROM raw_orders)",
    "load_date",
)

STREAM_TRAILING_REVENUE = f"""
SELECT CAST(first_day AS TIMESTAMP) AS window_start, CAST(first_day + 7 AS TIMESTAMP) AS window_end,
       region, count(*) AS row_count, {TOTAL_REVENUE}
FROM (
    SELECT *, CAST({to_utc("loaded_at")} AS DATE) - unnest([0, 1, 2, 3, 4, 5, 6]) AS first_day
    FROM (SELECT DISTINCT {SALES_COLUMNS_SQL}, loaded_at FROM {VALID_RAW})
)
GROUP BY ALL
"""

STREAM_LATEST_ORDERS = f"""
SELECT order_id, loaded_at, source_file, count(*) OVER (PARTITION BY order_id) AS versions,
       line_count, total_revenue
FROM (
    SELECT order_id, {to_utc("loaded_at")} AS loaded_at, source_file,
           count(*) AS line_count, {TOTAL_REVENUE}
    FROM (SELECT DISTINCT * FROM {VALID_RAW})
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC) = 1
"""
