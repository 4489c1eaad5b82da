"""DuckDB SQL defining the expected results of the upload queries."""

from orderlake.queries.shared_sql import (
    ACCEPTED_UPLOADS,
    CLEAN_UPLOAD_ROWS,
    DATA_LINES,
    NOTIFICATIONS_WITH_UPLOADS,
    NOTIFICATIONS,
    STATUS_CODE,
    UPLOAD_ROWS,
    VALIDATION_RESULTS,
    cell_text,
    cell_value,
    cells,
    is_number,
    to_utc,
)
from orderlake.schema import SALES, SALES_COLUMNS, STRING

_RAW_KEY = "'raw/' || split_part(object_key, '/', -1)"

VALIDATE_LANDING_FILES = f"""
SELECT upload_id, object_key, octet_length(content) AS length, {STATUS_CODE} AS status_code, reason,
       if(reason = 'missing_columns', absent, NULL) AS missing_columns,
       if(reason = 'accepted', {_RAW_KEY}, NULL) AS raw_key
FROM {VALIDATION_RESULTS}
"""

UPLOAD_ALERTS = f"""
SELECT upload_id, bucket, object_key, {to_utc("uploaded_at")} AS uploaded_at,
       {STATUS_CODE} AS status_code, reason,
       object_key || ': ' || CASE reason
           WHEN 'invalid_type' THEN 'The file name has the wrong extension'
           WHEN 'empty' THEN 'The file has no bytes'
           WHEN 'unreadable' THEN 'The file is not valid UTF-8'
           ELSE 'The header lacks required columns: ' || array_to_string(absent, ', ')
       END AS message
FROM {VALIDATION_RESULTS}
WHERE reason NOT IN ('ignored', 'accepted')
"""


def _has_required_columns(header_expr: str) -> str:
    return f"list_has_all({header_expr}, {list(SALES_COLUMNS)})"


REJECTION_CAUSES = f"""
SELECT upload_id, object_key, CASE
    WHEN reason = 'unreadable' AND hex(content)[:4] IN ('FFFE', 'FEFF') THEN 'utf16'
    WHEN reason = 'unreadable' THEN 'other_encoding'
    WHEN {_has_required_columns(cells("ltrim(lines[1], chr(65279))"))} THEN 'byte_order_mark'
    WHEN {_has_required_columns(cells("list_filter(lines, lambda line: line <> '')[1]"))}
        THEN 'blank_lines_before_header'
    WHEN {_has_required_columns(cells("translate(lines[1], ';|' || chr(9), ',,,')"))}
        THEN 'other_delimiter'
    WHEN {_has_required_columns("list_transform(header, lambda name: lower(trim(name, ' ')))")}
        THEN 'case_or_spaces_in_names'
    WHEN len(absent) < {len(SALES_COLUMNS)} THEN 'absent_columns'
    ELSE 'no_header' END AS cause
FROM {VALIDATION_RESULTS}
WHERE reason IN ('unreadable', 'missing_columns')
"""

PROMOTE_TO_RAW_ZONE = f"""
SELECT raw_key, upload_id, object_key,
       len(list_filter(lines[2:], lambda line: line <> '')) AS data_rows,
       count(*) OVER (PARTITION BY raw_key) - 1 AS replaced_uploads
FROM (SELECT *, {_RAW_KEY} AS raw_key FROM {ACCEPTED_UPLOADS})
QUALIFY row_number() OVER (PARTITION BY raw_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
"""

READ_CSV_UPLOADS = f"SELECT * EXCLUDE (extras) FROM {UPLOAD_ROWS}"

CLEAN_EACH_UPLOAD = f"SELECT * FROM {CLEAN_UPLOAD_ROWS}"

INFER_UPLOAD_SCHEMAS = rf"""
WITH names AS (
    SELECT upload_id, CAST(generate_subscripts(header, 1) AS INTEGER) AS position,
           unnest(header) AS column_name
    FROM {ACCEPTED_UPLOADS}
), contents AS (
    SELECT upload_id, position, column_name, line_number, nullif(cells[position], '') AS cell,
           regexp_full_match(cell, ' *[+-]?\d+ *') AS is_whole
    FROM names LEFT JOIN {DATA_LINES} USING (upload_id)
)
SELECT upload_id, position, column_name,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(TRY_CAST(trim(cell) AS INTEGER)) FILTER (is_whole) THEN 'int'
           WHEN count(TRY_CAST(trim(cell) AS BIGINT)) FILTER (is_whole) THEN 'bigint'
           WHEN count(*) FILTER ({is_number("cell")}) THEN 'double'
           WHEN count(TRY_CAST(cell AS DATE))
                FILTER (regexp_full_match(cell, '\d{{4}}-\d\d-\d\d') AND cell NOT LIKE '0000%')
                THEN 'date'
           ELSE 'string'
       END AS inferred_type,
       count(line_number) - count(cell) AS empty_cells
FROM contents
GROUP BY ALL
"""

_BAD_COLUMNS = ", ".join(
    f"if({cell_text(field.name)} IS NOT NULL AND {cell_value(field.name)} IS NULL, "
    f"'{field.name}', NULL)"
    for field in SALES
    if field.dataType != STRING
)

MALFORMED_CSV_LINES = f"""
SELECT * FROM (
    SELECT upload_id, line_number, line_text,
           CAST(len(cells) AS INTEGER) AS cell_count, CAST(len(header) AS INTEGER) AS header_count,
           list_filter([{_BAD_COLUMNS}], lambda name: name IS NOT NULL) AS bad_columns
    FROM {DATA_LINES}
)
WHERE cell_count <> header_count OR len(bad_columns) > 0
"""

HEADER_DRIFT = f"""
WITH headers AS (
    SELECT lines[1] AS header_line, absent, uploaded_at, if(lines[1] = '', [], header) AS names,
           list_filter(
               list_transform({list(SALES_COLUMNS)}, lambda name: list_position(header, name)),
               lambda found: found IS NOT NULL) AS positions
    FROM {VALIDATION_RESULTS}
    WHERE reason IN ('missing_columns', 'accepted')
)
SELECT header_line, absent AS missing_columns,
       list_filter(names, lambda name: name NOT IN {SALES_COLUMNS}) AS extra_columns,
       positions <> list_sort(positions) AS reordered, count(*) AS uploads,
       {to_utc("min(uploaded_at)")} AS first_seen, {to_utc("max(uploaded_at)")} AS last_seen
FROM headers
GROUP BY ALL
"""

RESENT_UPLOADS = """
SELECT upload_id, first(upload_id) OVER same AS original_upload_id, octet_length(content) AS length,
       bucket = first(bucket) OVER same AND object_key = first(object_key) OVER same AS same_place,
       (epoch_us(uploaded_at) - epoch_us(first(uploaded_at) OVER same)) // 1000000 AS delay_seconds
FROM landing_files
WHERE octet_length(content) > 0
WINDOW same AS (PARTITION BY content ORDER BY uploaded_at, upload_id)
QUALIFY row_number() OVER same > 1
"""

UNHANDLED_UPLOADS = f"""
WITH mentions AS (
    SELECT unnest(records) AS record, generate_subscripts(records, 1) AS place FROM {NOTIFICATIONS}
)
SELECT upload_id, f.bucket, f.object_key, {to_utc("uploaded_at")} AS uploaded_at,
       CASE WHEN min(place) = 1 THEN 'superseded'
            WHEN min(place) > 1 THEN 'not_first_record'
            ELSE 'no_notice' END AS cause
FROM landing_files f
LEFT JOIN mentions m
       ON m.record.bucket = f.bucket AND m.record.object_key = f.object_key
      AND m.record.event_time = f.uploaded_at
WHERE upload_id NOT IN (SELECT upload_id FROM {NOTIFICATIONS_WITH_UPLOADS} WHERE upload_id IS NOT NULL)
GROUP BY ALL
"""

ACCUMULATE_RAW_ZONE = f"""
WITH uploads AS (
    SELECT *, CAST(date_trunc('month', {to_utc("uploaded_at")}) AS DATE) AS month,
           {_RAW_KEY} AS raw_key
    FROM {VALIDATION_RESULTS}
)
SELECT run_month, raw_key, upload_id,
       len(list_filter(lines[2:], lambda line: line <> '')) AS data_rows,
       CASE WHEN month < run_month THEN 'kept'
            WHEN min(month) OVER name < run_month THEN 'replaced'
            ELSE 'added' END AS action
FROM (SELECT DISTINCT month AS run_month FROM uploads)
JOIN uploads ON month <= run_month AND reason = 'accepted'
WINDOW name AS (PARTITION BY run_month, raw_key)
QUALIFY row_number() OVER (name ORDER BY uploaded_at DESC, upload_id DESC) = 1
"""
