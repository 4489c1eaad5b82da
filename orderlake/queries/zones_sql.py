"""DuckDB SQL defining the expected results of the queries that build and update the zones."""

from orderlake.queries.shared_sql import (
    ANY_DATE,
    CLEAN_RAW,
    CLEAN_UPLOAD_ROWS,
    CURATED,
    DATED,
    FIRST_FAILURE,
    SALES_COLUMNS_SQL,
    SLASHED_DATE,
    TOTAL_REVENUE,
    UPLOAD_ROWS,
    VALID_RAW,
    cents,
    curated,
    money_sum,
    sales_summary,
    to_utc,
)
from orderlake.schema import SALES_COLUMNS

CURATE_ORDERS = f"SELECT * FROM {CURATED}"

REGISTER_CURATED_TABLE = f"""
SELECT year, month, count(*) AS row_count,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM {CURATED}
GROUP BY ALL
"""

SALES_SUMMARY = sales_summary("processed_orders")

SUMMARY_PREVIEW = f"""
SELECT CAST(row_number() OVER (
           ORDER BY year NULLS FIRST, month NULLS FIRST, region, product_category) AS INTEGER)
       AS position, *
FROM ({SALES_SUMMARY})
QUALIFY position <= 20
"""

DAILY_REBUILD = sales_summary(CLEAN_RAW)

LANDING_TO_SUMMARY = sales_summary(
    f"(SELECT DISTINCT {SALES_COLUMNS_SQL} FROM {UPLOAD_ROWS} WHERE {FIRST_FAILURE} IS NULL)"
)

SLOW_ORDERS_IN_QUARTER = f"""
SELECT order_id, order_date, customer_id, region, product_category,
       delivery_days, customer_rating, final_amount
FROM {CURATED}
WHERE order_date BETWEEN DATE '2022-10-01' AND DATE '2022-12-31' AND delivery_days > 5
"""

MONTHLY_GROWTH = f"""
WITH months AS (
    SELECT region, product_category, year, month, year * 12 + month AS serial, {TOTAL_REVENUE}
    FROM {DATED}
    GROUP BY ALL
)
SELECT this.* EXCLUDE (serial),
       m.total_revenue AS previous_month_revenue, y.total_revenue AS previous_year_revenue,
       (this.total_revenue - m.total_revenue) / nullif(m.total_revenue, 0) AS month_growth,
       (this.total_revenue - y.total_revenue) / nullif(y.total_revenue, 0) AS year_growth
FROM months this
LEFT JOIN months m ON m.region = this.region AND m.product_category = this.product_category
                  AND m.serial = this.serial - 1
LEFT JOIN months y ON y.region = this.region AND y.product_category = this.product_category
                  AND y.serial = this.serial - 12
"""

ADHOC_SQL = f"""
WITH slow AS (
    SELECT region, year, count(*) AS slow_lines, {money_sum(cents("revenue"))} AS slow_revenue
    FROM {DATED}
    WHERE delivery_days > 5
    GROUP BY ALL
), whole AS (
    SELECT region, year, {money_sum("total_revenue")} AS revenue FROM ({SALES_SUMMARY}) GROUP BY ALL
)
SELECT slow.*, slow_revenue / nullif(revenue, 0) AS slow_revenue_share
FROM slow JOIN whole USING (region, year)
"""

_NEW_ROWS = f"(FROM {CLEAN_RAW} EXCEPT FROM processed_orders)"

APPEND_NEW_ORDERS = f"""
SELECT *, false AS is_new FROM processed_orders UNION ALL SELECT *, true FROM {_NEW_ROWS}
"""

UPSERT_CORRECTED_ORDERS = f"""
WITH latest AS (
    SELECT DISTINCT {SALES_COLUMNS_SQL}
    FROM {VALID_RAW}
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC) = 1
)
SELECT *, if(order_id IN (SELECT order_id FROM processed_orders), 'replaced', 'inserted') AS action
FROM latest
UNION ALL
SELECT *, 'kept' FROM processed_orders WHERE order_id NOT IN (SELECT order_id FROM latest)
"""


def _in_affected_months(changed_rows: str) -> str:
    month_key = "coalesce(year * 12 + month, 0)"
    return f"{month_key} IN (SELECT {month_key} FROM {curated(changed_rows)})"


REFRESH_SUMMARY_MONTHS = f"""
SELECT *, {_in_affected_months(_NEW_ROWS)} AS refreshed
FROM ({sales_summary(f"(FROM processed_orders UNION FROM {CLEAN_RAW})")})
"""

_CORRECTED_LINES = f"""(
    SELECT {SALES_COLUMNS_SQL} FROM {VALID_RAW}
    UNION ALL
    SELECT * FROM processed_orders WHERE order_id IN (SELECT order_id FROM {VALID_RAW})
)"""

PROPAGATE_CORRECTIONS = f"""
SELECT *, {_in_affected_months(_CORRECTED_LINES)} AS refreshed
FROM ({sales_summary(f"({UPSERT_CORRECTED_ORDERS})")})
"""

BACKFILL_UNDATED_PARTITION = f"""
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
       count(*) - count(revenue) AS rows_before, count(revenue) AS rows_after,
       {money_sum("revenue")} AS revenue_after
FROM (
    SELECT {ANY_DATE} AS day, revenue FROM processed_orders
    UNION ALL
    SELECT {SLASHED_DATE}, NULL FROM processed_orders
)
GROUP BY ALL
"""

# Append an underscore to extra column names that are empty or collide with a sales column.
_SORTED_EXTRAS = f"""list_sort(list_transform(
    extras, lambda cell: regexp_replace(cell, '^({"|".join(SALES_COLUMNS)}|)=', '\\1_=')))"""


def _extra_column(name: str) -> str:
    entry_expr = f"list_filter(extras, lambda cell: starts_with(cell, '{name}='))[1]"
    return f"{entry_expr}[{len(name) + 2}:] AS {name}"


_DISTINCT_UPLOAD_ROWS = f"(SELECT DISTINCT {SALES_COLUMNS_SQL}, {_SORTED_EXTRAS} AS extras FROM {CLEAN_UPLOAD_ROWS})"

EVOLVE_CURATED_SCHEMA = f"""
SELECT * EXCLUDE (extras), {", ".join(map(_extra_column, ["channel", "line_no", "note"]))},
       list_sort(list_transform(extras, lambda cell: split_part(cell, '=', 1))) AS extra_columns
FROM {curated(_DISTINCT_UPLOAD_ROWS)}
"""

WITHDRAW_BAD_LOADS = f"""
WITH sent AS (
    SELECT *, count({FIRST_FAILURE}) OVER load / count(*) OVER load > 0.25 AS withdrawn
    FROM raw_orders
    WINDOW load AS (PARTITION BY source_file, loaded_at)
), stored AS (
    SELECT {SALES_COLUMNS_SQL}, bool_or(withdrawn) AS suspect, bool_or(NOT withdrawn) AS stays
    FROM sent
    WHERE {FIRST_FAILURE} IS NULL
    GROUP BY ALL
)
SELECT year, month, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
       count(*) FILTER (suspect AND stays) AS rows_spared,
       {money_sum("revenue")} AS revenue_before,
       {money_sum("if(stays, revenue, NULL)")} AS revenue_after,
       count(DISTINCT (region, product_category)) FILTER (stays) AS summary_rows
FROM {curated("stored")}
GROUP BY ALL
"""

ORDER_LINE_HISTORY = f"""
WITH held AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY order_id ORDER BY loaded_at NULLS FIRST, source_file) AS version
    FROM (
        SELECT {SALES_COLUMNS_SQL}, {to_utc("loaded_at")} AS loaded_at, source_file FROM {VALID_RAW}
        UNION
        SELECT *, NULL, NULL FROM processed_orders
    )
), versions AS (
    SELECT DISTINCT order_id AS id, version, loaded_at, source_file FROM held
), runs AS (
    SELECT {SALES_COLUMNS_SQL}, min(version) AS opens, max(version) + 1 AS closes
    FROM (
        SELECT *, version - row_number() OVER (PARTITION BY {SALES_COLUMNS_SQL} ORDER BY version) AS run
        FROM held
    )
    GROUP BY {SALES_COLUMNS_SQL}, run
)
SELECT {SALES_COLUMNS_SQL}, o.loaded_at AS valid_from, o.source_file AS opened_by,
       c.loaded_at AS valid_to, c.source_file AS closed_by
FROM runs
JOIN versions o ON o.id = order_id AND o.version = opens
LEFT JOIN versions c ON c.id = order_id AND c.version = closes
"""
