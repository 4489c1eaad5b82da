"""Predefined and ad hoc SQL queries over a lake's registered tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from orderlake.sources.lake import Lake

# The period filter uses only partition columns, so all other months are pruned.
SLOW_ORDERS_SQL = """
SELECT order_id, order_date, customer_id, region, product_category,
       delivery_days, customer_rating, final_amount
FROM curated_orders
WHERE year = :year AND month BETWEEN :first_month AND :last_month AND delivery_category = 'Slow'
"""

# RANGE frames over calendar months prevent an older month from being used in place of a missing one.
MONTHLY_GROWTH_SQL = """
WITH history AS (
    SELECT region, product_category, year, month, total_revenue,
           max(total_revenue) OVER (
               PARTITION BY region, product_category ORDER BY year * 12 + month
               RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_month_revenue,
           max(total_revenue) OVER (
               PARTITION BY region, product_category ORDER BY year * 12 + month
               RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS previous_year_revenue
    FROM sales_summary
    WHERE year IS NOT NULL
)
SELECT *,
       try_divide(total_revenue - previous_month_revenue, previous_month_revenue) AS month_growth,
       try_divide(total_revenue - previous_year_revenue, previous_year_revenue) AS year_growth
FROM history
"""

PARTITION_STATS_SQL = """
SELECT year, month, count(*) AS row_count,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM curated_orders
GROUP BY year, month
"""


def slow_orders(lake: Lake, year: int, quarter: int) -> DataFrame:
    """Return the order lines with slow delivery in the given calendar quarter."""
    if quarter not in range(1, 5):
        raise ValueError(f"A quarter is 1 to 4, not {quarter}")
    period = {"year": year, "first_month": 3 * quarter - 2, "last_month": 3 * quarter}
    return lake.sql(SLOW_ORDERS_SQL, period)


def monthly_growth(lake: Lake) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth by region, category and month."""
    return lake.sql(MONTHLY_GROWTH_SQL)


def get_curated_partition_stats(lake: Lake) -> DataFrame:
    """Return the row count and date range of each partition of the curated table."""
    return lake.sql(PARTITION_STATS_SQL)


def materialize_query(
    lake: Lake, name: str, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a user's SQL query, overwrite ``results/<name>`` and return the stored result."""
    if not name.replace("-", "_").isidentifier():
        raise ValueError(
            f"A result's name is made of letters, digits, '-' and '_', not {name!r}"
        )
    return lake.store(f"results/{name}", lake.sql(query, parameters))
