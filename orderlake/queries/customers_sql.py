"""DuckDB reference queries for the customer reports."""

from orderlake.queries.shared_sql import (
    DATED,
    TOTAL_ORDERS,
    TOTAL_REVENUE,
    exact,
    money_sum,
)

TOP_CUSTOMERS_BY_REGION = f"""
SELECT region,
       CAST(row_number() OVER (PARTITION BY region ORDER BY total_revenue DESC, customer_id)
            AS INTEGER) AS position,
       customer_id, total_orders, total_revenue
FROM (
    SELECT region, customer_id, {TOTAL_ORDERS}, {TOTAL_REVENUE} FROM processed_orders GROUP BY ALL
)
QUALIFY position <= 10
"""


def _quintile_score(worst_first_order: str) -> str:
    zero_based_rank = f"rank() OVER (ORDER BY {worst_first_order}) - 1"
    return f"CAST(1 + 5 * ({zero_based_rank}) // count(*) OVER () AS INTEGER)"


CUSTOMER_RFM = f"""
SELECT *, {_quintile_score("recency_days DESC")} AS recency_score,
       {_quintile_score("total_orders")} AS frequency_score, {_quintile_score("total_revenue")} AS monetary_score
FROM (
    SELECT customer_id, CAST(DATE '2023-01-01' - max(order_date) AS INTEGER) AS recency_days,
           {TOTAL_ORDERS}, {TOTAL_REVENUE}
    FROM {DATED}
    WHERE order_date < DATE '2023-01-01'
    GROUP BY ALL
)
"""

COHORT_RETENTION = f"""
WITH lines AS (
    SELECT *, CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE)
              AS cohort_month
    FROM {DATED}
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention, {TOTAL_REVENUE}
FROM lines JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
"""

CUSTOMER_ORDER_TIMELINE = f"""
SELECT customer_id, order_id, order_date, row_number() OVER history AS order_number,
       CAST(order_date - lag(order_date) OVER history AS INTEGER) AS days_since_previous,
       order_revenue, {money_sum("order_revenue", "OVER history")} AS running_revenue
FROM (
    SELECT customer_id, order_id, min(order_date) AS order_date,
           {money_sum("revenue")} AS order_revenue
    FROM {DATED}
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""

REVENUE_CONCENTRATION = f"""
WITH customers AS (
    SELECT customer_id, {TOTAL_REVENUE}, round(sum({exact("revenue")}), 2) AS own
    FROM processed_orders
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER ranking AS position, sum(own) OVER ranking AS so_far,
           sum(own) OVER () AS grand_total
    FROM customers
    WINDOW ranking AS (ORDER BY own DESC, customer_id)
)
SELECT customer_id, total_revenue, position, so_far / nullif(grand_total, 0) AS cumulative_share,
       CASE WHEN so_far - own < 0.80 * grand_total THEN 'A'
            WHEN so_far - own < 0.95 * grand_total THEN 'B'
            ELSE 'C' END AS tier
FROM ranked
"""
