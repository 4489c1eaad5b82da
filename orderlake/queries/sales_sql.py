"""DuckDB reference SQL for the sales reports."""

from orderlake.queries.shared_sql import (
    CURATED,
    DATED,
    KPI_MEASURES,
    INVOICE_MEASURES,
    MEAN_DAYS,
    MEAN_RATING,
    TOTAL_ORDERS,
    TOTAL_QUANTITY,
    TOTAL_REVENUE,
    delivery_category,
    exact,
    money_sum,
)

REVENUE_BY_REGION = f"""
SELECT region, {TOTAL_ORDERS}, {TOTAL_REVENUE} FROM processed_orders GROUP BY ALL
"""

REVENUE_BY_CATEGORY = f"""
SELECT product_category, {TOTAL_ORDERS}, {TOTAL_QUANTITY}, {TOTAL_REVENUE}
FROM processed_orders
GROUP BY ALL
"""

MONTHLY_REVENUE = (
    f"SELECT year, month, {TOTAL_ORDERS}, {TOTAL_REVENUE} FROM {CURATED} GROUP BY ALL"
)

OVERALL_TOTALS = f"SELECT {KPI_MEASURES} FROM processed_orders"

SALES_SUBTOTALS = f"""
SELECT grouping(region) = 0 AS by_region, grouping(product_category) = 0 AS by_category,
       grouping(year) = 0 AS by_month, region, product_category, year, month, {KPI_MEASURES}
FROM {CURATED}
GROUP BY CUBE (region, product_category, (year, month))
"""

CATEGORY_SHARE_BY_REGION = f"""
SELECT *, total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY region), 0) AS revenue_share,
       CAST(rank() OVER (PARTITION BY region ORDER BY total_revenue DESC) AS INTEGER)
           AS revenue_rank
FROM (SELECT region, product_category, {TOTAL_REVENUE} FROM processed_orders GROUP BY ALL)
"""

DAILY_REVENUE_TREND = f"""
SELECT DISTINCT region, order_date,
       {money_sum("revenue", "OVER (PARTITION BY region, order_date)")} AS total_revenue,
       {money_sum("revenue", "OVER (days RANGE INTERVAL 6 DAYS PRECEDING)")} AS revenue_7d,
       {money_sum("revenue", "OVER (days RANGE INTERVAL 27 DAYS PRECEDING)")} AS revenue_28d,
       {money_sum("revenue", "OVER (PARTITION BY region, year ORDER BY order_date)")} AS revenue_ytd
FROM {DATED}
WINDOW days AS (PARTITION BY region ORDER BY order_date)
"""

PAYMENT_METHOD_MIX = f"""
WITH methods AS (
    SELECT year, month, payment_method, {TOTAL_ORDERS}, {TOTAL_REVENUE} FROM {CURATED} GROUP BY ALL
), months AS (
    SELECT year, month, {TOTAL_ORDERS} FROM {CURATED} GROUP BY ALL
)
SELECT p.*, p.total_revenue / p.total_orders AS average_order_value,
       p.total_orders / m.total_orders AS order_share
FROM methods p
JOIN months m ON p.year IS NOT DISTINCT FROM m.year AND p.month IS NOT DISTINCT FROM m.month
"""

ORDER_TOTALS = f"""
SELECT order_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       list_sort(list(DISTINCT product_category)) AS categories, {INVOICE_MEASURES},
       max(delivery_days) AS delivery_days,
       {delivery_category("max(delivery_days)")} AS delivery_category
FROM {CURATED}
GROUP BY order_id
"""

GST_BY_QUARTER = f"""
SELECT year, CAST(quarter(order_date) AS INTEGER) AS quarter, region,
       {money_sum("net_amount")} AS net_sales, {money_sum("gst")} AS total_gst,
       {money_sum("final_amount")} AS final_sales,
       CAST(round(sum(net) * 0.18, 2) AS DOUBLE) AS gst_on_total,
       CAST(round(sum({exact("gst")}), 2) - round(sum(net) * 0.18, 2) AS DOUBLE)
           AS rounding_difference
FROM (SELECT *, round({exact("net_amount")}, 2) AS net FROM {CURATED})
GROUP BY ALL
"""

DISCOUNT_BANDS = f"""
SELECT *, total_discount / nullif(gross_sales, 0) AS effective_discount
FROM (
    SELECT product_category,
           CASE WHEN discount < 0 OR discount > 1 THEN 'invalid'
                WHEN discount = 0 THEN 'none'
                WHEN discount <= 0.1::DOUBLE THEN 'low'
                WHEN discount <= 0.25::DOUBLE THEN 'medium'
                ELSE 'high' END AS band,
           count(*) AS row_count, avg(quantity) AS average_quantity,
           {money_sum("gross_amount")} AS gross_sales,
           {money_sum("discount_amount")} AS total_discount,
           {money_sum("net_amount")} AS net_sales
    FROM {CURATED}
    GROUP BY ALL
)
"""

DELIVERY_PERFORMANCE = f"""
SELECT delivery_category, count(*) AS row_count, {TOTAL_ORDERS}, {MEAN_DAYS}, {MEAN_RATING}
FROM {CURATED}
GROUP BY ALL
"""

DELIVERY_PERCENTILES = f"""
SELECT region, year, month, len(days) AS row_count,
       days[(50 * len(days) + 99) // 100] AS p50_days,
       days[(90 * len(days) + 99) // 100] AS p90_days,
       days[(99 * len(days) + 99) // 100] AS p99_days,
       days[-1] AS max_days, slow_rows / len(days) AS slow_share
FROM (
    SELECT region, year, month, list_sort(list(delivery_days)) AS days,
           count(*) FILTER (delivery_days > 5) AS slow_rows
    FROM {CURATED}
    GROUP BY ALL
)
"""

RATING_BY_DELIVERY_FIT = """
WITH fits AS (
    SELECT product_category, count(*) AS row_count, count(DISTINCT delivery_days) > 1 AS days_vary,
           regr_slope(customer_rating, delivery_days) AS slope,
           regr_intercept(customer_rating, delivery_days) AS intercept,
           if(count(DISTINCT customer_rating) > 1, corr(customer_rating, delivery_days), NULL)
               AS correlation
    FROM processed_orders
    WHERE delivery_days >= 0
    GROUP BY ALL
)
SELECT product_category, row_count,
       if(days_vary, if(abs(slope) <= 1e-9, 0, slope), NULL) AS slope,
       if(days_vary, if(abs(intercept) <= 1e-9, 0, intercept), NULL) AS intercept,
       if(days_vary, if(abs(correlation) <= 1e-9, 0, correlation), NULL) AS correlation
FROM fits
"""

FREQUENT_CATEGORY_SETS = """
WITH RECURSIVE baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_category) / all_orders AS alone
    FROM (
        SELECT DISTINCT order_id, product_category, count(DISTINCT order_id) OVER () AS all_orders
        FROM processed_orders
    )
), occurrences(order_id, categories, all_orders, by_chance) AS (
    SELECT order_id, [product_category], all_orders, alone FROM baskets
    UNION ALL
    SELECT order_id, list_append(categories, product_category), b.all_orders, by_chance * alone
    FROM occurrences JOIN baskets b USING (order_id)
    WHERE product_category > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, product_category)
            >= greatest(5, (b.all_orders + 999) // 1000)
)
SELECT categories, count(*) AS total_orders, count(*) / all_orders AS support,
       count(*) / all_orders / by_chance AS lift
FROM occurrences
WHERE len(categories) > 1
GROUP BY categories, all_orders, by_chance
"""
