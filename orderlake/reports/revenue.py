"""Revenue reports by region, category, time period and payment method."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import Total
from orderlake.operators.summary import KPI_MEASURES, build_measures, summarize
from orderlake.schema import MONTH_COLUMNS


def by_region(curated: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by region. An order spanning two regions counts in both."""
    return summarize(curated, ["region"], ["total_revenue"])


def by_category(curated: DataFrame) -> DataFrame:
    """Aggregate orders, units sold and revenue by product category."""
    return summarize(
        curated, ["product_category"], ["total_quantity_sold", "total_revenue"]
    )


def by_month(curated: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by calendar month."""
    return summarize(curated, MONTH_COLUMNS, ["total_revenue"])


def overall_totals(curated: DataFrame) -> DataFrame:
    """Return a single row of KPIs. For empty input, totals are 0 and averages are null."""
    return summarize(curated, [], KPI_MEASURES)


def category_shares(curated: DataFrame) -> DataFrame:
    """Compute each category's revenue, share and rank within each region. Ties share a rank."""
    rank_window = Window.partitionBy("region").orderBy(F.desc("total_revenue"))
    region_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.try_divide("total_revenue", F.sum("total_revenue").over(region_window))
    return (
        curated.groupBy("region", "product_category")
        .agg(*build_measures("total_revenue"))
        .withColumns(
            {"revenue_share": share, "revenue_rank": F.rank().over(rank_window)}
        )
    )


def daily_trend(curated: DataFrame) -> DataFrame:
    """Compute daily, rolling 7- and 28-calendar-day, and year-to-date revenue per region.

    Undated rows are excluded. The windows run over pre-aggregated, unrounded daily totals.
    """
    epoch_day = F.unix_date("order_date")
    region_window = Window.partitionBy("region").orderBy(epoch_day)
    windows = {
        "total_revenue": region_window.rangeBetween(0, 0),
        "revenue_7d": region_window.rangeBetween(-6, 0),
        "revenue_28d": region_window.rangeBetween(-27, 0),
        "revenue_ytd": Window.partitionBy("region", F.year("order_date")).orderBy(
            epoch_day
        ),
    }
    totals = (
        Total.merge("revenue", spec).rounded().alias(name)
        for name, spec in windows.items()
    )
    return (
        curated.dropna(subset="order_date")
        .groupBy("region", "order_date")
        .agg(Total.of("revenue").pack().alias("revenue"))
        .select("region", "order_date", *totals)
    )


def payment_mix(curated: DataFrame) -> DataFrame:
    """Compute monthly orders, revenue, average order value and order share per payment method.

    An order with two payment methods counts under both but only once in the monthly total, so
    shares may sum to more than 1.
    """
    method_keys = [*MONTH_COLUMNS, "payment_method"]
    is_month_total = F.col("whole_month") == 1
    month_orders = F.max(F.when(is_month_total, F.col("total_orders"))).over(
        Window.partitionBy(*MONTH_COLUMNS)
    )
    return (
        curated.groupingSets([method_keys, list(MONTH_COLUMNS)], *method_keys)
        .agg(
            F.grouping("payment_method").alias("whole_month"),
            *build_measures("total_orders", "total_revenue"),
        )
        .withColumn(
            "average_order_value", F.col("total_revenue") / F.col("total_orders")
        )
        .withColumn("order_share", F.col("total_orders") / month_orders)
        .filter(~is_month_total)
        .drop("whole_month")
    )
