"""Revenue, tax, discount and delivery reports built from processed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.queries import build_curated_orders
from orderlake.reports import baskets, delivery, invoicing, revenue, subtotals


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by region."""
    return revenue.by_region(build_curated_orders(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue by product category."""
    return revenue.by_category(build_curated_orders(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by calendar month, with a separate row for null dates."""
    return revenue.by_month(build_curated_orders(spark, data_dir))


def overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall KPIs: orders, units, revenue, mean rating and mean delivery days."""
    return revenue.overall_totals(build_curated_orders(spark, data_dir))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of sales KPIs over region, category and month."""
    return subtotals.sales_subtotals(build_curated_orders(spark, data_dir))


def category_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by revenue within each region and compute their revenue shares."""
    return revenue.category_shares(build_curated_orders(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, trailing 7-day, trailing 28-day and year-to-date revenue per region."""
    return revenue.daily_trend(build_curated_orders(spark, data_dir))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly order share and average order value per payment method."""
    return revenue.payment_mix(build_curated_orders(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines into one invoice per order."""
    return invoicing.order_totals(build_curated_orders(spark, data_dir))


def gst_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report GST by quarter and region, including the difference from line-level rounding."""
    return invoicing.tax_statement(build_curated_orders(spark, data_dir))


def discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and discount amounts by category and discount band."""
    return invoicing.discount_bands(build_curated_orders(spark, data_dir))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order count, mean days and mean rating for fast, medium and slow deliveries."""
    return delivery.performance(build_curated_orders(spark, data_dir))


def delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 delivery times per region and month."""
    return delivery.percentiles(build_curated_orders(spark, data_dir))


def rating_by_delivery_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of customer rating on delivery days for each category."""
    return delivery.fit_rating_regression(build_curated_orders(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of categories ordered together and compute their lift."""
    return baskets.frequent_category_sets(build_curated_orders(spark, data_dir))
