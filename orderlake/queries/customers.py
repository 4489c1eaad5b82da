"""Customer reports built from the processed orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.queries import build_curated_orders
from orderlake.reports import customers


def top_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue in each region."""
    return customers.top_by_region(build_curated_orders(spark, data_dir))


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = date(2023, 1, 1)
) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) scores."""
    return customers.rfm_scores(build_curated_orders(spark, data_dir), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for customer cohorts, grouped by first order month."""
    return customers.cohort_retention(build_curated_orders(spark, data_dir))


def customer_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's numbered orders, with days between orders and cumulative revenue."""
    return customers.order_timeline(build_curated_orders(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue and assign ABC tiers by cumulative revenue share."""
    return customers.revenue_concentration(build_curated_orders(spark, data_dir))
