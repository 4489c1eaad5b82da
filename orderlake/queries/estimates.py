"""Approximate aggregations and ML models. Results have error bounds rather than exact values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.models import anomalies, forecast, line_models, recommendations, segments
from orderlake.queries import build_curated_orders
from orderlake.reports import estimates
from orderlake.schema import LABEL_COLUMNS
from orderlake.sources.feed import PROCESSED_ORDERS, RAW_ORDERS
from orderlake.sources.lake import Lake

TRAINING_CUTOFF = date(2022, 7, 1)
FORECAST_START = date(2022, 10, 1)


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers from stored sketches.

    Counts are rolled up by region, category and month, with a grand total.
    """
    sketches = estimates.distinct_sketches(build_curated_orders(spark, data_dir))
    return estimates.distinct_rollup(
        Lake.scratch(spark, "sketches").store("sketches", sketches)
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order line revenue per category."""
    return estimates.revenue_quantiles(PROCESSED_ORDERS.read(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers, dates and labels each occur in more than 0.1% of raw rows."""
    columns = ["customer_id", "order_date", *LABEL_COLUMNS]
    return estimates.frequent_values(RAW_ORDERS.read(spark, data_dir), columns)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments, ordered from lowest to highest spend."""
    return segments.segment_customers(PROCESSED_ORDERS.read(spark, data_dir))


def predict_customer_rating(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict ratings for order lines on or after ``cutoff``, training on earlier lines."""
    return line_models.predict_ratings(PROCESSED_ORDERS.read(spark, data_dir), cutoff)


def predict_slow_delivery(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """The risk of slow delivery for each line from ``cutoff`` on, learned from earlier lines."""
    return line_models.predict_slow_deliveries(
        PROCESSED_ORDERS.read(spark, data_dir), cutoff
    )


def forecast_monthly_revenue(
    spark: SparkSession, data_dir: str, first_month: date = FORECAST_START
) -> DataFrame:
    """Return a three-month revenue forecast per region, alongside actual revenue."""
    return forecast.forecast_revenue(build_curated_orders(spark, data_dir), first_month)


def recommend_categories(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend three categories per customer, excluding those purchased before ``cutoff``."""
    return recommendations.recommend_categories(
        build_curated_orders(spark, data_dir), cutoff
    )


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each processed order line with its anomaly score and top contributing feature."""
    return anomalies.add_anomaly_scores(PROCESSED_ORDERS.read(spark, data_dir))
