"""Streaming jobs, each run until all available data in its source table is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.feed import LANDING_FILES, RAW_ORDERS, UPLOAD_EVENTS
from orderlake.sources.lake import Lake
from orderlake.streaming import orders
from orderlake.streaming.ingest import ingest_uploads
from orderlake.streaming.notices import upload_notices


def ingest_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on each upload independently as it arrives and return the run log."""
    lake = Lake.scratch(spark, "ingest")
    return ingest_uploads(lake, LANDING_FILES.stream(spark, data_dir)).catch_up()


def stream_upload_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload notification's validation result, or the reason no object matched."""
    lake = Lake.scratch(spark, "notices")
    events = UPLOAD_EVENTS.stream(spark, data_dir)
    uploads = LANDING_FILES.stream(spark, data_dir)
    outcomes = upload_notices(lake, events, uploads).catch_up()
    return outcomes.select(
        "event_id", "received_at", "upload_id", "status_code", "reason"
    )


def stream_curated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich the raw order stream and return the curated zone."""
    lake = Lake.scratch(spark, "stream-curated")
    return orders.curated_orders(lake, RAW_ORDERS.stream(spark, data_dir)).catch_up()


def stream_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order stream into sales KPIs by region, category and month."""
    lake = Lake.scratch(spark, "stream-summary")
    return orders.sales_summary(lake, RAW_ORDERS.stream(spark, data_dir)).catch_up()


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order stream into one quality report per UTC load date."""
    lake = Lake.scratch(spark, "stream-quality")
    return orders.daily_quality(lake, RAW_ORDERS.stream(spark, data_dir)).catch_up()


def stream_trailing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row count and revenue per region over 7-day load-time windows that slide daily."""
    lake = Lake.scratch(spark, "stream-trailing")
    return orders.trailing_revenue(lake, RAW_ORDERS.stream(spark, data_dir)).catch_up()


def stream_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order, even when corrections arrive out of order."""
    lake = Lake.scratch(spark, "stream-latest")
    return orders.latest_orders(lake, RAW_ORDERS.stream(spark, data_dir)).catch_up()
