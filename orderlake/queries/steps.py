"""Individual cleaning and enrichment steps, for inspection in isolation. Nothing is persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import cleaning
from orderlake.operators.enrichment import (
    FALLBACK_TERMS,
    with_amounts,
    with_date_columns,
)
from orderlake.queries import read_raw_lines
from orderlake.sources.feed import PROCESSED_ORDERS
from orderlake.sources.report_files import to_report_json


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw order lines without validating them."""
    return cleaning.drop_duplicates(read_raw_lines(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw order lines containing a null or NaN, without deduplicating."""
    return cleaning.drop_incomplete(read_raw_lines(spark, data_dir))


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete raw order lines with a valid quantity, revenue, price and rating.

    Duplicates are retained.
    """
    return cleaning.drop_invalid(read_raw_lines(spark, data_dir))


def quality_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the quality report to its published JSON format."""
    report = cleaning.quality_report(read_raw_lines(spark, data_dir))
    return report.select(to_report_json(report.columns).alias("report"))


def order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add invoice amounts, profit margin and delivery category to each processed order line."""
    return with_amounts(PROCESSED_ORDERS.read(spark, data_dir))


def parse_dates_with_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse processed order dates using any supported format and add year and month columns."""
    return with_date_columns(PROCESSED_ORDERS.read(spark, data_dir), FALLBACK_TERMS)
