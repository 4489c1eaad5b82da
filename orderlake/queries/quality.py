"""Raw zone cleaning queries and data quality audits of rejected and retained rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.audits import processed_rows, raw_files, raw_rows
from orderlake.plans import stages
from orderlake.queries import read_raw_lines
from orderlake.sources.feed import PROCESSED_ORDERS, RAW_ORDERS
from orderlake.sources.lake import Lake


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed zone, dropping duplicate, incomplete and invalid rows across files."""
    lake = Lake.scratch(spark, "clean")
    stages.clean(lake, RAW_ORDERS.read(spark, data_dir))
    return lake.processed.read()


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the counts of rows read, removed by each rule, and written."""
    lake = Lake.scratch(spark, "quality")
    stages.report_quality(lake, RAW_ORDERS.read(spark, data_dir))
    return stages.read_quality_report(lake)


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected rows with their source and rejection reason so they can be repaired."""
    lake = Lake.scratch(spark, "quarantine")
    return stages.clean_with_quarantine(lake, RAW_ORDERS.read(spark, data_dir))


def quality_report_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quality report for each loaded file to identify sources of bad data."""
    return raw_rows.quality_per_load(RAW_ORDERS.read(spark, data_dir))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each combination of failed cleaning rules.

    This complements the quality report, which counts only each row's first failure.
    """
    return raw_rows.rule_overlap(RAW_ORDERS.read(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw sales column: missing count, distinct count and range."""
    return raw_rows.profile_columns(read_raw_lines(spark, data_dir))


def conflicting_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs that appear to be reused across orders, which distorts order counts."""
    return raw_rows.conflicting_order_ids(RAW_ORDERS.read(spark, data_dir))


def recover_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct raw date string using the expected format or a fallback format."""
    return raw_rows.profile_date_formats(RAW_ORDERS.read(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map label variants that split summary groups to their canonical spelling."""
    return raw_rows.find_label_variants(RAW_ORDERS.read(spark, data_dir))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw zone ingestion lag and the number of distinct order months per load month."""
    return raw_rows.arrival_lag(RAW_ORDERS.read(spark, data_dir))


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of raw files that share duplicate rows."""
    return raw_files.find_overlapping_files(RAW_ORDERS.read(spark, data_dir))


def linked_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw files that are connected by shared orders and must be reprocessed together."""
    return raw_files.linked_file_groups(RAW_ORDERS.read(spark, data_dir))


def revenue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find processed lines whose revenue differs from the computed net amount by over a cent."""
    return processed_rows.revenue_mismatches(PROCESSED_ORDERS.read(spark, data_dir))


def unchecked_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize processed rows with an invalid date, discount, delivery time or price."""
    return processed_rows.summarize_suspect_values(
        PROCESSED_ORDERS.read(spark, data_dir)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find processed lines priced above 20 times or below 1/20 of their category's median."""
    return processed_rows.price_outliers(PROCESSED_ORDERS.read(spark, data_dir))


def date_parse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent order dates that enrichment parses and the ten it cannot."""
    return processed_rows.date_parse_examples(PROCESSED_ORDERS.read(spark, data_dir))
