"""Queries that validate, convert and audit uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.audits import uploads as audits
from orderlake.functions.dates import utc_date
from orderlake.operators import validation
from orderlake.plans import intake
from orderlake.schema import SALES_COLUMNS
from orderlake.sources.feed import LANDING_FILES, UPLOAD_EVENTS
from orderlake.sources.lake import Lake


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid uploads, raise alerts for rejected ones and return all validation results."""
    lake = Lake.scratch(spark, "validate")
    validation_results = intake.ingest_uploads(
        lake, LANDING_FILES.read(spark, data_dir)
    )
    return validation_results.drop("bucket", "uploaded_at")


def upload_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an alert message for the sender of each rejected upload."""
    return validation.alerts(validation.validate(LANDING_FILES.read(spark, data_dir)))


def rejection_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose the likely root cause for each upload rejected for its encoding or header."""
    return audits.diagnose_rejections(LANDING_FILES.read(spark, data_dir))


def promote_to_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the latest upload for each file name to the raw zone and list the stored files."""
    lake = Lake.scratch(spark, "promote")
    raw_files = intake.promote_latest(lake, LANDING_FILES.read(spark, data_dir))
    return raw_files.select(
        "raw_key", "upload_id", "object_key", "data_rows", "replaced_uploads"
    )


def accumulate_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw zone incrementally by month and return a snapshot for each run.

    Each snapshot lists every file as added, replaced or kept.
    """
    lake = Lake.scratch(spark, "accumulate")
    uploads = LANDING_FILES.read(spark, data_dir)
    months = uploads.select(F.trunc(utc_date("uploaded_at"), "month")).distinct()
    for (month_start,) in sorted(months.collect()):
        intake.promote_month(lake, uploads, month_start)
    return intake.raw_history(lake).read()


def read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all data rows from accepted uploads into a single typed Parquet table."""
    return intake.convert_uploads(
        Lake.scratch(spark, "convert"), _read_accepted_uploads(spark, data_dir)
    )


def clean_each_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each accepted upload independently into the processed zone, keeping extra columns."""
    processed = intake.clean_uploads(
        Lake.scratch(spark, "clean-uploads"), _read_accepted_uploads(spark, data_dir)
    )
    return processed.select("upload_id", *SALES_COLUMNS, "extras")


def infer_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each accepted upload from its values."""
    return audits.infer_schemas(_read_accepted_uploads(spark, data_dir))


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines in accepted uploads with the wrong field count or an unparseable number."""
    return audits.find_malformed_lines(_read_accepted_uploads(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize upload header layouts and how each differs from the required columns."""
    return audits.summarize_header_layouts(LANDING_FILES.read(spark, data_dir))


def resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicates of earlier uploads, which would trigger redundant runs."""
    return audits.resent_uploads(LANDING_FILES.read(spark, data_dir))


def unhandled_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that never reached validation and need replaying, with the cause for each."""
    events = UPLOAD_EVENTS.read(spark, data_dir)
    return audits.unhandled_uploads(LANDING_FILES.read(spark, data_dir), events)


def _read_accepted_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.accepted(LANDING_FILES.read(spark, data_dir))
