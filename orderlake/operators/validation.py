"""Validate uploads before they enter the raw zone.

Each check depends on a single upload, so validation is one scan with no shuffle. Malformed files
never fail the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import csv_text, lookup
from orderlake.operators.combine import union_tables
from orderlake.operators.joins import join_lookup
from orderlake.schema import SALES_COLUMNS

ACCEPTED = "accepted"

# Maps each outcome to its HTTP-style status code and description. Codes >= 400 require action.
VALIDATION_OUTCOMES = {
    "bad_event": (500, "The notice names no object"),
    "ignored": (200, "The object is outside the landing folder"),
    "invalid_type": (400, "The file name has the wrong extension"),
    "not_found": (500, "The object does not exist"),
    "empty": (400, "The file has no bytes"),
    "unreadable": (500, "The file is not valid UTF-8"),
    "missing_columns": (400, "The header lacks required columns"),
    ACCEPTED: (200, "The file was admitted to the raw zone"),
}


@dataclass(frozen=True)
class LandingPolicy:
    """Upload requirements and the destination prefix for accepted files."""

    prefix: str = "landing/"
    extension: str = ".csv"
    required_columns: tuple[str, ...] = SALES_COLUMNS
    raw_prefix: str = "raw/"


DEFAULT_POLICY = LandingPolicy()


def check_object_key(
    object_key: Column, policy: LandingPolicy = DEFAULT_POLICY
) -> Column:
    """Return the object key's rejection reason, or null. Only the prefix is case-sensitive."""
    in_landing = object_key.startswith(policy.prefix)
    has_extension = F.lower(object_key).endswith(policy.extension.lower())
    return F.when(~in_landing, "ignored").when(~has_extension, "invalid_type")


def check_file(policy: LandingPolicy = DEFAULT_POLICY) -> Column:
    """Return the rejection reason from the key, size and encoding checks, or null if all pass."""
    content = F.col("content")
    return F.coalesce(
        check_object_key(F.col("object_key"), policy),
        F.when(F.octet_length(content) == 0, "empty"),
        F.when(~F.is_valid_utf8(content.cast("string")), "unreadable"),
    )


def missing_columns(header: Column, policy: LandingPolicy = DEFAULT_POLICY) -> Column:
    """Return required columns not in ``header``, in schema order. Names must match exactly."""
    return F.array_except(F.lit(list(policy.required_columns)), header)


def status_code(reason: Column) -> Column:
    """Return the status code for a validation outcome."""
    return lookup(
        {name: status for name, (status, _) in VALIDATION_OUTCOMES.items()}, reason
    )


def validate(uploads: DataFrame, policy: LandingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Return one result per upload, without its content. The first failed check sets the reason."""
    missing, reason = F.col("absent"), F.col("reason")
    header_outcome = F.when(F.size(missing) > 0, "missing_columns").otherwise(ACCEPTED)
    return (
        uploads.withColumn("absent", missing_columns(_header(), policy))
        .withColumn("reason", F.coalesce(check_file(policy), header_outcome))
        .select(
            "upload_id",
            "bucket",
            "object_key",
            "uploaded_at",
            F.octet_length("content").cast("long").alias("length"),
            status_code(reason).alias("status_code"),
            "reason",
            F.when(reason == "missing_columns", missing).alias("missing_columns"),
            F.when(reason == ACCEPTED, _raw_key(policy)).alias("raw_key"),
        )
    )


def accepted(uploads: DataFrame, policy: LandingPolicy = DEFAULT_POLICY) -> DataFrame:
    """Return the uploads that pass every check, with their content and ``raw_key``."""
    is_valid = check_file(policy).isNull() & (
        F.size(missing_columns(_header(), policy)) == 0
    )
    return uploads.filter(is_valid).withColumn("raw_key", _raw_key(policy))


def admitted(
    uploads: DataFrame,
    validation_results: DataFrame,
    policy: LandingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the same uploads as ``accepted``, using stored results instead of revalidating."""
    rejected_ids = validation_results.filter(F.col("reason") != ACCEPTED).select(
        "upload_id"
    )
    valid_uploads = join_lookup(uploads, rejected_ids, ["upload_id"], "left_anti")
    return valid_uploads.withColumn("raw_key", _raw_key(policy))


def validate_files(
    files: DataFrame, chunks: DataFrame, policy: LandingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Validate each listed file, given the ``chunks`` of the non-empty files with valid keys.

    A file is unreadable if any chunk is missing or invalid. Otherwise all of its chunks have the
    same result.
    """
    skipped_files = files.filter(~needs_content_check(policy)).withColumn(
        "content", F.lit(b"")
    )
    # 0xFF never occurs in valid UTF-8, so missing chunks are reported as unreadable.
    filled_chunks = chunks.withColumn("content", F.coalesce("content", F.lit(b"\xff")))
    chunk_results = validate(union_tables(skipped_files, filled_chunks), policy)
    severity = F.array_position(
        F.lit(["missing_columns", "unreadable"]), F.col("reason")
    )
    most_severe = chunk_results.groupBy("upload_id").agg(
        F.max_by(F.struct("*"), severity).alias("verdict")
    )
    file_results = most_severe.select("verdict.*").drop("length")
    return file_results.join(files.select("upload_id", "length"), "upload_id").select(
        chunk_results.columns
    )


def needs_content_check(policy: LandingPolicy = DEFAULT_POLICY) -> Column:
    """Return whether a listed file must be read: it has a valid key and is not empty."""
    return check_object_key(F.col("object_key"), policy).isNull() & (
        F.col("length") > 0
    )


def alert_message() -> Column:
    """Build the sender's alert message for a failed validation result, or null otherwise."""
    description = lookup(
        {name: text for name, (_, text) in VALIDATION_OUTCOMES.items()}, F.col("reason")
    )
    message = F.concat_ws(
        ": ", "object_key", description, F.array_join("missing_columns", ", ")
    )
    return F.when(F.col("status_code") >= 400, message)


def alerts(validation_results: DataFrame) -> DataFrame:
    """Return one alert record per rejected upload, for delivery to its sender."""
    columns = (
        "upload_id",
        "bucket",
        "object_key",
        "uploaded_at",
        "status_code",
        "reason",
    )
    return validation_results.select(*columns, alert_message().alias("message")).dropna(
        subset="message"
    )


def latest_per_raw_key(uploads: DataFrame) -> DataFrame:
    """Return the latest accepted upload per raw key and the number of uploads it replaces.

    Partial aggregation keeps only the latest upload per key in each task, so even a hot key
    shuffles just one file per task.
    """
    upload = F.struct(*(name for name in uploads.columns if name != "raw_key"))
    return (
        uploads.groupBy("raw_key")
        .agg(
            F.max_by(upload, F.struct("uploaded_at", "upload_id")).alias("latest"),
            (F.count("*") - 1).alias("replaced_uploads"),
        )
        .select("latest.*", "raw_key", "replaced_uploads")
    )


def _header() -> Column:
    return csv_text.cells(csv_text.first_line(F.col("content").cast("string")))


def _raw_key(policy: LandingPolicy) -> Column:
    return F.concat(F.lit(policy.raw_prefix), F.substring_index("object_key", "/", -1))
