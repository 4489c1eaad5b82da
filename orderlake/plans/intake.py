"""Jobs that ingest uploaded files into the lake without modifying the landing data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.csv_text import count_data_lines
from orderlake.functions.dates import in_utc_month
from orderlake.operators import cleaning, validation
from orderlake.operators.cleaning import RULES, Rule
from orderlake.operators.csv_rows import parse_uploads
from orderlake.operators.joins import join_lookup
from orderlake.operators.validation import DEFAULT_POLICY, LandingPolicy
from orderlake.schema import DATE, LONG, STRING, UPLOADS, struct
from orderlake.sources.keyed_zone import KeyedZone
from orderlake.sources.lake import Lake
from orderlake.sources.landing_folder import LandingFolder
from orderlake.sources.report_files import read_reports, write_reports
from orderlake.sources.workspace import materialize, materialize_scope

_UPLOAD_REPORTS = ("reports", "quality_per_upload")

_RAW_HISTORY = struct(
    run_month=DATE, raw_key=STRING, upload_id=LONG, data_rows=LONG, action=STRING
)


def ingest_uploads(
    lake: Lake,
    uploads: DataFrame | LandingFolder,
    policy: LandingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite the raw zone with all accepted uploads and return the stored validation results.

    Each rejection is also written to ``alerts``, so a downstream process can notify the sender.
    """
    with materialize_scope(lake.spark):
        if isinstance(uploads, LandingFolder):
            results, accepted = check_files(
                uploads, materialize(uploads.listing()), policy
            )
        else:
            # Validating twice avoids materializing the file contents or joining them to the results.
            results = validation.validate(uploads, policy)
            accepted = validation.accepted(uploads, policy)
        lake.raw.replace(accepted)
        results = lake.store("verdicts", results)
    lake.store("alerts", validation.alerts(results))
    return results


def check_files(
    folder: LandingFolder, files: DataFrame, policy: LandingPolicy = DEFAULT_POLICY
) -> tuple[DataFrame, DataFrame]:
    """Validate the listed ``files``; return the results and the accepted files as raw zone rows.

    Each file is read at most once, and not at all if its key or size determines the result. Large
    files are split into several rows, each with the header and a chunk of consecutive lines.
    """
    chunks = materialize(
        folder.pieces(files.filter(validation.needs_content_check(policy)))
    )
    results = materialize(validation.validate_files(files, chunks, policy))
    return results, validation.admitted(
        chunks.select(*UPLOADS.names, "piece"), results, policy
    )


def promote_latest(
    lake: Lake, uploads: DataFrame, policy: LandingPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Upsert the latest accepted upload per file name into the raw zone and return its contents.

    An upload replaces the stored file of the same name only if it is newer. Other files are kept.

    The zone is a table of names and bytes rather than a file per upload: millions of small files
    are slow to list, and Spark would hide those whose names start with ``_`` or ``.``.
    """
    zone = replace(
        lake.raw, schema=struct(lake.raw.schema, replaced_uploads=LONG, data_rows=LONG)
    )
    version = F.struct("uploaded_at", "upload_id")
    zone.create()
    zone.recover()
    with materialize_scope(lake.spark):
        latest = validation.latest_per_raw_key(validation.accepted(uploads, policy))
        latest = latest.withColumn(
            "data_rows", count_data_lines(F.col("content").cast("string"))
        )
        stored_versions = (
            zone.read().groupBy("raw_key").agg(F.max(version).alias("stored"))
        )
        is_newer = F.isnull("stored") | (version > F.col("stored"))
        joined = join_lookup(latest, stored_versions, ["raw_key"], "left")
        zone.upsert(joined.filter(is_newer).drop("stored"))
    return zone.read_as_stored()


def promote_month(
    lake: Lake,
    uploads: DataFrame,
    run_month: date,
    policy: LandingPolicy = DEFAULT_POLICY,
) -> None:
    """Promote one UTC month's uploads and snapshot the raw zone's file list in ``raw_history``.

    Each file's ``action`` is relative to the previous run's snapshot, so repeating the latest run
    is idempotent for both the zone and the history.
    """
    history = raw_history(lake)
    history.recover()
    earlier = history.read().filter(F.col("run_month") < run_month)
    previous = earlier.filter(
        F.col("run_month") == earlier.agg(F.max("run_month")).first()[0]
    )
    action = (
        F.when(F.isnull("was"), "added")
        .when(F.col("was") == F.col("upload_id"), "kept")
        .otherwise("replaced")
    )
    snapshot = (
        promote_latest(
            lake, uploads.filter(in_utc_month("uploaded_at", run_month)), policy
        )
        .join(
            previous.select("raw_key", F.col("upload_id").alias("was")),
            "raw_key",
            "left",
        )
        .withColumns({"run_month": F.lit(run_month), "action": action})
    )
    history.upsert(snapshot.select(*_RAW_HISTORY.names))


def raw_history(lake: Lake) -> KeyedZone:
    """Return the history of the raw zone's files after each monthly run, creating it if needed."""
    history = lake.keyed_zone("raw_history", _RAW_HISTORY, ["run_month"])
    history.create()
    return history


def convert_uploads(lake: Lake, accepted: DataFrame) -> DataFrame:
    """Parse accepted uploads into one typed table, store it without cleaning, and return it."""
    return lake.store("raw_rows", parse_uploads(accepted))


def clean_uploads(
    lake: Lake, accepted: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Clean each accepted upload independently and return the resulting processed zone.

    Extra columns are preserved and treated like any other column. Every upload gets its own
    quality report, even if it has no data lines.
    """
    with materialize_scope(lake.spark):
        validated = materialize(
            cleaning.validate_rows(parse_uploads(accepted, keep_extras=True), rules)
        )
        lake.processed.replace(cleaning.select_valid_rows(validated))
        counters = validated.groupBy("upload_id").agg(
            *cleaning.counter_aggregates(rules)
        )
        reports = (
            accepted.select("upload_id").join(counters, "upload_id", "left").fillna(0)
        )
        write_reports(reports, lake.path(*_UPLOAD_REPORTS))
    return lake.processed.read_as_stored()


def read_upload_reports(lake: Lake, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Read the quality reports written by ``clean_uploads``."""
    columns = ["upload_id", *cleaning.counter_names(rules)]
    return read_reports(lake.spark, lake.path(*_UPLOAD_REPORTS), columns)
