"""Pipeline stages from raw data to the sales summary. Each stage overwrites its target zone."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderlake.operators import cleaning
from orderlake.operators.cleaning import RULES, Rule
from orderlake.operators.enrichment import (
    DEFAULT_TERMS,
    Terms,
    with_amounts,
    with_date_columns,
)
from orderlake.operators.quarantine import with_removal_reason
from orderlake.operators.summary import summarize
from orderlake.schema import LINEAGE_COLUMNS, require_columns
from orderlake.sources.files import Location, join
from orderlake.sources.lake import CURATED_TABLE, SUMMARY_TABLE, Lake
from orderlake.sources.report_files import read_reports, write_report
from orderlake.sources.workspace import materialize, materialize_scope

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10


def clean(lake: Lake, raw: DataFrame, rules: Sequence[Rule] = RULES) -> dict[str, int]:
    """Overwrite the processed zone, then its quality report, and return the report's counters.

    All files are cleaned in one batch. The counters are observed during the write, so the input
    is scanned once and the report never describes rows that weren't written.
    """
    observation = Observation()
    validated_df = cleaning.validate_rows(_drop_lineage_columns(raw), rules)
    observed_df = validated_df.observe(observation, *cleaning.counter_aggregates(rules))
    rows_written = lake.processed.replace(cleaning.select_valid_rows(observed_df))
    # Spark may optimize the observation away if the plan produces no rows.
    counters = observation.get if rows_written else {}
    if counters.get("rows_written") != rows_written:
        # If the zone shuffles after the observation, retried tasks are double-counted.
        counters = (
            validated_df.agg(*cleaning.counter_aggregates(rules)).first().asDict()
        )
    counter_columns = (F.lit(count).alias(name) for name, count in counters.items())
    write_report(
        lake.spark.range(1, numPartitions=1).select(*counter_columns), lake.report_path
    )
    log.info("Cleaned into %s: %s", lake.processed.path, counters)
    return counters


def clean_with_quarantine(
    lake: Lake, raw: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Split raw rows between the processed zone and ``quarantine``; return the quarantined rows."""
    require_columns(raw)
    with materialize_scope(lake.spark):
        flagged_df = materialize(with_removal_reason(raw, rules))
        lake.processed.replace(
            _drop_lineage_columns(flagged_df.filter(F.isnull("reason")).drop("reason"))
        )
        return lake.store("quarantine", flagged_df.filter(F.isnotnull("reason")))


def report_quality(lake: Lake, raw: DataFrame, rules: Sequence[Rule] = RULES) -> None:
    """Overwrite the quality report without writing any data rows, as a dry run of cleaning."""
    write_report(
        cleaning.quality_report(_drop_lineage_columns(raw), rules=rules),
        lake.report_path,
    )


def read_quality_report(lake: Lake, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Read the published quality report as a single-row DataFrame."""
    return read_reports(lake.spark, lake.report_path, cleaning.counter_names(rules))


def curate(lake: Lake, processed: DataFrame, terms: Terms = DEFAULT_TERMS) -> int:
    """Overwrite the curated zone, log a preview and return the row count.

    All extra columns are passed through, regardless of name.
    """
    require_columns(processed)
    # Add the amount columns after repartitioning by month to reduce the shuffle size by a third.
    partitioned_df = lake.curated.arrange(with_date_columns(processed, terms))
    row_count = lake.curated.replace(with_amounts(partitioned_df, terms), arranged=True)
    record_date_formats(lake, terms)
    if log.isEnabledFor(logging.INFO):
        sample = "\n".join(map(str, preview_curated(lake).collect()))
        log.info(
            "Curated %d rows into %s, such as:\n%s",
            row_count,
            lake.curated.path,
            sample,
        )
    return row_count


def preview_curated(lake: Lake, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to ``rows`` dated and ``rows`` undated curated rows for manual inspection."""
    curated_df = lake.curated.read_as_stored()
    is_undated = F.isnull("year")
    return (
        curated_df.filter(~is_undated)
        .limit(rows)
        .union(curated_df.filter(is_undated).limit(rows))
    )


def record_date_formats(lake: Lake, terms: Terms) -> None:
    """Persist the date formats used to assign curated rows to month partitions."""
    _date_formats_file(lake).write_text("\n".join(terms.date_formats))


def require_date_formats(lake: Lake, terms: Terms, *, or_more: bool = False) -> None:
    """Raise unless ``terms`` has the recorded formats; others would target the wrong partitions."""
    recorded_formats = tuple(_date_formats_file(lake).read_text().splitlines())
    job_formats = terms.date_formats[: len(recorded_formats) if or_more else None]
    if recorded_formats and job_formats != recorded_formats:
        raise ValueError(
            f"The job doesn't account for the lake's date formats, {recorded_formats}"
        )


def register_curated(lake: Lake) -> None:
    """Register the curated zone and all its partitions as the ``curated_orders`` table."""
    lake.register(lake.curated, CURATED_TABLE)


def write_summary(lake: Lake, curated: DataFrame) -> int:
    """Overwrite the aggregated zone with the sorted summary and return the row count."""
    row_count = lake.aggregated.replace(summarize(curated))
    log.info("Summarized into %d rows at %s", row_count, lake.aggregated.path)
    return row_count


def register_summary(lake: Lake) -> None:
    """Register the aggregated zone as the ``sales_summary`` table."""
    lake.register(lake.aggregated, SUMMARY_TABLE)


def register_tables(lake: Lake) -> None:
    """Refresh the tables' partition and file metadata for the zones that exist."""
    if lake.curated.completed_at():
        register_curated(lake)
    if lake.aggregated.completed_at():
        register_summary(lake)


def _drop_lineage_columns(rows: DataFrame) -> DataFrame:
    require_columns(rows)
    return rows.drop(*LINEAGE_COLUMNS)


def _date_formats_file(lake: Lake) -> Location:
    return Location(lake.spark, join(lake.curated.path, "_DATE_FORMATS"))
