"""Pipeline runs that clean, enrich and summarize each upload independently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.functions.money import money_sum
from orderlake.operators import cleaning
from orderlake.operators.cleaning import Rule
from orderlake.operators.csv_rows import parse_uploads, parse_with_extra_columns
from orderlake.operators.enrichment import Terms, enrich
from orderlake.operators.validation import ACCEPTED
from orderlake.plans.rebuild import rebuild
from orderlake.sources.lake import Lake

RUN_METRICS = {
    "rows_read": schema.LONG,
    "rows_written": schema.LONG,
    "summary_rows": schema.LONG,
    "total_revenue": schema.DOUBLE,
    "final_sales": schema.DOUBLE,
}


def with_run_metrics(
    validation_results: DataFrame,
    accepted: DataFrame,
    rules: Sequence[Rule],
    terms: Terms,
) -> DataFrame:
    """Add each upload's ``RUN_METRICS`` to its validation result, or nulls if not accepted."""
    validated = cleaning.validate_rows(parse_uploads(accepted, keep_extras=True), rules)
    is_valid = F.isnull("_reason")
    metrics = {
        "rows_read": F.sum("_copies"),
        "rows_written": F.count_if(is_valid),
        "summary_rows": F.count_distinct(
            F.when(is_valid, F.struct(*schema.SUMMARY_KEYS))
        ),
        "total_revenue": money_sum(F.when(is_valid, F.col("revenue"))),
        "final_sales": money_sum(F.when(is_valid, F.col("final_amount"))),
    }
    upload_metrics = (
        enrich(validated, terms)
        .groupBy("upload_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    is_accepted = F.col("reason") == ACCEPTED
    metric_columns = {
        name: F.when(is_accepted, F.coalesce(name, F.lit(0))) for name in metrics
    }
    return validation_results.join(upload_metrics, "upload_id", "left").withColumns(
        metric_columns
    )


def publish_upload(
    lake: Lake, accepted: DataFrame, upload_id: int, rules: Sequence[Rule], terms: Terms
) -> None:
    """Rebuild the report, zones and tables from a single upload, including its extra columns."""
    upload = accepted.filter(F.col("upload_id") == upload_id)
    rebuild(lake, parse_with_extra_columns(upload), rules=rules, terms=terms)
