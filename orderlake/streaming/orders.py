"""Streaming jobs that incrementally maintain tables from raw order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import fingerprint
from orderlake.functions.dates import month_number, utc_date
from orderlake.operators import cleaning
from orderlake.operators.cleaning import RULES, Rule
from orderlake.operators.combine import union_tables
from orderlake.operators.copies import drop_duplicates
from orderlake.operators.enrichment import (
    DEFAULT_TERMS,
    Terms,
    with_amounts,
    with_date_columns,
)
from orderlake.operators.summary import KPI_MEASURES, build_measures
from orderlake.plans.incremental import in_months
from orderlake.schema import LOAD_COLUMNS, SALES, SALES_COLUMNS, SUMMARY_KEYS
from orderlake.session import shuffle_partitions
from orderlake.sources.files import Location
from orderlake.sources.keyed_zone import DEFAULT_BUCKETS, Buckets
from orderlake.sources.lake import Lake
from orderlake.sources.workspace import materialize
from orderlake.streaming.job import StreamJob, deduplicate_stream, for_each_batch


def curated_orders(
    lake: Lake,
    raw: DataFrame,
    rules: Sequence[Rule] = RULES,
    terms: Terms = DEFAULT_TERMS,
    files_per_month: int = 32,
) -> StreamJob:
    """Append each distinct valid row to the curated zone exactly once.

    A batch writes at most ``files_per_month`` files per month partition, and its largest month is
    split across that many tasks. Rows are tagged with their ``batch_id`` so a replayed batch can
    replace its earlier output. The zone can be compacted while the stream is stopped.
    """
    zone = lake.curated
    zone.create()
    marker = Location(
        lake.spark, lake.path("checkpoints", "curated_orders", "last_batch_begun")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        zone.recover()
        if shuffle_partitions(lake.spark) > files_per_month:
            salt = F.pmod(F.xxhash64(*batch_df.columns), F.lit(files_per_month))
            batch_df = batch_df.repartition(*zone.partition_by, salt)
        new_df = with_amounts(batch_df, terms).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        if marker.read_text() != str(batch_id):
            marker.write_text(str(batch_id))
            zone.append(new_df, arranged=True)
            return
        new_df = materialize(new_df)
        months = [
            month for (month,) in new_df.select(month_number()).distinct().collect()
        ]
        existing_df = union_tables(zone.read_as_stored(), new_df.limit(0)).filter(
            in_months(months)
        )
        other_batches_df = existing_df.filter(~F.col("batch_id").eqNullSafe(batch_id))
        zone.replace_partitions(union_tables(other_batches_df, new_df))

    enriched_df = with_date_columns(
        deduplicate_stream(_filter_valid_rows(raw, rules)), terms
    )
    return StreamJob(
        lake, "curated_orders", for_each_batch(enriched_df, write_batch), zone.read
    )


def sales_summary(
    lake: Lake,
    raw: DataFrame,
    rules: Sequence[Rule] = RULES,
    terms: Terms = DEFAULT_TERMS,
) -> StreamJob:
    """Maintain KPIs by region, category and month in ``live_summary``.

    Streaming doesn't support distinct counts, so orders are deduplicated per group, then counted.
    """
    valid_df = _filter_valid_rows(raw, rules)
    lines = with_date_columns(deduplicate_stream(valid_df), terms).drop("order_id")
    orders = deduplicate_stream(
        with_date_columns(valid_df, terms).select(*SUMMARY_KEYS, "order_id")
    )
    summary = (
        union_tables(lines, orders)
        .groupBy(*SUMMARY_KEYS)
        .agg(F.count("order_id").alias("total_orders"), *build_measures(*KPI_MEASURES))
    )
    return _build_upsert_job(lake, "live_summary", summary, SUMMARY_KEYS)


def daily_quality(
    lake: Lake, raw: DataFrame, rules: Sequence[Rule] = RULES
) -> StreamJob:
    """Maintain a data quality report per UTC load date in ``daily_quality``.

    Each date is evaluated independently. Its duplicate count is rows read minus distinct rows.
    """
    df = raw.select(*SALES_COLUMNS, utc_date("loaded_at").alias("load_date"))
    all_rows_df = df.select("load_date", F.lit(False).alias("is_distinct"))
    distinct_df = deduplicate_stream(df).select(
        "load_date",
        F.lit(True).alias("is_distinct"),
        cleaning.first_failure_reason(SALES, rules).alias("reason"),
    )
    is_distinct = F.col("is_distinct")
    reports = (
        union_tables(all_rows_df, distinct_df)
        .groupBy("load_date")
        .agg(
            F.count_if(~is_distinct).alias("rows_read"),
            (F.count_if(~is_distinct) - F.count_if(is_distinct)).alias(
                "duplicate_rows_removed"
            ),
            *(
                F.count_if(is_distinct & F.col("reason").eqNullSafe(reason)).alias(name)
                for name, reason in cleaning.counter_reasons(rules).items()
            ),
        )
    )
    return _build_upsert_job(lake, "daily_quality", reports, ["load_date"])


def trailing_revenue(
    lake: Lake, raw: DataFrame, days: int = 7, rules: Sequence[Rule] = RULES
) -> StreamJob:
    """Maintain row counts and revenue by region over sliding windows starting at each UTC midnight.

    This measures ingestion volume, so a row reloaded with a different timestamp is counted again.
    """
    totals = (
        deduplicate_stream(_filter_valid_rows(raw, rules, "loaded_at"))
        .groupBy(F.window("loaded_at", f"{days} days", "1 day"), "region")
        .agg(F.count("*").alias("row_count"), *build_measures("total_revenue"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "region",
            "row_count",
            "total_revenue",
        )
    )
    return _build_upsert_job(
        lake, "trailing_revenue", totals, ["window_start", "region"]
    )


def latest_orders(
    lake: Lake,
    raw: DataFrame,
    rules: Sequence[Rule] = RULES,
    buckets: Buckets = DEFAULT_BUCKETS,
) -> StreamJob:
    """Maintain the most recently loaded version of each order in ``latest_orders``.

    Each batch appends its lines' fingerprints and revenue to ``order_history``. Affected orders are
    then recomputed from the deduplicated history, so results don't depend on arrival order or
    duplicate deliveries, and the stream itself is stateless.
    """
    line_hash = fingerprint(raw.select(*SALES_COLUMNS).schema).alias("line")
    lines = _filter_valid_rows(raw, rules, *LOAD_COLUMNS).select(
        "order_id", *LOAD_COLUMNS, line_hash, "revenue"
    )
    history = lake.keyed_zone("order_history", lines.schema, ["order_id"], buckets)
    history.create()
    latest_schema = _get_latest_versions(history.read()).schema
    latest = lake.keyed_zone("latest_orders", latest_schema, ["order_id"], buckets)
    latest.create()

    def write_batch(batch_df: DataFrame, _: int) -> None:
        affected_ids = materialize(batch_df.select("order_id").distinct())
        history.recover()
        history.append(batch_df)
        latest.upsert(
            _get_latest_versions(drop_duplicates(history.lookup(affected_ids)))
        )

    return StreamJob(
        lake, "latest_orders", for_each_batch(lines, write_batch), latest.read
    )


def _get_latest_versions(lines: DataFrame) -> DataFrame:
    """Return each order's latest version, given the deduplicated ``lines`` of all its versions."""
    version = F.struct(*LOAD_COLUMNS, "line_count", "total_revenue")
    return (
        lines.groupBy("order_id", *LOAD_COLUMNS)
        .agg(F.count("*").alias("line_count"), *build_measures("total_revenue"))
        .groupBy("order_id")
        .agg(F.max(version).alias("current"), F.count("*").alias("versions"))
        .select("order_id", "current.*", "versions")
        .select("order_id", *LOAD_COLUMNS, "versions", "line_count", "total_revenue")
    )


def _filter_valid_rows(
    raw: DataFrame, rules: Sequence[Rule], *lineage_columns: str
) -> DataFrame:
    return cleaning.drop_invalid(raw.select(*SALES_COLUMNS, *lineage_columns), rules)


def _build_upsert_job(
    lake: Lake, name: str, agg_df: DataFrame, keys: Sequence[str]
) -> StreamJob:
    """Build a job that upserts each batch's updated aggregates into the table ``name``."""
    table = lake.keyed_zone(name, agg_df.schema, keys)
    table.create()
    writer = for_each_batch(
        agg_df, lambda batch_df, _: table.upsert(batch_df.hint("rebalance"))
    )
    return StreamJob(lake, name, writer, table.read)
