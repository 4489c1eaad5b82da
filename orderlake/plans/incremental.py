"""Incremental jobs that update only the affected parts of the lake.

A load reads only the processed buckets and curated month partitions that contain its orders.
Each job can be interrupted at any point and safely rerun, with the same ``load_id`` if it takes one.
Month lists are collected to the driver, as the number of distinct months is small.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.functions import quoted
from orderlake.functions.dates import month_number, parse_date, year_and_month
from orderlake.functions.money import money_sum
from orderlake.operators import cleaning
from orderlake.operators.cleaning import RULES, Rule
from orderlake.operators.combine import combine_by_key, union_tables
from orderlake.operators.copies import split_copies, drop_duplicates
from orderlake.operators.enrichment import (
    DEFAULT_TERMS,
    FALLBACK_TERMS,
    Terms,
    with_amounts,
    with_date_columns,
)
from orderlake.operators.joins import join_lookup, split_by_keys
from orderlake.operators.summary import summarize
from orderlake.plans import stages
from orderlake.schema import (
    LINEAGE_COLUMNS,
    LOAD_COLUMNS,
    MONTH_COLUMNS,
    require_columns,
)
from orderlake.sources.files import Location
from orderlake.sources.lake import IncrementalLake, Lake
from orderlake.sources.workspace import materialize, materialize_scope
from orderlake.sources.zone import Partition, Zone

INSERTED, REPLACED = "inserted", "replaced"

# A month index as returned by ``month_number``; None represents undated rows.
Month = int | None

_CORRECTED_MONTHS = schema.struct(month=schema.INT)


def append_new_orders(
    lake: IncrementalLake, raw: DataFrame, load_id: str, rules: Sequence[Rule] = RULES
) -> int:
    """Append valid, deduplicated rows not yet in the processed zone and return their count."""
    zone = lake.processed
    zone.recover()
    incoming_df = select_valid_lines(zone, raw, rules)
    columns = list(map(quoted, incoming_df.columns))
    lineage_columns = F.lit(load_id).alias("load_id"), F.lit(INSERTED).alias(
        "load_action"
    )
    with materialize_scope(lake.spark):
        # Only existing rows of the same orders can be duplicates. Rows that share a hash are
        # compared on all columns, in the same shuffle that deduplicates the load itself.
        existing_df = zone.lookup(raw).select(*columns, F.lit(True).alias("is_stored"))
        candidates_df, unique_df = split_copies(
            union_tables(incoming_df, materialize(existing_df)), incoming_df.columns
        )
        unmatched_df = (
            candidates_df.groupBy(*columns)
            .agg(F.count("is_stored").alias("stored_copies"))
            .filter("stored_copies = 0")
        )
        new_df = union_tables(unique_df.filter(F.isnull("is_stored")), unmatched_df)
        return zone.append_from(materialize(new_df.select(*columns, *lineage_columns)))


def merge_corrected_orders(
    lake: IncrementalLake, raw: DataFrame, load_id: str, rules: Sequence[Rule] = RULES
) -> None:
    """Upsert the valid lines of each order's latest load in ``raw``, unless a newer one is stored.

    Loads can therefore be merged in any order. Rows not written by a correction count as oldest.
    Invalid rows are ignored, so a correction with no valid lines is a no-op. Only the processed
    zone is updated; use ``propagate_corrections`` to also update the downstream zones.
    """
    zone = lake.processed
    zone.recover()
    valid_df = select_valid_lines(zone, raw, rules, *LOAD_COLUMNS)
    load_version = F.struct(*LOAD_COLUMNS)
    latest_version = F.max(load_version)
    inserted_before_restart = F.col("load_id").eqNullSafe(load_id) & (
        F.col("load_action") == INSERTED
    )
    with materialize_scope(lake.spark):
        existing_df = (
            zone.lookup(raw)
            .groupBy("order_id")
            .agg(
                latest_version.alias("stored"),
                F.bool_or(~inserted_before_restart).alias("is_known"),
            )
        )
        action = (
            F.when(F.col("is_known"), REPLACED).otherwise(INSERTED).alias("_action")
        )
        # A new order that appears in only one load is a plain insert, with no conflict to resolve.
        resolved_versions_df = (
            valid_df.groupBy("order_id")
            .agg(latest_version.alias("load"), F.min(load_version).alias("earliest"))
            .join(existing_df, "order_id", "left")
            .filter("stored IS NOT NULL OR earliest < load")
            .select("order_id", F.greatest("load", "stored").alias("_wins"), action)
        )
        upserts_df = (
            join_lookup(
                drop_duplicates(valid_df),
                resolved_versions_df,
                ["order_id"],
                "left",
                sparse=True,
            )
            .filter(F.isnull("_wins") | (load_version == F.col("_wins")))
            .withColumn("load_action", F.coalesce("_action", F.lit(INSERTED)))
        )
        zone.upsert(
            upserts_df.drop("_wins", "_action").withColumn("load_id", F.lit(load_id))
        )


def refresh_summary(
    lake: IncrementalLake,
    raw: DataFrame,
    load_id: str,
    rules: Sequence[Rule] = RULES,
    terms: Terms = DEFAULT_TERMS,
) -> list[Month]:
    """Propagate a load's new rows through to the summary and return the affected months.

    The first attempt only appends files to the curated zone. A retry can't tell how many of those
    files were written, so it overwrites the affected month partitions.
    """
    recover_lake(lake, terms)
    append_new_orders(lake, raw, load_id, rules)
    attempt_marker = Location(
        lake.spark, lake.path(_load_metadata_path(load_id, "attempted"))
    )
    with materialize_scope(lake.spark), lake.curated.held_for(
        f"load {load_id}"
    ) as curated_zone:
        new_df = lake.without_lineage(
            lake.processed.lookup(raw, F.col("load_id") == load_id)
        )
        months = collect_months(new_df, terms)
        if attempt_marker.exists():
            _recurate_orders(lake, curated_zone, new_df, months, terms)
        else:
            attempt_marker.write_text("")
            curated_zone.append(
                _curate_for_zone(curated_zone, with_date_columns(new_df, terms), terms),
                arranged=True,
            )
    _refresh_summary_months(lake, months)
    return months


def propagate_corrections(
    lake: IncrementalLake,
    raw: DataFrame,
    load_id: str,
    rules: Sequence[Rule] = RULES,
    terms: Terms = DEFAULT_TERMS,
) -> list[Month]:
    """Merge corrected orders, then recompute and return only the months that lose or gain lines."""
    recover_lake(lake, terms)
    corrections_df = select_valid_lines(lake.processed, raw, rules)
    months = _get_affected_months(lake, corrections_df, load_id, terms)
    merge_corrected_orders(lake, raw, load_id, rules)
    propagate_orders(lake, corrections_df, months, terms, load_id)
    return months


def backfill_undated(lake: Lake, terms: Terms = FALLBACK_TERMS) -> DataFrame:
    """Move undated curated rows to their month partitions if a fallback format parses their date.

    The zone must have been curated with the first date format in ``terms``; subsequent loads must
    be given all of the formats. Curated rows no longer have the raw date string, so the moved rows
    are read from the processed zone. Returns each month's before and after row counts and revenue.
    """
    stages.require_date_formats(lake, terms, or_more=True)
    with lake.curated.held_for("the backfill") as zone:
        grouped_by_month = zone.read().groupBy(*MONTH_COLUMNS)
        before_df = materialize(grouped_by_month.agg(F.count("*").alias("rows_before")))
        was_undated = parse_date("order_date", terms.date_formats[:1]).isNull()
        processed_df = lake.without_lineage(lake.processed.read_as_stored())
        expected_df = with_date_columns(
            processed_df.withColumn("_added", was_undated), terms
        )

        # Write the month partitions before the null partition, so an interruption loses no rows.
        _append_to_months(zone, expected_df.filter(F.isnotnull("year")), terms)
        undated_df = _curate_for_zone(zone, expected_df.filter(F.isnull("year")), terms)
        zone.replace_partitions(undated_df, _to_partitions([None]), arranged=True)
        stages.record_date_formats(lake, terms)
    if lake.aggregated.completed_at():
        stages.write_summary(lake, lake.curated.read_as_stored())
    stages.register_tables(lake)

    after_df = (
        lake.curated.read()
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count("*").alias("rows_after"),
            money_sum("revenue").alias("revenue_after"),
        )
    )
    report_df = combine_by_key(MONTH_COLUMNS, before_df, after_df)
    return report_df.fillna(0, ["rows_before", "rows_after", "revenue_after"])


def recover_lake(lake: Lake, terms: Terms) -> None:
    """Complete any interrupted swaps and check ``terms`` against the recorded date formats."""
    for zone in (lake.processed, lake.curated, lake.aggregated):
        zone.recover()
    stages.require_date_formats(lake, terms)


def propagate_orders(
    lake: IncrementalLake,
    orders_df: DataFrame,
    months: Collection[Month],
    terms: Terms,
    load_id: str | None = None,
) -> None:
    """Sync the orders in ``orders_df`` from the processed zone to downstream zones for ``months``.

    Passing the ``load_id`` that wrote most of the rows avoids shuffling them; results are the same.
    """
    with materialize_scope(lake.spark):
        _recurate_orders(lake, lake.curated, orders_df, months, terms, load_id)
    _refresh_summary_months(lake, months)


def collect_months(lines_df: DataFrame, terms: Terms) -> list[Month]:
    """Parse the date strings in ``lines_df`` and collect the distinct months."""
    return [month for (month,) in _distinct_months(lines_df, terms).collect()]


def in_months(months: Collection[Month]) -> Column:
    """Return a predicate that matches rows in ``months`` and supports partition pruning."""
    non_null_months = [month for month in months if month is not None]
    return F.when(F.isnull("year"), None in months).otherwise(
        month_number().isin(non_null_months)
    )


def select_valid_lines(
    zone: Zone, raw: DataFrame, rules: Sequence[Rule], *lineage: str
) -> DataFrame:
    """Return a load's valid rows, cast to the schema of ``zone``. All data columns are required."""
    fields = [
        field for field in zone.stored_schema() if field.name not in LINEAGE_COLUMNS
    ]
    target_schema = schema.struct(
        [*fields, *(schema.RAW_ORDERS[name] for name in lineage)]
    )
    require_columns(raw, target_schema.names)
    return cleaning.drop_invalid(raw.to(target_schema), rules)


def _distinct_months(lines_df: DataFrame, terms: Terms) -> DataFrame:
    dates_df = with_date_columns(lines_df.select("order_date").distinct(), terms)
    return dates_df.select(month_number().alias("month")).distinct()


def _to_partitions(months: Collection[Month]) -> list[Partition]:
    return [
        (None, None) if month is None else year_and_month(month) for month in months
    ]


def _load_metadata_path(load_id: str, name: str) -> str:
    return f"loads/{quote(load_id, safe='')}.{name}"


def _get_affected_months(
    lake: IncrementalLake, corrections_df: DataFrame, load_id: str, terms: Terms
) -> list[Month]:
    """Return the months of both the existing and the incoming lines of the corrected orders.

    The merge overwrites the existing lines, so the months are persisted for retries.
    """
    months_zone = lake.zone(_load_metadata_path(load_id, "months"), _CORRECTED_MONTHS)
    with materialize_scope(lake.spark):
        incoming_df = materialize(corrections_df.select("order_id", "order_date"))
        months_zone.append(
            _distinct_months(
                union_tables(lake.processed.lookup(incoming_df), incoming_df), terms
            )
        )
    return [row.month for row in months_zone.read().distinct().collect()]


def _recurate_orders(
    lake: IncrementalLake,
    zone: Zone,
    lines_df: DataFrame,
    months: Collection[Month],
    terms: Terms,
    load_id: str | None = None,
) -> None:
    """Overwrite the partitions for ``months``, re-curating only the orders in ``lines_df``.

    Unchanged rows are already partitioned by month, so they are written back as read.
    """
    order_ids_df = materialize(lines_df.select("order_id"))
    existing_df = zone.read_as_stored().filter(in_months(months))
    _, unchanged_df = split_by_keys(
        existing_df, order_ids_df, ["order_id"], zone.arrange
    )
    is_current_load = F.col("load_id").eqNullSafe(load_id)
    predicates = [None] if load_id is None else [is_current_load, ~is_current_load]
    matched_df = union_tables(
        *(lake.processed.lookup(order_ids_df, predicate) for predicate in predicates)
    )
    # Block predicate pushdown: a plain filter would run below the lookups and parse every stored date.
    updated_df = (
        with_date_columns(lake.without_lineage(matched_df), terms)
        .withColumn("_is_wanted", F.explode(F.array(in_months(months))))
        .filter("_is_wanted")
        .drop("_is_wanted")
    )
    output_df = union_tables(
        unchanged_df, with_amounts(zone.arrange(updated_df), terms)
    )
    zone.replace_partitions(output_df, _to_partitions(months), arranged=True)


def _append_to_months(zone: Zone, expected_df: DataFrame, terms: Terms) -> None:
    """Idempotently write the rows of ``expected_df`` flagged as ``_added``.

    Row counts show how far a previous attempt got. A month missing exactly the added rows is
    appended to, a complete month is skipped, and any other month is overwritten.
    """
    existing_counts = dict(zone.read().groupBy(month_number()).count().collect())
    expected_counts = (
        expected_df.groupBy(month_number())
        .agg(F.count("*"), F.count_if("_added"))
        .collect()
    )
    append_months, overwrite_months = [], []
    for month, expected_count, added_count in expected_counts:
        if missing_count := expected_count - existing_counts.get(month, 0):
            (
                append_months if missing_count == added_count else overwrite_months
            ).append(month)
    if append_months:
        append_df = expected_df.filter(F.col("_added") & in_months(append_months))
        zone.append(_curate_for_zone(zone, append_df, terms), arranged=True)
    if overwrite_months:
        overwrite_df = expected_df.filter(in_months(overwrite_months))
        zone.replace_partitions(
            _curate_for_zone(zone, overwrite_df, terms), arranged=True
        )


def _curate_for_zone(zone: Zone, dated_df: DataFrame, terms: Terms) -> DataFrame:
    return with_amounts(zone.arrange(dated_df.drop("_added")), terms)


def _refresh_summary_months(lake: IncrementalLake, months: Collection[Month]) -> None:
    """Fully recompute the summary for ``months``, as distinct counts and means aren't additive."""
    curated_df = lake.curated.read_as_stored().filter(in_months(months))
    lake.aggregated.replace_partitions(summarize(curated_df), _to_partitions(months))
    stages.register_tables(lake)
