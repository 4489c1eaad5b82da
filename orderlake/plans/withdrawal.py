"""Roll back bad loads from the published zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.functions import fingerprint, quoted
from orderlake.functions.money import money_sum
from orderlake.operators import cleaning
from orderlake.operators.cleaning import RULES, Rule
from orderlake.operators.combine import combine_by_key
from orderlake.operators.enrichment import DEFAULT_TERMS, Terms, with_date_columns
from orderlake.operators.joins import join_lookup
from orderlake.plans import incremental
from orderlake.schema import LOAD_COLUMNS, MONTH_COLUMNS
from orderlake.sources.lake import IncrementalLake, Lake
from orderlake.sources.workspace import materialize, materialize_scope

MAX_INVALID_SHARE = 0.25

_LOADS_SCHEMA = schema.struct(schema.RAW_ORDERS[name] for name in LOAD_COLUMNS)


def find_bad_loads(
    raw: DataFrame, threshold: float = MAX_INVALID_SHARE, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the loads whose share of invalid rows, including duplicates, exceeds ``threshold``."""
    invalid_count = F.count(cleaning.first_failure_reason(schema.SALES, rules))
    invalid_shares = raw.groupBy(*LOAD_COLUMNS).agg(
        (invalid_count / F.count("*")).alias("share")
    )
    return invalid_shares.filter(F.col("share") > threshold).drop("share")


def roll_back_loads(
    lake: IncrementalLake,
    raw: DataFrame,
    loads: DataFrame,
    rules: Sequence[Rule] = RULES,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Delete rows found only in rolled-back loads and return before/after metrics for each month.

    ``raw`` contains the rows of all loads and isn't modified. ``loads`` are added to
    ``withdrawn_loads``, so a row shared by several loads is deleted once all are rolled back. The
    rows to delete depend only on ``raw`` and ``withdrawn_loads``, so the job is safe to interrupt
    and rerun.
    """
    incremental.recover_lake(lake, terms)
    before = materialize(_month_totals(lake, "before"))
    rollback_log = lake.keyed_zone("withdrawn_loads", _LOADS_SCHEMA, LOAD_COLUMNS)
    rollback_log.create()
    rollback_log.upsert(loads.select(*LOAD_COLUMNS).distinct())

    valid = incremental.select_valid_lines(lake.processed, raw, rules, *LOAD_COLUMNS)
    line_schema = valid.drop(*LOAD_COLUMNS).schema
    tagged = join_lookup(
        valid, rollback_log.read().withColumn("_out", F.lit(True)), LOAD_COLUMNS, "left"
    )
    affected_orders = tagged.filter("_out").select("order_id").distinct()
    lines = materialize(
        join_lookup(tagged, affected_orders, ["order_id"], "left_semi", sparse=True)
        .groupBy(*map(quoted, line_schema.names))
        .agg(
            F.bool_or("_out").alias("_out"),
            F.bool_or(F.isnull("_out")).alias("_spared"),
        )
        .filter("_out")
    )
    deletes = lines.filter("NOT _spared")
    row_hash = fingerprint(line_schema).alias("_line")
    with materialize_scope(lake.spark):
        existing = materialize(lake.processed.lookup(deletes)).select("*", row_hash)
        remaining = join_lookup(
            existing, deletes.select(row_hash), ["_line"], "left_anti"
        )
        lake.processed.upsert(remaining.drop("_line"), removed=deletes)
    incremental.propagate_orders(
        lake, deletes, incremental.collect_months(deletes, terms), terms
    )

    retained_by_month = with_date_columns(lines.filter("_spared"), terms).groupBy(
        *MONTH_COLUMNS
    )
    summary_by_month = lake.aggregated.read().groupBy(*MONTH_COLUMNS)
    report = combine_by_key(
        MONTH_COLUMNS,
        before,
        _month_totals(lake, "after"),
        retained_by_month.agg(F.count("*").alias("rows_spared")),
        summary_by_month.agg(F.count("*").alias("summary_rows")),
    )
    metrics = [
        *("rows_before", "rows_after", "rows_spared"),
        *("revenue_before", "revenue_after", "summary_rows"),
    ]
    return (
        report.filter("rows_before > 0")
        .fillna(0, metrics)
        .select(*MONTH_COLUMNS, *metrics)
    )


def _month_totals(lake: Lake, suffix: str) -> DataFrame:
    by_month = lake.curated.read().groupBy(*MONTH_COLUMNS)
    return by_month.agg(
        F.count("*").alias(f"rows_{suffix}"),
        money_sum("revenue").alias(f"revenue_{suffix}"),
    )
