"""Full pipeline runs: all stages in order, each reading the stored output of upstream stages."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import money_sum
from orderlake.operators.cleaning import RULES, Rule
from orderlake.operators.combine import union_tables
from orderlake.operators.csv_rows import parse_uploads, parse_with_extra_columns
from orderlake.operators.enrichment import DEFAULT_TERMS, Terms
from orderlake.operators.validation import DEFAULT_POLICY, LandingPolicy
from orderlake.plans import intake, stages
from orderlake.plans.run_log import RunLog, Stage
from orderlake.sources.lake import CURATED_TABLE, SUMMARY_TABLE, Lake
from orderlake.sources.landing_folder import LandingFolder


def rebuild_stages(
    lake: Lake,
    read_raw: Callable[[], DataFrame],
    rules: Sequence[Rule] = RULES,
    terms: Terms = DEFAULT_TERMS,
) -> list[Stage]:
    """Return the stages that transform raw rows into the registered tables."""

    def enrich() -> None:
        stages.curate(
            lake, lake.without_lineage(lake.processed.read_as_stored()), terms
        )

    return [
        Stage(
            "clean",
            lambda: stages.clean(lake, read_raw(), rules),
            lake.processed.completed_at,
        ),
        Stage("enrich", enrich, lake.curated.completed_at),
        Stage(
            "register",
            lambda: stages.register_curated(lake),
            lambda: CURATED_TABLE if lake.is_registered(CURATED_TABLE) else None,
        ),
        Stage(
            "summarize",
            lambda: stages.write_summary(lake, lake.curated.read_as_stored()),
            lake.aggregated.completed_at,
        ),
        Stage(
            "publish",
            lambda: stages.register_summary(lake),
            lambda: SUMMARY_TABLE if lake.is_registered(SUMMARY_TABLE) else None,
        ),
    ]


def rebuild(
    lake: Lake,
    raw: DataFrame,
    *,
    run_id: str | None = None,
    rules: Sequence[Rule] = RULES,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Rebuild every zone, the quality report and the tables; return the stored summary.

    Calling it again with the same ``run_id``, such as the date of a daily run, resumes that run
    and skips its completed stages. Without a ``run_id``, all stages run from scratch.
    """
    RunLog(lake, run_id).run(rebuild_stages(lake, lambda: raw, rules, terms))
    return lake.aggregated.read_as_stored()


def rebuild_from_uploads(
    lake: Lake,
    uploads: DataFrame | LandingFolder,
    *,
    keep_extras: bool = False,
    run_id: str | None = None,
    policy: LandingPolicy = DEFAULT_POLICY,
    rules: Sequence[Rule] = RULES,
    terms: Terms = DEFAULT_TERMS,
) -> DataFrame:
    """Validate uploaded files, then rebuild the lake from the combined rows of the accepted ones.

    With ``keep_extras``, extra source columns are used in deduplication and added to the tables.
    """
    ingest_stage = Stage(
        "admit",
        lambda: intake.ingest_uploads(lake, uploads, policy),
        lake.raw.completed_at,
    )
    parse = parse_with_extra_columns if keep_extras else parse_uploads
    downstream_stages = rebuild_stages(
        lake, lambda: parse(lake.raw.read()), rules, terms
    )
    RunLog(lake, run_id).run([ingest_stage, *downstream_stages])
    return lake.aggregated.read_as_stored()


def reconcile(lake: Lake) -> DataFrame:
    """Return each zone's row count and revenue, to verify that no stage lost or duplicated data."""
    zones = {
        "processed": (lake.processed, "revenue"),
        "curated": (lake.curated, "revenue"),
        "aggregated": (lake.aggregated, "total_revenue"),
    }
    totals = (
        zone.read().agg(
            F.lit(name).alias("zone"),
            F.count("*").alias("row_count"),
            money_sum(revenue_column).alias("total_revenue"),
        )
        for name, (zone, revenue_column) in zones.items()
    )
    return union_tables(*totals)
