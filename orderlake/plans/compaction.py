"""Compact small files left by streams and loads in the curated zone's monthly partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderlake.functions.dates import month_number
from orderlake.operators.combine import combine_by_key, union_tables
from orderlake.operators.joins import join_lookup
from orderlake.operators.summary import summarize
from orderlake.plans import stages
from orderlake.plans.incremental import in_months
from orderlake.schema import MONTH_COLUMNS
from orderlake.session import scoped_settings
from orderlake.sources.lake import Lake
from orderlake.sources.workspace import materialize, materialize_scope
from orderlake.sources.zone import Zone

TARGET_FILE_BYTES = 128 * 1024**2

# The largest months of at least this size each get a dedicated scan, which avoids a shuffle.
# The rest share one shuffle, keeping the query plan small regardless of the number of months.
DEDICATED_SCAN_BYTES = 1024**2
MAX_DEDICATED_SCANS = 240

_MONTH_PER_TASK_SETTINGS = {
    # Spark would otherwise assign all single-file months to the same task.
    "spark.sql.unionOutputPartitioning": "false",
    # Skip the sort by month, which is unnecessary when a task writes a single month.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


def compact_curated(lake: Lake, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact only the curated monthly partitions that have more files than their size requires.

    Data and schema are unchanged. An interrupted job loses no data and is safe to rerun.
    Returns each month's row and file counts before and after compaction, along with its totals.
    """
    zone = lake.curated
    zone.recover()
    rows_before = (
        zone.read().groupBy(*MONTH_COLUMNS).agg(F.count("*").alias("rows_before"))
    )
    stats_before = materialize(
        combine_by_key(MONTH_COLUMNS, rows_before, _files(zone, "before"))
    )
    target_files = F.ceil(F.col("bytes_before") / target_bytes)
    fragmented = stats_before.filter(F.col("files_before") > target_files)
    if plan := fragmented.select(
        *MONTH_COLUMNS, month_number(), target_files, "bytes_before"
    ).collect():
        with materialize_scope(lake.spark), scoped_settings(
            lake.spark, _MONTH_PER_TASK_SETTINGS
        ):
            zone.replace_partitions(_coalesce_months(zone, plan), arranged=True)
    stages.register_tables(lake)

    totals = summarize(
        zone.read(), MONTH_COLUMNS, ["row_count", "total_revenue", "final_sales"]
    )
    return (
        combine_by_key(MONTH_COLUMNS, stats_before, totals, _files(zone, "after"))
        .filter("rows_before > 0")
        .withColumnRenamed("row_count", "rows_after")
        .select(
            *MONTH_COLUMNS,
            *(
                "rows_before",
                "rows_after",
                "total_orders",
                "total_revenue",
                "final_sales",
            ),
            *("files_before", "bytes_before", "files_after"),
        )
    )


def _coalesce_months(zone: Zone, plan: list[Row]) -> DataFrame:
    """Read each planned month into at most one Spark partition per target file."""
    plan = sorted(plan, key=lambda month: -month.bytes_before)
    n_dedicated = sum(
        month.bytes_before >= DEDICATED_SCAN_BYTES
        for month in plan[:MAX_DEDICATED_SCANS]
    )
    stored = zone.read_as_stored()
    dfs = [
        stored.filter(in_months([month_num])).coalesce(n_files)
        for *_, month_num, n_files, _ in plan[:n_dedicated]
    ]
    if remaining_months := [month[:-1] for month in plan[n_dedicated:]]:
        dfs.append(_repartition_by_target_file(zone, remaining_months))
    return union_tables(*dfs)


def _repartition_by_target_file(
    zone: Zone, plan: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Distribute each planned month's rows round-robin over one Spark partition per target file."""
    assignments, n_partitions = [], 0
    for year, month, _, n_files in plan:
        assignments.append((year, month, n_partitions, n_files))
        n_partitions += n_files
    assignments_df = zone.spark.createDataFrame(
        assignments, "year int, month int, _first int, _files int"
    )
    df = zone.read_as_stored().filter(
        in_months([month_num for _, _, month_num, _ in plan])
    )
    offset = (F.monotonically_increasing_id() + F.spark_partition_id()) % F.col(
        "_files"
    )
    return (
        join_lookup(df, assignments_df, MONTH_COLUMNS)
        .withColumn("_task", (F.col("_first") + offset).cast("int"))
        .repartitionById(n_partitions, "_task")
        .drop("_first", "_files", "_task")
    )


def _files(zone: Zone, suffix: str) -> DataFrame:
    """Return each month's data file count and total bytes, using only the file listing."""
    file_schema = "path string, modificationTime timestamp, length long, content binary"
    files = zone.spark.read.load(
        zone.path, "binaryFile", f"{file_schema}, year int, month int"
    )
    return files.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias(f"files_{suffix}"), F.sum("length").alias(f"bytes_{suffix}")
    )
