"""Build, incrementally update and query the curated and aggregated zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import quoted
from orderlake.operators import summary, validation
from orderlake.operators.csv_rows import parse_with_extra_columns
from orderlake.operators.history import build_line_history
from orderlake.plans import incremental, sql, stages, withdrawal
from orderlake.plans.rebuild import rebuild, rebuild_from_uploads
from orderlake.queries import build_curated_orders
from orderlake.schema import CURATED, SALES_COLUMNS
from orderlake.sources.feed import LANDING_FILES, PROCESSED_ORDERS, RAW_ORDERS
from orderlake.sources.lake import CURATED_TABLE, IncrementalLake, Lake

# Share of each region's yearly revenue that came from slow deliveries. Requires both tables.
EXAMPLE_STATEMENT = """
WITH slow AS (
    SELECT region, year, count(*) AS slow_lines, sum(try_cast(revenue AS DECIMAL(38, 2))) AS revenue
    FROM curated_orders
    WHERE year IS NOT NULL AND delivery_category = 'Slow'
    GROUP BY region, year
), whole AS (
    SELECT region, year, sum(try_cast(total_revenue AS DECIMAL(38, 2))) AS revenue
    FROM sales_summary
    GROUP BY region, year
)
SELECT region, year, slow_lines, double(slow.revenue) AS slow_revenue,
       try_divide(double(slow.revenue), double(whole.revenue)) AS slow_revenue_share
FROM slow JOIN whole USING (region, year)
"""

USUAL_EXTRAS = ("channel", "line_no", "note")

_LOAD_ID = RAW_ORDERS.name


def curate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich processed orders with dates, amounts, tax and margin, partitioned by month."""
    return _build_curated_lake(spark, data_dir, "curate").curated.read_as_stored()


def register_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the curated zone as a table and query its partition statistics."""
    lake = _build_curated_lake(spark, data_dir, "register")
    stages.register_curated(lake)
    return sql.get_curated_partition_stats(lake)


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the aggregated zone: eleven measures per region, category and month of curated data."""
    lake = _build_curated_lake(spark, data_dir, "summarize")
    stages.write_summary(lake, lake.curated.read())
    return lake.aggregated.read()


def summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the sales summary."""
    return summary.preview(summary.summarize(build_curated_orders(spark, data_dir)))


def daily_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every zone, report and table from the raw orders and return the sales summary."""
    return rebuild(Lake.scratch(spark, "rebuild"), RAW_ORDERS.read(spark, data_dir))


def landing_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the uploaded files, run the full pipeline and return the sales summary."""
    return rebuild_from_uploads(
        Lake.scratch(spark, "landing"), LANDING_FILES.read(spark, data_dir)
    )


def slow_orders_in_quarter(
    spark: SparkSession, data_dir: str, year: int = 2022, quarter: int = 4
) -> DataFrame:
    """Query one quarter's slow deliveries from the curated table, using partition pruning."""
    lake = _build_curated_lake(spark, data_dir, "slow-orders")
    stages.register_curated(lake)
    return sql.slow_orders(lake, year, quarter)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query month-over-month and year-over-year revenue growth from the summary table."""
    lake = Lake.scratch(spark, "growth")
    stages.write_summary(lake, build_curated_orders(spark, data_dir))
    stages.register_summary(lake)
    return sql.monthly_growth(lake)


def adhoc_sql(
    spark: SparkSession, data_dir: str, text: str = EXAMPLE_STATEMENT
) -> DataFrame:
    """Run SQL ``text`` on ``curated_orders`` and ``sales_summary`` and materialize the result."""
    lake = _build_curated_lake(spark, data_dir, "adhoc")
    stages.register_curated(lake)
    stages.write_summary(lake, lake.curated.read())
    stages.register_summary(lake)
    return sql.materialize_query(lake, "adhoc", text)


def append_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed zone with new cleaned raw rows appended and flagged ``is_new``."""
    lake = _build_incremental_lake(spark, data_dir, "append")
    incremental.append_new_orders(lake, RAW_ORDERS.read(spark, data_dir), _LOAD_ID)
    is_new = F.col("load_id").eqNullSafe(_LOAD_ID)
    return lake.processed.read().select(*SALES_COLUMNS, is_new.alias("is_new"))


def upsert_corrected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each order's latest load into the processed zone, replacing its earlier lines."""
    lake = _build_incremental_lake(spark, data_dir, "upsert")
    incremental.merge_corrected_orders(lake, RAW_ORDERS.read(spark, data_dir), _LOAD_ID)
    action = F.when(F.col("load_id") == _LOAD_ID, F.col("load_action")).otherwise(
        "kept"
    )
    return lake.processed.read().select(*SALES_COLUMNS, action.alias("action"))


def refresh_summary_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a load and recompute only the affected summary months, flagged ``refreshed``."""
    lake = _build_summarized_lake(spark, data_dir, "refresh")
    months = incremental.refresh_summary(
        lake, RAW_ORDERS.read(spark, data_dir), _LOAD_ID
    )
    return lake.aggregated.read().withColumn("refreshed", incremental.in_months(months))


def propagate_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrected orders and recompute only affected summary months, flagged ``refreshed``."""
    lake = _build_summarized_lake(spark, data_dir, "corrections")
    months = incremental.propagate_corrections(
        lake, RAW_ORDERS.read(spark, data_dir), _LOAD_ID
    )
    return lake.aggregated.read().withColumn("refreshed", incremental.in_months(months))


def backfill_undated_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill rows with other date formats and return before/after stats per curated month."""
    lake = Lake.scratch(spark, "backfill")
    lake.processed.replace(PROCESSED_ORDERS.read(spark, data_dir))
    stages.curate(lake, lake.processed.read())
    return incremental.backfill_undated(lake)


def evolve_curated_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated table from all accepted uploads, keeping extra columns, and query it.

    The result includes the three ``USUAL_EXTRAS`` columns. ``extra_columns`` lists every extra
    column that is non-null in the row.
    """
    lake = Lake.scratch(spark, "evolve")
    accepted = validation.accepted(LANDING_FILES.read(spark, data_dir))
    stages.clean(lake, parse_with_extra_columns(accepted))
    stages.curate(lake, lake.processed.read_as_stored())
    stages.register_curated(lake)

    curated = lake.sql(f"SELECT * FROM {CURATED_TABLE}")
    extra_cols = sorted(set(curated.columns) - set(CURATED.names))
    projection = {
        name: F.col(name) if name in extra_cols else F.lit(None)
        for name in USUAL_EXTRAS
    }
    non_null_extras = F.array(
        *(F.when(F.isnotnull(quoted(name)), name) for name in extra_cols)
    )
    return curated.select(
        *CURATED.names,
        *(value.cast("string").alias(name) for name, value in projection.items()),
        F.array_compact(non_null_extras.cast("array<string>")).alias("extra_columns"),
    )


def withdraw_bad_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back loads that are over 25% invalid and return before/after stats per curated month."""
    lake = IncrementalLake.scratch(spark, "withdraw")
    raw = RAW_ORDERS.read(spark, data_dir)
    rebuild(lake, raw)
    return withdrawal.roll_back_loads(lake, raw, withdrawal.find_bad_loads(raw))


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the SCD Type 2 line history, with the loads that opened and closed each version."""
    history = build_line_history(
        PROCESSED_ORDERS.read(spark, data_dir), RAW_ORDERS.read(spark, data_dir)
    )
    return Lake.scratch(spark, "history").store("order_line_history", history)


def _build_curated_lake(spark: SparkSession, data_dir: str, purpose: str) -> Lake:
    lake = Lake.scratch(spark, purpose)
    stages.curate(lake, PROCESSED_ORDERS.read_as_stored(spark, data_dir))
    return lake


def _build_incremental_lake(
    spark: SparkSession, data_dir: str, purpose: str
) -> IncrementalLake:
    lake = IncrementalLake.scratch(spark, purpose)
    lake.processed.replace_from(PROCESSED_ORDERS.read(spark, data_dir))
    return lake


def _build_summarized_lake(
    spark: SparkSession, data_dir: str, purpose: str
) -> IncrementalLake:
    lake = _build_incremental_lake(spark, data_dir, purpose)
    stages.curate(lake, lake.without_lineage(lake.processed.read()))
    stages.write_summary(lake, lake.curated.read())
    return lake
