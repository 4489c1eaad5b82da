"""Approximate aggregations that use fixed-size sketches to avoid shuffling every row."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.combine import union_tables
from orderlake.schema import MONTH_COLUMNS, SUMMARY_KEYS

# 2^14 registers give distinct counts a standard error of 0.8% and use at most 16 kB.
_REGISTER_BITS = 14

ROLLUP_LEVELS = {
    "region": ("region",),
    "category": ("product_category",),
    "month": MONTH_COLUMNS,
    "total": (),
}

# Partial sketches are first merged into this many buckets, so no single task merges them all.
_MERGE_BUCKETS = 64


def distinct_sketches(curated: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of orders and customers per summary group."""
    return curated.groupBy(*SUMMARY_KEYS).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("order_id", _REGISTER_BITS).alias("orders"),
        F.hll_sketch_agg("customer_id", _REGISTER_BITS).alias("customers"),
    )


def distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into row counts and approximate distinct orders and customers per level."""

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(column)).alias(f"approx_{column}")

    row_count = F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count")
    rollups = (
        sketches.groupBy(*keys).agg(
            F.lit(level).alias("level"),
            row_count,
            estimate_distinct("orders"),
            estimate_distinct("customers"),
        )
        for level, keys in ROLLUP_LEVELS.items()
    )
    return union_tables(*rollups).select(
        "level", *SUMMARY_KEYS, "row_count", "approx_orders", "approx_customers"
    )


def revenue_quantiles(
    curated: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate line revenue percentiles per category, accurate in rank to within ``rank_error``."""
    probabilities = F.lit([percent / 100 for percent in percentiles])
    # A KLL sketch of size k has a rank error of about 3 / k at 99% confidence; 8 adds a margin.
    k = math.ceil(8 / rank_error)
    return (
        curated.withColumn("_lot", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("product_category", "_lot")
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_double("revenue", k).alias("sketch"),
        )
        .groupBy("product_category")
        .agg(
            F.sum("rows").alias("row_count"),
            F.kll_merge_agg_double("sketch", k).alias("all"),
        )
        .withColumn("found", F.kll_sketch_get_quantile_double("all", probabilities))
        .select("*", F.posexplode("found").alias("index", "approx_revenue"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), F.col("index")))
        .select("product_category", "percentile", "row_count", "approx_revenue")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: all values in over ``min_share`` of rows, and none below half that share.

    A frequent-items sketch with ``m`` counters has an error of at most 3.5 / m of the row count.
    With ``16 / min_share`` counters the error is below ``min_share / 4``, so a threshold of
    ``0.75 * min_share`` is guaranteed to separate the two groups.
    """
    capacity = F.lit(math.ceil(16 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    string_values = df.select(*(F.col(name).cast("string") for name in columns))
    row_count = df.agg(F.count("*")).scalar()
    return (
        string_values.withColumn("_lot", F.spark_partition_id() % _MERGE_BUCKETS)
        .unpivot("_lot", list(columns), "column_name", "value")
        .dropna()
        .groupBy("column_name", "_lot")
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("value"), capacity).alias(
                "sketch"
            )
        )
        .groupBy("column_name")
        .agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), capacity).alias(
                "sketch"
            )
        )
        .select(
            "column_name",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .toDF("column_name", "value", "approx_rows")
        .filter(F.col("approx_rows") >= row_count * (0.75 * min_share))
    )
