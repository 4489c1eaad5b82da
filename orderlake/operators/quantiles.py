"""Exact percentiles per group, computed from value counts instead of sorted rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import join_lookup
from orderlake.operators.running import with_running
from orderlake.sources.workspace import materialize


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile of a cumulative histogram."""
    meets_threshold = F.col("rows_so_far") * 100 >= F.col("rows_in_group") * percent
    return F.min(F.when(meets_threshold, F.col(value_col)))


def day_histogram(
    df: DataFrame, keys: Sequence[str], days_col: str, weight: Column | int = 1
) -> DataFrame:
    """Compute ``rows``, ``rows_so_far`` and ``rows_in_group`` per group and number of days.

    Day counts have low cardinality regardless of group size, so a plain window over the
    aggregated counts is sufficient. Each input row counts as ``weight`` rows.
    """
    running_window = Window.partitionBy(*keys).orderBy(days_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.sum("rows")
    return (
        df.groupBy(*keys, days_col)
        .agg(F.sum(F.lit(weight)).alias("rows"))
        .withColumns(
            {
                "rows_so_far": row_count.over(running_window),
                "rows_in_group": row_count.over(group_window),
            }
        )
    )


def exact_percentiles(
    df: DataFrame, key: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per non-null ``key``, with a column for each entry in ``percentiles``.

    Results are observed values, never interpolated. A group may have any number of distinct
    values.
    """
    counts = materialize(
        df.dropna(subset=[key, value_col]).groupBy(key, value_col).count()
    )
    group_sizes = counts.groupBy(key).agg(F.sum("count").alias("rows_in_group"))
    histogram = with_running(
        counts, [key], [value_col], sums={"rows_so_far": F.col("count")}
    )
    return (
        join_lookup(histogram, group_sizes, [key])
        .groupBy(key)
        .agg(
            *(
                percentile(value_col, percent).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )
