"""Running totals over groups of any size, up to a whole table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import shuffle_partitions
from orderlake.sources.workspace import materialize


def with_running(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running window aggregates without requiring a whole group to fit in one task.

    ``sums`` maps output columns to expressions summed through the current row. ``previous`` maps
    output columns to expressions whose last non-null value before the current row is returned.
    Ties in ``order_by`` are broken arbitrarily.

    Rows are range-partitioned into evenly sized slices, splitting large groups if needed, and the
    window runs within each slice. At most one group continues into a slice from earlier ones, so
    each slice needs at most one carry-over row.
    """
    sums, previous = sums or {}, previous or {}
    slice_window = Window.partitionBy(*partition_by, "_slice").orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    # Range boundaries are sampled and vary between runs, so materialize to keep them stable.
    sliced = materialize(
        rows.repartitionByRange(*partition_by, *order_by)
        .withColumn("_slice", F.spark_partition_id())
        .repartitionById(shuffle_partitions(rows.sparkSession), "_slice")
        .withColumn("_group", F.struct(*partition_by, F.lit(0)))
        .select(
            "*",
            *(
                F.try_sum(value).over(running_window).alias(name)
                for name, value in sums.items()
            ),
            *(
                F.last(value, True).over(preceding_window).alias(name)
                for name, value in previous.items()
            ),
            F.lead("_slice").over(slice_window).isNull().alias("_closes"),
        )
    )

    carry_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = F.struct(
        F.count("*").over(carry_window).alias("_slices"),
        *(F.try_sum(name).over(carry_window).alias(name) for name in sums),
        *(
            F.last(F.coalesce(value, F.col(name)), True).over(carry_window).alias(name)
            for name, value in previous.items()
        ),
    )
    carry_df = (
        sliced.filter("_closes")
        .select("_group", "_slice", carry.alias("_carry"))
        .filter("_carry._slices > 0")
    )
    output_cols = {
        name: F.coalesce(F.try_add(name, f"_carry.{name}"), name, f"_carry.{name}")
        for name in sums
    } | {name: F.coalesce(name, f"_carry.{name}") for name in previous}
    return (
        sliced.join(F.broadcast(carry_df), ["_group", "_slice"], "left")
        .withColumns(output_cols)
        .drop("_group", "_slice", "_closes", "_carry")
    )
