"""Label raw rows with their removal reason so that rejected rows can be quarantined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import quoted
from orderlake.operators.cleaning import DUPLICATE, RULES, Rule, first_failure_reason
from orderlake.schema import LINEAGE_COLUMNS, LOAD_COLUMNS
from orderlake.session import shuffle_partitions

_FINAL_ROUND = -1


def with_removal_reason(raw: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``reason`` column stating why cleaning removes the row, or null if it is kept.

    Among identical rows, the earliest loaded is checked against the rules and the rest are marked
    as duplicates.

    The earliest row is found in two passes to avoid sending all duplicates to one task: first
    within each input partition, then among the rows selected by the first pass. The remaining
    duplicates stay distributed.
    """
    data_schema = raw.drop(*LINEAGE_COLUMNS).schema
    dedup_group = F.col("_heat")
    first_pass = _flag_earliest_duplicates(
        raw.withColumn("_heat", F.spark_partition_id()), data_schema.names
    )
    regrouped = first_pass.withColumn(
        "_heat", F.when(F.col("_wins"), _FINAL_ROUND).otherwise(dedup_group)
    )
    is_first = F.col("_wins") & (dedup_group == _FINAL_ROUND)
    reason = F.when(is_first, first_failure_reason(data_schema, rules)).otherwise(
        DUPLICATE
    )
    return (
        _flag_earliest_duplicates(regrouped, data_schema.names)
        .withColumn("reason", reason)
        .drop("_heat", "_wins")
    )


def _flag_earliest_duplicates(df: DataFrame, data_cols: Sequence[str]) -> DataFrame:
    """Flag the earliest duplicate per ``_heat`` group. A row's groups go to adjacent partitions."""
    quoted_cols = list(map(quoted, data_cols))
    n_partitions = shuffle_partitions(df.sparkSession)
    partition_id = F.pmod(
        F.hash(*quoted_cols).cast("long") + F.col("_heat"), F.lit(n_partitions)
    ).cast("int")
    dedup_window = Window.partitionBy(*quoted_cols, "_heat", "_task").orderBy(
        *LOAD_COLUMNS
    )
    return (
        df.withColumn("_task", partition_id)
        .repartitionById(n_partitions, "_task")
        .withColumn("_wins", F.row_number().over(dedup_window) == 1)
        .drop("_task")
    )
