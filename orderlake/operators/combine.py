"""Combine tables with different schemas without a join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def combine_by_key(keys: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Merge tables on ``keys``. Each must have at most one row per key; null keys are equal."""
    unioned = union_tables(*tables)
    value_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(*(F.max(name).alias(name) for name in value_cols))
