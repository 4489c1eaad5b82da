"""Deduplicate by hash first, comparing full rows only when their hashes match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from orderlake.functions import quoted, unique_column_name
from orderlake.operators.joins import split_by_sparse_keys


def split_copies(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate duplicates on ``columns`` and rows guaranteed to be unique.

    For unique rows, only the hash is shuffled. A hash collision merely adds candidates. As in
    ``groupBy``, -0.0 is normalized to 0.0. ``df`` is read several times and must be deterministic.
    """
    normalized_floats = {
        field.name: F.col(quoted(field.name)) + F.lit(0).cast(field.dataType)
        for field in df.schema
        if field.name in columns and isinstance(field.dataType, DoubleType | FloatType)
    }
    hash_col = unique_column_name(df, "hash")
    hashed_df = df.withColumns(normalized_floats).withColumn(
        hash_col, F.xxhash64(*map(quoted, columns))
    )
    duplicate_hashes = hashed_df.groupBy(hash_col).count().filter("count > 1")
    candidates_df, unique_df = split_by_sparse_keys(
        hashed_df, duplicate_hashes, [hash_col]
    )
    return candidates_df.drop(hash_col), unique_df.drop(hash_col)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, with a far smaller shuffle than ``distinct`` when duplicates are rare."""
    candidates_df, unique_df = split_copies(df, df.columns)
    return unique_df.unionByName(candidates_df.distinct())
