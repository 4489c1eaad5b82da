"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from orderlake.functions import quoted, unique_column_name
from orderlake.operators.combine import union_tables
from orderlake.session import shuffle_partitions
from orderlake.sources.workspace import materialize, materialize_with_size

# Maximum size of a broadcast table, in rows and in Parquet bytes.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 8 * 1024**2

# Fraction of rows sampled to detect skew. Keys that exceed an average task's share are salted.
SAMPLE_FRACTION = 0.01

# Maximum Bloom filter size, in 64-bit words. False positives increase beyond four keys per word.
FILTER_WORDS = 2**20

Arrange = Callable[[DataFrame], DataFrame]


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sparse: bool = False,
    arrange: Arrange | None = None,
) -> DataFrame:
    """Null-safe join ``rows`` to ``lookup_df``, which must have at most one row per key.

    ``lookup_df`` is materialized and measured first. If it is small, it is broadcast and ``rows``
    is not shuffled. Otherwise hot keys are salted and their ``lookup_df`` rows are replicated for
    each salt value. Hot keys are detected by sampling, which affects only partitioning, never the
    result.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    Use ``sparse`` when few rows match: rows ruled out by a Bloom filter bypass the shuffle.
    ``rows`` is then read twice and must be deterministic. ``arrange`` is applied only to the
    shuffled rows, to restore the layout that the other rows retain.
    """
    right_names = {
        name: unique_column_name(rows, f"right_{index}")
        for index, name in enumerate(keys)
    }
    salt_col = unique_column_name(rows, "salt")
    cast_keys = {name: F.col(name).cast(rows.schema[name].dataType) for name in keys}
    right, n_rows, n_bytes = materialize_with_size(
        lookup_df.withColumns(cast_keys).withColumnsRenamed(right_names)
    )
    can_broadcast = n_rows <= BROADCAST_ROWS and n_bytes <= BROADCAST_BYTES
    unmatched = None
    if can_broadcast:
        right = F.broadcast(right)
    else:
        if sparse:
            rows, unmatched = _split_by_bloom_filter(
                rows, keys, right.select(*right_names.values()), n_rows
            )
        n_salts = shuffle_partitions(rows.sparkSession)
        hot_key_hashes = _find_hot_key_hashes(rows, keys, n_salts)

        def when_hot_key(key_cols: Sequence[str], value: Column | int) -> Column:
            return F.when(F.xxhash64(*key_cols).isin(hot_key_hashes), value).otherwise(
                0
            )

        rows = rows.withColumn(
            salt_col, when_hot_key(keys, F.pmod(_row_hash(rows), n_salts))
        )
        salt_values = F.sequence(
            F.lit(0), when_hot_key(list(right_names.values()), n_salts - 1)
        )
        right_names[salt_col] = unique_column_name(rows, "right_salt")
        right = right.withColumn(right_names[salt_col], F.explode(salt_values))
    join_conditions = [
        F.col(left).eqNullSafe(F.col(name)) for left, name in right_names.items()
    ]
    joined = rows.join(right, join_conditions, how).drop(
        salt_col, *right_names.values()
    )
    if arrange and not can_broadcast:
        joined = arrange(joined)
    if unmatched is not None and how in ("left", "left_anti"):
        return union_tables(joined, unmatched)
    return joined


def split_by_sparse_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    arrange: Arrange | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return (matched, unmatched) rows by a sparse join to ``keys_df``, which needs unique keys."""
    flag_col = unique_column_name(rows, "listed")
    flags = keys_df.select(*keys, F.lit(True).alias(flag_col))
    flagged = join_lookup(rows, flags, keys, "left", sparse=True, arrange=arrange)
    return flagged.filter(F.isnotnull(flag_col)).drop(flag_col), flagged.filter(
        F.isnull(flag_col)
    ).drop(flag_col)


def split_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    arrange: Arrange | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into (matched, unmatched) by a null-safe key lookup in ``keys_df``.

    A large ``keys_df`` is first compared with just the key columns of ``rows``. Full rows are then
    shuffled only for the side of the split that has fewer keys.
    """
    keys_df = keys_df.select(
        *(F.col(name).cast(rows.schema[name].dataType) for name in keys)
    )
    if (
        keys_df.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()[0]
        <= BROADCAST_ROWS
    ):
        return split_by_sparse_keys(rows, keys_df.distinct(), keys, arrange)
    side_col = unique_column_name(rows, "side")
    all_keys = union_tables(
        rows.select(*keys, F.lit(1).alias(side_col)),
        keys_df.withColumn(side_col, F.lit(2)),
    )
    key_sides, n_keys, _ = materialize_with_size(
        all_keys.groupBy(*keys)
        .agg(F.bit_or(side_col).alias(side_col))
        .filter(F.col(side_col) != 2)
    )
    unmatched_keys = key_sides.filter(F.col(side_col) == 1)
    if 2 * unmatched_keys.count() < n_keys:
        return split_by_sparse_keys(rows, unmatched_keys, keys, arrange)[::-1]
    return split_by_sparse_keys(
        rows, key_sides.filter(F.col(side_col) != 1), keys, arrange
    )


def _split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], keys_df: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys_df`` and definite non-matches.

    Each key sets three bits in one word. The words form a table small enough to broadcast.
    """
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    n_words = min(n_keys // 4 + 1, FILTER_WORDS)

    def get_index_and_mask(key_cols: Sequence[str]) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*key_cols)
        mask = F.lit(0)
        one = F.lit(1).cast("long")
        for shift in (0, 6, 12):
            position = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(F.call_function("shiftleft", one, position))
        return F.pmod(F.shiftright(key_hash, 18), n_words), mask

    index, mask = get_index_and_mask(keys_df.columns)
    bloom_filter = keys_df.groupBy(index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    index, mask = get_index_and_mask(keys)
    probed = rows.join(
        F.broadcast(materialize(bloom_filter)), index == F.col(word_col), "left"
    )
    may_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    candidates = materialize(probed.filter(may_match).drop(word_col, bits_col))
    return candidates, probed.filter(~may_match).drop(word_col, bits_col)


def _row_hash(rows: DataFrame) -> Column:
    """Return a row hash for salting that, unlike a random number, is stable across task retries.

    The column values distribute rows from the same partition, and the input partition ID
    distributes duplicates.
    """
    hashable_cols = [
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return F.hash(F.spark_partition_id(), *hashable_cols)


def _find_hot_key_hashes(
    rows: DataFrame, keys: Sequence[str], n_tasks: int
) -> list[int]:
    """Return hashes of keys exceeding one task's share of a sample (fewer than ``n_tasks``)."""
    sample = rows.select(F.xxhash64(*keys).alias("hash")).sample(
        SAMPLE_FRACTION, seed=0
    )
    # The first row is the rollup's grand total.
    top_counts = (
        sample.rollup("hash").count().orderBy(F.desc("count"), "hash").take(n_tasks + 1)
    )
    return [
        row["hash"]
        for row in top_counts[1:]
        if row["count"] * n_tasks > top_counts[0]["count"]
    ]
