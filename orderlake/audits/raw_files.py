"""Audits for duplicate rows and shared orders across files in the raw zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import fingerprint
from orderlake.operators import cleaning
from orderlake.operators.cleaning import RULES, Rule
from orderlake.operators.components import connected_components
from orderlake.operators.joins import join_lookup
from orderlake.schema import SALES_COLUMNS
from orderlake.session import shuffle_partitions
from orderlake.sources.workspace import materialize

# Approximate number of files along each side of a tile in a file set's self-join.
_FILES_PER_TILE = 500


def find_overlapping_files(
    raw_df: DataFrame, rules: Sequence[Rule] = RULES, tile_files: int = _FILES_PER_TILE
) -> DataFrame:
    """Return file pairs that share valid rows, with the overlap as a fraction of the smaller file.

    Rows are grouped by the exact set of files they appear in. Pairs are generated once per file
    set and weighted by its row count, rather than once per row, so the pairing cost for a file
    sent a hundred times is bounded by the number of pairs in the result.
    """
    valid_df = cleaning.drop_invalid(
        raw_df.select(*SALES_COLUMNS, "source_file"), rules
    )
    row_hash = fingerprint(valid_df.select(*SALES_COLUMNS).schema)
    row_files_df = materialize(
        valid_df.select(row_hash.alias("row"), "source_file").distinct()
    )
    row_counts_df = materialize(row_files_df.groupBy("source_file").count())
    return (
        _file_pairs(materialize(_file_set_members(row_files_df)), tile_files)
        .groupBy("file_a", "file_b")
        .agg(F.sum("rows").alias("shared_rows"))
        .join(row_counts_df.toDF("file_a", "rows_a"), "file_a")
        .join(row_counts_df.toDF("file_b", "rows_b"), "file_b")
        .select("file_a", "file_b", "rows_a", "rows_b", "shared_rows")
        .withColumn("containment", F.col("shared_rows") / F.least("rows_a", "rows_b"))
    )


def _file_set_members(row_files_df: DataFrame) -> DataFrame:
    """Return each ``source_file`` of each file set, with the set's ``files`` and ``rows`` counts.

    The set key (``circle``) consists of sums over the SHA-256 digests of the file names, so it is
    order-independent and avoids collecting the names. Joining on one representative row then
    recovers the set's files.
    """
    digest = F.sha2("source_file", 256)
    chunks = (
        F.conv(digest.substr(start, 8), 16, 10).cast("long")
        for start in range(1, 64, 8)
    )
    file_sets_df = (
        row_files_df.groupBy("row")
        .agg(F.count("*").alias("files"), F.struct(*map(F.sum, chunks)).alias("circle"))
        .filter("files > 1")
        .groupBy("circle", "files")
        .agg(F.count("*").alias("rows"), F.min("row").alias("row"))
    )
    return join_lookup(row_files_df, file_sets_df, ["row"]).drop("row")


def _file_pairs(members_df: DataFrame, tile_files: int) -> DataFrame:
    """Self-join each file set to list its pairs, splitting large sets into tiles to limit skew."""
    tiles_per_side = F.ceil(F.col("files") / tile_files)
    salt = F.pmod(F.xxhash64("source_file"), tiles_per_side)
    all_salts = F.explode(F.sequence(F.lit(0), tiles_per_side - 1))
    join_keys = ["circle", "across", "down"]
    file = F.col("source_file")
    left_df = members_df.select(
        "circle",
        "rows",
        salt.alias("across"),
        all_salts.alias("down"),
        file.alias("file_a"),
    )
    right_df = members_df.select(
        "circle", all_salts.alias("across"), salt.alias("down"), file.alias("file_b")
    )
    # The join output is far larger than its input, so parallelism must not depend on input size.
    num_partitions = shuffle_partitions(members_df.sparkSession)
    return (
        left_df.repartition(num_partitions, *join_keys)
        .join(right_df.repartition(num_partitions, *join_keys), join_keys)
        .filter("file_a < file_b")
    )


def linked_file_groups(raw_df: DataFrame) -> DataFrame:
    """Group files that share orders, directly or transitively, into connected components.

    Each group is identified by its minimum file name. An order's files are linked only to its
    minimum file name, which connects them all without generating every pair.
    """
    order_files_df = materialize(raw_df.select("order_id", "source_file").distinct())
    orders_df = materialize(
        order_files_df.dropna()
        .groupBy("order_id")
        .agg(F.min("source_file").alias("first_file"), F.count("*").alias("files"))
    )
    edges_df = join_lookup(
        order_files_df, orders_df.filter("files > 1"), ["order_id"]
    ).select(F.col("source_file").alias("a"), F.col("first_file").alias("b"))
    components_df = connected_components(edges_df).toDF("source_file", "component")
    files_df = materialize(
        order_files_df.select("source_file", F.lit(0).alias("orders"))
        .union(orders_df.select("first_file", F.lit(1)))
        .groupBy("source_file")
        .agg(F.sum("orders").alias("orders"))
        .join(components_df, "source_file", "left")
        .withColumn("component", F.coalesce("component", "source_file"))
    )
    groups_df = files_df.groupBy("component").agg(
        F.min("source_file").alias("group_file"),
        F.count("*").alias("group_size"),
        F.sum("orders").alias("group_orders"),
    )
    return join_lookup(files_df, groups_df, ["component"]).drop("component", "orders")
