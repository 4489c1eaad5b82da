"""Link 64-bit fingerprints that differ in few bits, by probing an index of their partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.pigeonhole import (
    BITS,
    CANDIDATE_COST,
    HISTOGRAM_BITS,
    MAX_THRESHOLD,
    Partition,
    allocate_thresholds,
    hamming_ball_size,
    flip_masks,
    group_correlated_bits,
    histogram_cells,
    bit_mask,
    partition_count,
)
from orderlake.operators.joins import join_lookup
from orderlake.sources.workspace import materialize

MAX_DISTANCE = 6
BUCKET_COLUMNS = ["partition", "key"]

# The tasks' statistics are added up in this many lots before they are collected.
LOTS = 8


def hamming_links(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int | None = None
) -> DataFrame:
    """Links from ``a`` to ``b`` that connect whatever lies within ``max_distance`` bits.

    ``fingerprints`` has each ``fingerprint`` once and is read several times. Each is filed under
    its bits in every partition, and probes the buckets within its own thresholds. Candidates are
    verified inside the join.

    No bucket of over ``bucket_limit`` entries is searched that way. The fingerprints that would
    probe one are linked through their midpoints instead, which is exact and takes linear work. By
    default the limit is where that becomes cheaper.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    if bucket_limit is None:
        midpoints = hamming_ball_size(BITS, (max_distance + 1) // 2)
        bucket_limit = round(midpoints / CANDIDATE_COST)

    fingerprints = fingerprints.select("fingerprint")
    partitions = plan_partitions(fingerprints, max_distance)
    index = fingerprints.select(
        "*", F.posexplode(_bucket_keys(partitions)).alias(*BUCKET_COLUMNS)
    )
    probes = _generate_probes(fingerprints, partitions, max_distance)

    sizes = index.groupBy(*BUCKET_COLUMNS).count()
    crowded = materialize(
        sizes.filter(F.col("count") > bucket_limit).select(*BUCKET_COLUMNS)
    )
    if crowded.isEmpty():
        return _find_verified_pairs(probes, index, max_distance)

    # A fingerprint that meets no crowd finds all its neighbours, those in a crowd too.
    in_crowds = materialize(
        join_lookup(probes, crowded, BUCKET_COLUMNS, "left_semi")
        .select("fingerprint")
        .distinct()
    )
    return _find_verified_pairs(
        join_lookup(probes, in_crowds, ["fingerprint"], "left_anti"),
        join_lookup(index, crowded, BUCKET_COLUMNS, "left_anti"),
        max_distance,
    ).union(_link_via_midpoints(in_crowds, max_distance))


def plan_partitions(fingerprints: DataFrame, max_distance: int) -> list[Partition]:
    """Group the bits by their correlation, and count all fingerprints' values in each group."""

    def count_bit_pairs(values: np.ndarray) -> np.ndarray:
        bits = (values[:, None] >> np.arange(BITS) & 1).astype(float)
        return bits.T @ bits

    n_values = fingerprints.count()
    groups = group_correlated_bits(
        _summed(fingerprints, count_bit_pairs) / max(n_values, 1),
        partition_count(n_values, max_distance),
    )

    def count_cells(values: np.ndarray) -> np.ndarray:
        counts = np.zeros(
            (len(groups), -(-len(groups[0]) // HISTOGRAM_BITS), 2**HISTOGRAM_BITS)
        )
        for histograms, bits in zip(counts, groups):
            for histogram, cells in zip(histograms, histogram_cells(values, bits)):
                np.add.at(histogram, cells, 1)
        return counts

    return list(map(Partition, groups, _summed(fingerprints, count_cells)))


def _summed(
    fingerprints: DataFrame, count: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """The sum over all batches of fingerprints of ``count``, an array of a fixed shape."""
    zeros = count(np.empty(0, np.int64))

    def as_row(counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"counts": [counts.ravel()]})

    def total(rows: pa.RecordBatch) -> np.ndarray:
        return rows.column(0).flatten().to_numpy().reshape(-1, *zeros.shape).sum(axis=0)

    def count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield as_row(
            sum((count(batch.column(0).to_numpy()) for batch in batches), zeros)
        )

    def add_lot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield as_row(sum(map(total, batches), zeros))

    schema = "counts array<double>"
    lots = (
        fingerprints.mapInArrow(count_task, schema)
        .repartition(LOTS)
        .mapInArrow(add_lot, schema)
    )
    return sum(map(total, lots.toArrow().to_batches()), zeros)


def _bucket_keys(partitions: Sequence[Partition]) -> Column:
    """A fingerprint's bits in each partition."""
    masks = [F.lit(bit_mask(partition.bits)).cast("long") for partition in partitions]
    return F.array(*(F.col("fingerprint").bitwiseAND(bits) for bits in masks))


def _generate_probes(
    fingerprints: DataFrame, partitions: list[Partition], max_distance: int
) -> DataFrame:
    """Each ``fingerprint`` with every bucket that lies within its threshold for the partition."""

    @F.arrow_udf("array<long>")
    def thresholds(values: pa.Array) -> pa.Array:
        costs = [partition.costs(values.to_numpy()) for partition in partitions]
        allocated = allocate_thresholds(costs, max_distance)
        return pa.FixedSizeListArray.from_arrays(
            allocated.ravel(), len(partitions)
        ).cast(pa.list_(pa.int64()))

    # A few thousand rows at most, whatever the data.
    balls = [
        {"partition": number, "threshold": threshold, "flip": flip}
        for number, partition in enumerate(partitions)
        for threshold in range(MAX_THRESHOLD + 1)
        for distance in range(threshold + 1)
        for flip in flip_masks(partition.bits, distance)
    ]
    offsets = fingerprints.sparkSession.createDataFrame(pa.Table.from_pylist(balls))
    key = _bucket_keys(partitions)[F.col("partition")].bitwiseXOR(F.col("flip"))
    return (
        fingerprints.select(
            "*",
            F.posexplode_outer(thresholds("fingerprint")).alias(
                "partition", "threshold"
            ),
        )
        .join(F.broadcast(offsets), ["partition", "threshold"])
        .select("fingerprint", "partition", key.alias("key"))
    )


def _find_verified_pairs(
    probes: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (
        probes.withColumnRenamed("fingerprint", "a")
        .join(index.withColumnRenamed("fingerprint", "b").hint("merge"), BUCKET_COLUMNS)
        .filter(distance.between(1, max_distance))
        .select("a", "b")
    )


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Two values are close exactly if some third lies within half the distance of both.

    All fingerprints around a midpoint are linked to one of them, and only so many can be around it.
    """
    near = max_distance // 2
    far = (max_distance + 1) // 2
    ball = [
        flip
        for distance in range(far + 1)
        for flip in flip_masks(range(BITS), distance)
    ]
    hub = F.min(F.when(F.bit_count("flip") <= near, F.col("fingerprint")))
    around = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    return (
        fingerprints.withColumn("flip", F.explode(F.lit(np.array(ball, np.int64))))
        .select(F.col("fingerprint").alias("a"), hub.over(around).alias("b"))
        .filter("a != b")
    )
