"""Interleave sources so that every range of the corpus matches their target weights.

This is Pfair scheduling (after Baruah et al., 1996). Each source's documents are shuffled and split
into blocks. Block k of a source with weight w is released at slot floor(k / w) with deadline
ceil((k + 1) / w), and each slot goes to the released block with the earliest deadline. After any
number t of slots, each source's block count differs from w * t by less than one.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from types import EllipsisType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import lookup
from orderlake.llm.pfair import assign_slots, build_schedule
from orderlake.operators.joins import join_lookup
from orderlake.session import shuffle_partitions
from orderlake.sources.workspace import materialize

BLOCK_DOCS = 8

# Sentinel key for the weight shared by all unlisted sources. None is the key of the null source.
OTHERS = ...

Weights = Mapping[str | None | EllipsisType, float]


def mix_sources(
    docs: DataFrame, weights: Weights, block_docs: int = BLOCK_DOCS, seed: int = 0
) -> DataFrame:
    """Schedule every row of ``docs`` by the relative ``weights`` of its ``source``.

    Adds ``target_share``, the row's ``block`` within its source, that block's ``release``,
    ``deadline`` and ``slot``, and the row's ``position``, which is unique and defines the training
    order. The mix ends when a source has no block left to release; ``in_mix`` flags the rows before
    that. Later rows continue in the same order, with the slots of exhausted sources left empty.

    A row whose source has no positive weight has null in the new columns and isn't in the mix. Rows
    within a source are ordered by a hash of ``doc_id`` and ``seed``, so the order doesn't depend on
    partitioning. Rows with equal or null ids are adjacent in that order. The text isn't inspected.

    Sources pooled under ``OTHERS`` share their blocks and ``target_share`` as well as the weight,
    and each of them is spread evenly over those blocks.
    """
    if block_docs < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Blocks can't be empty, nor weights negative or infinite")
    weighted = (source for source in weights if weights[source] > 0)
    sources = sorted(
        weighted, key=lambda source: (source is OTHERS, source is None, source)
    )
    quotas = _weights_to_quotas([weights[source] for source in sources])
    period = sum(quotas)

    lane_ids = {source: -1 for source in weights} | {
        source: i for i, source in enumerate(sources)
    }
    others_lane = lane_ids.pop(OTHERS, -1)
    null_lane = F.when(F.col("source").isNull(), lane_ids.pop(None, others_lane))
    lane = F.coalesce(null_lane, lookup(lane_ids, F.col("source")), F.lit(others_lane))
    sort_key = F.xxhash64(F.lit(seed), "doc_id").alias("ticket")
    df = docs.select(F.struct("*").alias("row"), "source", lane.alias("lane"), sort_key)
    if others_lane >= 0:
        is_pooled = F.col("lane") == others_lane
        df = df.filter(~is_pooled).union(
            _interleave_sources(df.filter(is_pooled), seed)
        )
    ranked, counts = _rank_within_groups(df, "lane")
    lane_sizes = dict(counts.collect())

    block_counts = [
        -(-lane_sizes.get(lane, 0) // block_docs) for lane in range(len(sources))
    ]
    end_slot = min(
        (n * period // quota for n, quota in zip(block_counts, quotas)), default=0
    )

    # The schedule repeats after one cycle, and the blocks may run out before the first cycle ends.
    job_counts = [min(n, quota) for n, quota in zip(block_counts, quotas)]
    n_slots = max(
        (-(-n * period // quota) for n, quota in zip(job_counts, quotas)), default=0
    )
    first_cycle = build_schedule(docs.sparkSession, quotas, job_counts, n_slots)
    with_blocks = (
        ranked.withColumn(
            "turns", F.get(F.lit(job_counts).cast("array<long>"), F.col("lane"))
        )
        .withColumn("block", F.expr(f"rank div {block_docs}"))
        .withColumn("turn", F.col("block") % F.col("turns"))
    )
    shares = F.lit([quota / period for quota in quotas]).cast("array<double>")
    cycle_start = F.expr(f"block div turns * {n_slots}")
    slot = cycle_start + F.col("slot")
    new_columns = {
        "target_share": F.get(shares, F.col("lane")),
        "block": F.when(F.col("turns").isNotNull(), F.col("block")),
        "release": cycle_start + F.col("release"),
        "deadline": cycle_start + F.col("deadline"),
        "slot": slot,
        "position": slot * block_docs + F.col("rank") % block_docs,
        "in_mix": F.coalesce(slot < end_slot, F.lit(False)),
    }
    return join_lookup(with_blocks, first_cycle, ["lane", "turn"], "left").select(
        *(F.col("row")[name].alias(name) for name in docs.drop(*new_columns).columns),
        *(column.alias(name) for name, column in new_columns.items()),
    )


def compute_capped_weights(
    docs: DataFrame,
    max_share: float,
    block_docs: int = BLOCK_DOCS,
    min_share: float = 0.001,
) -> Weights:
    """Return the weights that maximise the mix's length with no source above ``max_share``.

    The cap is a share of the mix's rows and applies to each source, including the null source. It
    is never below twice an equal share or one block. Smaller sources are included in full and are
    exhausted together. Those of them with under ``min_share`` of the rows, or with a null name, are
    pooled as ``OTHERS``. This bounds the number of weights without dropping rows, since the pool
    has no cap.
    """
    counts = materialize(docs.groupBy("source").count())
    # With n rows there are fewer than sqrt(2n) distinct source sizes, so this is safe to collect.
    size_histogram = dict(
        counts.groupBy(F.col("count").alias("size")).count().collect()
    )
    max_size = max(size_histogram, default=0)
    share_cap = max(
        Fraction(str(max_share)), Fraction(2, max(sum(size_histogram.values()), 1))
    )

    def count_rows(limit: int) -> int:
        return sum(
            min(size, limit) * n_sources for size, n_sources in size_histogram.items()
        )

    def exceeds_share(limit: int) -> bool:
        return min(limit, max_size) > share_cap * count_rows(limit)

    limits = range(block_docs, max_size + block_docs, block_docs)
    cap = max(bisect_left(limits, True, key=exceeds_share), 1) * block_docs
    total = count_rows(max_size)
    is_frequent = F.col("source").isNotNull() & (F.col("count") >= min_share * total)
    unpooled_sizes = dict(counts.filter(is_frequent | (F.col("count") > cap)).collect())
    capped_sizes = {source: min(size, cap) for source, size in unpooled_sizes.items()}
    capped_sizes[OTHERS] = total - sum(unpooled_sizes.values())
    return {
        source: -(-size // block_docs) for source, size in capped_sizes.items() if size
    }


def pfair_cycle(quotas: Sequence[int]) -> list[list[int]]:
    """Return the slots of each source's blocks in one cycle, after which the schedule repeats.

    Deadline ties are broken by the lowest source index.
    """
    slots: list[list[int]] = [[] for _ in quotas]
    for slot, _, source, _ in assign_slots(quotas, range(sum(quotas)), []):
        slots[source].append(slot)
    return slots


def _weights_to_quotas(weights: Sequence[float]) -> list[int]:
    """Convert ``weights``, read as exact decimals, to proportional block counts per cycle."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    quotas = [int(weight * scale) for weight in exact_weights]
    divisor = math.gcd(*quotas)
    return [quota // divisor for quota in quotas]


def _interleave_sources(df: DataFrame, seed: int) -> DataFrame:
    """Recompute the ``ticket`` sort key so that each ``source`` is spread evenly over the order.

    Row k of a source with n rows gets a relative position between k / n and (k + 1) / n. Its offset
    in that interval is a hash of the source, so that sources of equal size don't cluster.
    """
    phase = F.xxhash64(F.lit(seed), "source") / 2.0**64 + 0.5
    position = (F.col("rank") + phase) / F.col("size")
    ranked, _ = _rank_within_groups(df, "source")
    return ranked.withColumn("ticket", F.floor((position - 0.5) * 2.0**63)).select(
        df.columns
    )


def _rank_within_groups(df: DataFrame, group_col: str) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with each row's group ``size`` and zero-based ``rank``, and the group sizes.

    Groups are bucketed by the leading bits of ``ticket``, so a skewed group is ranked across all
    tasks. A row's rank is its index by ``ticket`` in its bucket plus the size of earlier buckets.
    """
    leading_bits = shuffle_partitions(df.sparkSession).bit_length() + 2
    keys = [group_col, "bucket"]
    window = Window.partitionBy(group_col)
    df = df.withColumn("bucket", F.shiftright("ticket", 64 - leading_bits))
    counts = materialize(df.groupBy(*keys).count())
    offset = F.sum("count").over(window.orderBy("bucket")) - F.col("count")
    offsets = counts.select(
        *keys, offset.alias("before"), F.sum("count").over(window).alias("size")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy("ticket", "source")
    )
    ranked = join_lookup(df, offsets, keys).withColumn(
        "rank", F.col("before") + row_number - 1
    )
    return ranked, counts.groupBy(group_col).sum("count")
