"""Multivariate anomaly scores for order lines, to catch what fixed rules miss."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import clamp
from orderlake.functions.labels import fold_label
from orderlake.operators.combine import union_tables
from orderlake.operators.joins import join_lookup
from orderlake.sources.workspace import materialize

# At this many lines, a peer group's own percentiles and the global ones are weighted equally.
_PEER_CREDIBILITY_COUNT = 15

# Baselines are computed from frequency counts of signal values rounded to this many decimals.
_DECIMALS = 2

# Floor on the standard deviation, so a near-constant signal doesn't dominate the score.
_MIN_SPREAD = 0.05

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_DECILE_RANGE = 2.563

# Z-scores are clipped to this bound when estimating correlations, so outliers don't distort them.
_TYPICAL = 3.0


def add_anomaly_scores(processed: DataFrame) -> DataFrame:
    """Add ``unusual_score`` and the ``main_signal`` behind it to every line.

    Each signal is converted to a robust z-score within the line's peer group: its region for
    delivery time, its category for the rest. Revenue is measured relative to the value expected
    from quantity, price and discount. The score is the Mahalanobis distance of these z-scores,
    so rare combinations of individually plausible values also stand out. Typical lines score
    about 2, and a score above 5 is worth reviewing.
    """
    discount = clamp("discount", -1e3, 1e3)
    expected_revenue = (
        F.col("quantity") * clamp("unit_price", 0.0, 1e15) * (1 - discount)
    )
    category_signals = {
        "quantity": _signed_log_scale(F.col("quantity")),
        "unit_price": F.log(clamp("unit_price", 1e-6, 1e15)),
        "discount": discount,
        "revenue": _signed_log_scale(F.col("revenue"))
        - _signed_log_scale(expected_revenue),
    }
    region_signals = {"delivery_days": _signed_log_scale(F.col("delivery_days"))}
    df = processed
    for group_col, signals in (
        ("product_category", category_signals),
        ("region", region_signals),
    ):
        df = _with_deviations(
            df, _norms(processed, group_col, signals), group_col, signals
        )

    z_scores = {name: F.col(f"_{name}") for name in category_signals | region_signals}
    top_signal = F.greatest(
        *(
            F.struct(F.abs(value), F.lit(name).alias("name"))
            for name, value in z_scores.items()
        )
    )
    return df.select(
        *processed.columns,
        F.round(_mahalanobis(df, list(z_scores.values())), 4).alias("unusual_score"),
        top_signal["name"].alias("main_signal"),
    )


def _signed_log_scale(value: Column) -> Column:
    """Apply asinh, which is logarithmic for large values but also handles zero and negatives."""
    return F.asinh(clamp(value.cast("double"), -1e6, 1e15))


def _norms(
    processed: DataFrame, group_col: str, signals: Mapping[str, Column]
) -> DataFrame:
    """Compute each signal's p10, p50 and p90 per peer group, and globally under a null key."""
    rounded = (F.round(value, _DECIMALS).alias(name) for name, value in signals.items())
    counts = materialize(
        processed.select(fold_label(group_col).alias("_peers"), *rounded)
        .unpivot("_peers", list(signals), "signal", "value")
        .groupBy("_peers", "signal", "value")
        .count()
    )
    global_counts = counts.groupBy("signal", "value").agg(F.sum("count").alias("count"))

    def compute_percentiles(name: str) -> Column:
        values = F.when(F.col("signal") == name, F.col("value"))
        return F.percentile(values, [0.1, 0.5, 0.9], F.col("count")).alias(name)

    line_count = (F.sum("count") / len(signals)).alias("lines")
    return materialize(
        union_tables(counts.dropna(subset="_peers"), global_counts)
        .groupBy("_peers")
        .agg(F.struct(line_count, *map(compute_percentiles, signals)).alias("_norms"))
    )


def _with_deviations(
    df: DataFrame, baselines: DataFrame, group_col: str, signals: Mapping[str, Column]
) -> DataFrame:
    group_stats = F.col("_norms")
    global_stats = baselines.filter(F.isnull("_peers")).select("_norms.*").first()
    credibility = group_stats["lines"] / (
        group_stats["lines"] + _PEER_CREDIBILITY_COUNT
    )

    def compute_z_score(name: str, value: Column) -> Column:
        p10, p50, p90 = (
            prior
            + F.coalesce(credibility * (group_stats[name][index] - prior), F.lit(0.0))
            for index, prior in enumerate(
                global_stats[name] if global_stats else [0.0] * 3
            )
        )
        return (value - p50) / F.greatest(
            (p90 - p10) / _DECILE_RANGE, F.lit(_MIN_SPREAD)
        )

    return (
        join_lookup(
            df.withColumn("_peers", fold_label(group_col)),
            baselines,
            ["_peers"],
            "left",
        )
        .withColumns(
            {
                f"_{name}": compute_z_score(name, value)
                for name, value in signals.items()
            }
        )
        .drop("_peers", "_norms")
    )


def _mahalanobis(df: DataFrame, z_scores: list[Column]) -> Column:
    """Return the Mahalanobis distance: the Euclidean norm of the decorrelated z-scores."""
    clipped = [clamp(z_score, -_TYPICAL, _TYPICAL) for z_score in z_scores]
    pairs = list(combinations(range(len(clipped)), 2))
    pair_correlations = df.agg(
        *(
            F.try_divide(
                F.covar_pop(clipped[i], clipped[j]),
                F.stddev_pop(clipped[i]) * F.stddev_pop(clipped[j]),
            )
            for i, j in pairs
        )
    ).first()
    # Shrinking the correlations slightly keeps the matrix invertible.
    correlations = np.eye(len(clipped))
    for (i, j), correlation in zip(pairs, pair_correlations, strict=True):
        correlations[i, j] = correlations[j, i] = 0.9 * (correlation or 0.0)
    whitening = np.linalg.inv(np.linalg.cholesky(correlations))
    whitened = (
        sum(
            z_score * weight
            for z_score, weight in zip(z_scores, row, strict=True)
            if weight
        )
        for row in whitening.tolist()
    )
    return F.sqrt(sum(F.pow(component, 2) for component in whitened))
