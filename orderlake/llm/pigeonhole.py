"""Plan a Hamming search using the general pigeonhole principle (after Qin et al., 2018).

Split 64 bits into m partitions, with thresholds of at least -1 that sum to d - m + 1. Two values
within Hamming distance d are then within the threshold of at least one partition. Any such
allocation is valid, so each value can use the one that produces the fewest candidates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np

BITS = 64
MAX_THRESHOLD = 2

# Candidates are estimated from exact histograms over this many bits of a partition at a time.
HISTOGRAM_BITS = 11

# Cost of verifying a candidate, relative to shuffling one probe or index entry.
CANDIDATE_COST = 0.02


@dataclass(frozen=True)
class Partition:
    """A group of bit positions, with a histogram of all values for each chunk of those bits."""

    bits: tuple[int, ...]
    histograms: np.ndarray

    def candidates(self, values: np.ndarray) -> np.ndarray:
        """Estimate the number of candidates for each threshold (from 0) and each value."""
        total = max(self.histograms[0].sum(), 1)
        distances = range(MAX_THRESHOLD + 1)
        distance_pmf = [
            np.full(len(values), float(distance == 0)) for distance in distances
        ]
        for histogram, bins in zip(self.histograms, histogram_cells(values, self.bits)):
            counts = [
                sum(
                    histogram[bins ^ mask]
                    for mask in flip_masks(range(HISTOGRAM_BITS), distance)
                )
                for distance in distances
            ]
            distance_pmf = [
                sum(distance_pmf[d - k] * counts[k] for k in range(d + 1)) / total
                for d in distances
            ]
        return total * np.cumsum(distance_pmf, axis=0)

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Estimate the probe and verification cost for each threshold (from -1) and each value."""
        probes = [
            [hamming_ball_size(len(self.bits), radius)]
            for radius in range(MAX_THRESHOLD + 1)
        ]
        return np.vstack(
            [np.zeros(len(values)), probes + CANDIDATE_COST * self.candidates(values)]
        )


def bit_mask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with only ``bits`` set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def flip_masks(bits: Sequence[int], distance: int) -> list[int]:
    """Return every mask with exactly ``distance`` of the given ``bits`` set."""
    return [bit_mask(subset) for subset in combinations(bits, distance)]


def hamming_ball_size(width: int, radius: int) -> int:
    """Count the ``width``-bit values within Hamming distance ``radius`` of a given value."""
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def histogram_cells(values: np.ndarray, bits: Sequence[int]) -> list[np.ndarray]:
    """Return each value's histogram bin index for each chunk of ``bits``."""
    return [
        sum((values >> bit & 1) << shift for shift, bit in enumerate(chunk))
        for chunk in batched(bits, HISTOGRAM_BITS)
    ]


def partition_count(n_values: int, max_distance: int) -> int:
    """Return the lowest-cost partition count. More values favour fewer, wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        allocations = np.array_split(range(max_distance + 1), n_partitions)
        n_probes = sum(
            hamming_ball_size(width, len(units) - 1) for units in allocations
        )
        return n_partitions + n_probes * (1 + CANDIDATE_COST * n_values / 2**width)

    min_partitions = math.ceil((max_distance + 1) / (MAX_THRESHOLD + 1))
    return min(range(min_partitions, max_distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_partitions: int
) -> list[tuple[int, ...]]:
    """Split the bit positions into evenly sized partitions, grouping correlated bits together.

    ``cooccurrence[i, j]`` is the fraction of values with both bits i and j set. Skewed or
    correlated bits discriminate poorly between values. Grouping them keeps the other partitions
    selective, and threshold allocation can then avoid the unselective one.
    """
    bit_rates = np.diag(cooccurrence)
    # Correlation centred on 0.5, the rate at which a bit is most informative.
    correlation = np.abs(1 - 2 * (bit_rates[:, None] + bit_rates - 2 * cooccurrence))
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(BITS)), []
    for split in np.array_split(range(BITS), n_partitions):
        selected: list[int] = []
        for _ in split:
            affinity = correlation[np.ix_(unassigned, selected or unassigned)].sum(
                axis=1
            )
            selected.append(unassigned.pop(int(np.argmax(affinity))))
        partitions.append(tuple(selected))
    return partitions


def allocate_thresholds(costs: Sequence[np.ndarray], max_distance: int) -> np.ndarray:
    """Find the thresholds that minimise each value's total cost, using dynamic programming.

    ``costs`` has one table per partition, as returned by ``Partition.costs``. A threshold of t uses
    t + 1 units, and the units across all partitions must sum to ``max_distance + 1``.
    """
    budget = max_distance + 1
    n_values = costs[0].shape[1]
    min_costs = np.full((budget + 1, n_values), np.inf)
    min_costs[0] = 0
    backpointers = []
    for cost_table in costs:
        total_costs = np.full((len(cost_table), budget + 1, n_values), np.inf)
        for units, cost in enumerate(cost_table[: budget + 1]):
            total_costs[units, units:] = min_costs[: budget + 1 - units] + cost
        backpointers.append(total_costs.argmin(axis=0))
        min_costs = total_costs.min(axis=0)

    remaining = np.full(n_values, budget)
    thresholds = []
    for best_units in reversed(backpointers):
        units = best_units[remaining, np.arange(n_values)]
        thresholds.append(units - 1)
        remaining = remaining - units
    return np.stack(thresholds[::-1], axis=1)
