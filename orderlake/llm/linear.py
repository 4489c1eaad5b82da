"""Linear models over hashed text features: sample, fit with numpy, and score every row."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import add_columns, lists_by_row
from orderlake.sources.workspace import materialize

DIMENSIONS = 2**24


@dataclass(frozen=True)
class SampleSize:
    """Maximum row count and total character count for a training sample."""

    rows: int = 20_000
    chars: int = 32_000_000


@dataclass(frozen=True)
class Features:
    """A sparse feature matrix in COO format, with one row per text and entries sorted by row."""

    n_rows: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def summed(
        cls, n_rows: int, *entries: tuple[np.ndarray, np.ndarray, np.ndarray]
    ) -> Features:
        """Build a matrix from ``(row, column, value)`` entries, summing duplicate coordinates."""
        row, column, value = map(np.concatenate, zip(*entries))
        flat_indices, inverse = np.unique(
            row * DIMENSIONS + column, return_inverse=True
        )
        return cls(
            n_rows, *np.divmod(flat_indices, DIMENSIONS), np.bincount(inverse, value)
        )

    def restricted(self, columns: np.ndarray) -> Features:
        """Select the given ``columns``, reindexed by their positions in that array."""
        indices = pc.index_in(self.column, pa.array(columns)).fill_null(-1).to_numpy()
        mask = indices >= 0
        return Features(self.n_rows, self.row[mask], indices[mask], self.value[mask])

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.n_rows)

    def gradient(self, margin_grad: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the weight gradient, with the bias last, given per-row margin gradients."""
        weight_grad = np.bincount(
            self.column, self.value * margin_grad[self.row], n_columns
        )
        return np.append(weight_grad, margin_grad.sum())


Featurizer = Callable[[pa.StringArray], Features]


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier over selected feature ``columns``. The last weight is the bias."""

    featurize: Featurizer
    columns: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` in [0, 1] for each full ``text``, and ``predicted`` (1 if >= 0.5)."""
        featurize = self.featurize
        columns = self.columns
        weights = self.weights

        def score_batch(texts: pa.StringArray) -> dict[str, np.ndarray]:
            return {
                "score": predict_probabilities(
                    featurize(texts).restricted(columns), weights
                )
            }

        scored = add_columns(docs, "score double", score_batch, "text")
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def predict_probabilities(features: Features, weights: np.ndarray) -> np.ndarray:
    """Return the sigmoid of each row's margin."""
    return sigmoid(features.times(weights) + weights[-1])


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def hash_features(names: Iterable[str], seed: int) -> np.ndarray:
    """Hash feature names to column indices. Use a different ``seed`` per feature namespace."""
    digests = map(xxhash.xxh32_intdigest, map(str.encode, names), repeat(seed))
    return np.fromiter(digests, np.int64) % DIMENSIONS


def minimize_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    x0: np.ndarray,
    n_steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Minimize an objective with Adam, starting at ``x0``, with linear learning rate decay."""
    weights = x0.copy()
    mean = np.zeros_like(x0)
    mean_sq = np.zeros_like(x0)
    for step in range(1, n_steps + 1):
        grad = grad_fn(weights)
        mean += 0.1 * (grad - mean)
        mean_sq += 0.01 * (grad**2 - mean_sq)
        direction = (
            mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
        )
        weights -= learning_rate * (1 - (step - 1) / n_steps) * direction
    return weights


def sample_distinct(df: DataFrame, column: str, size: SampleSize) -> DataFrame:
    """Sample distinct, untruncated values of ``column`` within the ``size`` limits.

    Takes the values with the lowest hashes (``ticket``), so the result is partition-independent.
    """
    sample_hash = F.shiftrightunsigned(F.xxhash64(column), 1)
    n_chars = F.coalesce(F.length(F.col(column).cast("string")), F.lit(0))
    fraction = size.rows / max(df.count(), 1)
    sampled = materialize(
        df.select(column, sample_hash.alias("ticket"))
        .filter((F.col("ticket") / 2.0**63 <= fraction) & (n_chars <= size.chars))
        .distinct()
    )
    bottom_k = (
        sampled.select("ticket", n_chars.alias("chars"))
        .orderBy("ticket")
        .take(size.rows)
    )
    n_rows = np.searchsorted(
        np.cumsum([row["chars"] for row in bottom_k]), size.chars, "right"
    )
    return sampled.filter(
        F.col("ticket") <= (bottom_k[n_rows - 1]["ticket"] if n_rows else -1)
    )


def add_features(docs: DataFrame, featurize: Featurizer) -> DataFrame:
    """Add the sparse feature indices (``columns``) and ``values`` for each ``text``."""

    def featurize_batch(texts: pa.StringArray) -> dict[str, pa.Array]:
        matrix = featurize(texts)
        return {
            "columns": lists_by_row(
                matrix.row, pa.array(matrix.column, pa.int32()), matrix.n_rows
            ),
            "values": lists_by_row(
                matrix.row, pa.array(matrix.value, pa.float32()), matrix.n_rows
            ),
        }

    return add_columns(
        docs, "columns array<int>, values array<float>", featurize_batch, "text"
    )


def collect_features(
    sample: DataFrame, featurize: Featurizer
) -> tuple[Features, pa.Table]:
    """Collect a bounded sample's features and its non-``text`` columns, in the same row order."""
    table = add_features(sample, featurize).drop("text").toArrow().sort_by("ticket")
    column, value = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    lengths = pc.list_value_length(table["columns"]).to_numpy()
    row = np.repeat(np.arange(len(table), dtype=np.int32), lengths)
    return Features(len(table), row, column, value), table.drop_columns(
        ["columns", "values"]
    )
