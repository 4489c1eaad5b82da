"""A toxicity classifier trained with positive-unlabelled (PU) learning (after Kiryo et al., 2017).

Moderators confirm toxic texts but rarely non-toxic ones. The loss on non-toxic texts can still be
estimated as the loss on all texts minus the contribution of the toxic class. A flexible model
drives that estimate negative by overfitting, so it is clamped at zero.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import linear
from orderlake.llm.linear import Features, LinearModel, SampleSize, hash_features
from orderlake.llm.words import ALPHANUMERIC, Words, count_values_per_text

# Prefixes of these lengths are used alongside whole words, so inflected forms share features.
STEM_LENGTHS = (3, 4, 5, 7)

# Feature selection thresholds: the log-likelihood ratio of a feature's over-representation in toxic
# texts, and its estimated precision (the fraction of texts containing it that are toxic).
MIN_EVIDENCE, MIN_PRECISION = 2.0, 0.3

STEPS, RATE, SHRINKAGE = 200, 0.3, 1e-5


def train_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    sample_size: SampleSize = SampleSize(),
) -> LinearModel:
    """Train a scorer on both ``text`` columns; ``prior`` is the toxic fraction of ``unlabelled``.

    Distinct texts are sampled from each input, up to ``sample_size``. A text with none of the
    model's features, such as a null or empty one, is scored by the bias alone. If either input is
    empty, training is skipped and every text scores ``prior``.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    samples = [
        linear.sample_distinct(df, "text", sample_size) for df in (toxic, unlabelled)
    ]
    columns = _select_informative_features(*samples, prior)

    def extract_selected_features(texts: pa.StringArray) -> Features:
        return toxicity_features(texts).restricted(columns)

    weights = np.append(np.zeros(len(columns)), np.log(prior / (1 - prior)))
    if len(columns):
        positive_features, unlabelled_features = (
            linear.collect_features(df, extract_selected_features)[0] for df in samples
        )
        weights = linear.minimize_adam(
            lambda w: risk_gradient(w, positive_features, unlabelled_features, prior),
            weights,
            STEPS,
            RATE,
        )
    return LinearModel(toxicity_features, columns, weights)


def toxicity_features(texts: pa.StringArray) -> Features:
    """Compute hashed word and prefix counts, square-root scaled to dampen repeats."""
    words = Words.split(texts, ALPHANUMERIC)
    lowercased = pc.utf8_lower(words.vocabulary)
    text_ids, word_ids, counts = count_values_per_text(words.text_of, words.ids)

    def build_entries(
        terms: pa.StringArray, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        encoded = terms.dictionary_encode()
        columns = hash_features(
            encoded.dictionary.to_numpy(zero_copy_only=False), min_length
        )
        mask = (words.lengths >= min_length)[word_ids]
        return (
            text_ids[mask],
            columns[encoded.indices.to_numpy()][word_ids[mask]],
            counts[mask],
        )

    stems = (
        build_entries(pc.utf8_slice_codeunits(lowercased, 0, n), n)
        for n in STEM_LENGTHS
    )
    features = Features.summed(len(texts), build_entries(lowercased, 0), *stems)
    return replace(features, value=np.sqrt(features.value))


def risk_gradient(
    weights: np.ndarray, positive: Features, unlabelled: Features, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk with sigmoid loss and an L1 penalty.

    With ``s`` denoting the mean score, the risk is
    ``prior * (1 - s(positive)) + max(0, s(unlabelled) - prior * s(positive))``.
    """

    def mean_score_and_grad(features: Features) -> tuple[float, np.ndarray]:
        scores = linear.predict_probabilities(features, weights)
        return scores.mean(), features.gradient(
            scores * (1 - scores) / features.n_rows, len(weights) - 1
        )

    (positive_mean, positive_grad), (unlabelled_mean, unlabelled_grad) = (
        mean_score_and_grad(positive),
        mean_score_and_grad(unlabelled),
    )
    gradient = -prior * positive_grad + SHRINKAGE * np.append(np.sign(weights[:-1]), 0)
    if unlabelled_mean > prior * positive_mean:
        gradient += unlabelled_grad - prior * positive_grad
    return gradient


def _select_informative_features(
    positive: DataFrame, unlabelled: DataFrame, prior: float
) -> np.ndarray:
    """Return the features that are significantly over-represented in the toxic sample."""
    n_positive = positive.count()
    n_unlabelled = unlabelled.count()
    if not (n_positive and n_unlabelled):
        return np.empty(0, np.int32)
    texts = positive.withColumn("toxic", F.lit(True)).union(
        unlabelled.withColumn("toxic", F.lit(False))
    )
    observed = F.col("seen")
    expected = (F.col("overall") + 1) * n_positive / (n_unlabelled + 1)
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    meets_precision = (observed > expected) & (
        prior * observed >= MIN_PRECISION * expected
    )
    selected = (
        linear.add_features(texts, toxicity_features)
        .select("toxic", F.explode("columns").alias("column"))
        .groupBy("column")
        .agg(
            F.count_if("toxic").alias("seen"),
            F.count_if(~F.col("toxic")).alias("overall"),
        )
        .filter(meets_precision & (log_likelihood_ratio >= MIN_EVIDENCE))
    )
    return np.sort(selected.toArrow()["column"].to_numpy())
