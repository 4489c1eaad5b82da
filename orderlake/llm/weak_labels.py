"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labellers vote on every text. Expectation-maximisation uses their agreement to estimate
each labeller's accuracy on good and bad texts (after Dawid and Skene, 1979). The resulting soft
labels are used to train a linear scorer on hashed features, which generalises to texts on which the
labellers abstain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm import linear
from orderlake.llm.labellers import BAD, GOOD, LABELLERS, Labeller, add_signals
from orderlake.llm.linear import Features, LinearModel, SampleSize, hash_features
from orderlake.llm.words import Words, count_values_per_text

# Limits the vote patterns collected to the driver to 3 ** 12.
MAX_LABELLERS = 12

# The prior assumes a labeller is accurate on good texts and detects only one kind of bad text.
# It is weighted as this fraction of the corpus, so a clean corpus is still labelled all good.
PRIOR_ON_GOOD = 0.95
PRIOR_ON_BAD = 0.5
PRIOR_WEIGHT = 0.01
EM_STEPS = 200

TRAINING_SAMPLE = SampleSize(rows=10_000, chars=16_000_000)
STEPS, RATE, SHRINKAGE = 120, 0.5, 2e-5

# Word shape symbols for runs of uppercase letters, other letters and digits.
SHAPES = {r"\p{Lu}+": "A", r"[\p{Ll}\p{Lo}\pM]+": "a", r"\pN+": "0"}


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts and each labeller's accuracy on good and bad texts."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model with EM on the distinct patterns in ``votes`` and their ``counts``."""
        pseudocount = 1 + PRIOR_WEIGHT * counts.sum()
        has_vote = (votes == GOOD) | (votes == BAD)

        def estimate_accuracy(
            texts: np.ndarray, label: int, prior: float
        ) -> np.ndarray:
            return (texts @ (votes == label) + pseudocount * prior) / (
                texts @ has_vote + pseudocount
            )

        posterior = 0.25 ** (votes == BAD).sum(axis=1)
        for _ in range(EM_STEPS):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            model = cls(
                (good_counts.sum() + 1) / (counts.sum() + 2),
                estimate_accuracy(good_counts, GOOD, PRIOR_ON_GOOD),
                estimate_accuracy(bad_counts, BAD, PRIOR_ON_BAD),
            )
            posterior, previous_posterior = model.posterior(votes), posterior
            if np.allclose(posterior, previous_posterior, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of ``votes``."""
        return linear.sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(self.on_good / (1 - self.on_bad))
            + (votes == BAD) @ np.log((1 - self.on_good) / self.on_bad)
        )


def classify_quality(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    size: SampleSize = TRAINING_SAMPLE,
) -> DataFrame:
    """Add a quality ``score`` from 0 to 1, plus ``predicted`` and ``kept`` for ``score >= 0.5``.

    The label model is fitted on all of ``docs``, including duplicates. The scorer is trained on a
    sample of distinct texts, limited by ``size``. A score depends only on the text; null and blank
    texts score 0.
    """
    scorer = train_scorer(docs, fit_label_model(docs, labellers), labellers, size)
    score = F.when(F.col("text").rlike(r"\S"), F.col("score")).otherwise(0.0)
    return scorer.score(docs).withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int"), "kept": score >= 0.5}
    )


def fit_label_model(
    docs: DataFrame, labellers: Sequence[Labeller] = LABELLERS
) -> LabelModel:
    """Count vote patterns in one pass and estimate labeller accuracies from the counts."""
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"At most {MAX_LABELLERS} labellers can be combined")
    patterns = (
        _with_votes(docs.select("text"), labellers).groupBy("votes").count().toArrow()
    )
    return LabelModel.fit(
        _vote_matrix(patterns["votes"], labellers), patterns["count"].to_numpy()
    )


def train_scorer(
    docs: DataFrame,
    label_model: LabelModel,
    labellers: Sequence[Labeller] = LABELLERS,
    size: SampleSize = TRAINING_SAMPLE,
) -> LinearModel:
    """Fit logistic regression on a sample of ``docs``, with label model posteriors as targets."""
    sample = _with_votes(linear.sample_distinct(docs, "text", size), labellers)
    features, other_columns = linear.collect_features(sample, quality_features)
    targets = label_model.posterior(_vote_matrix(other_columns["votes"], labellers))
    unique_columns, counts = np.unique(features.column, return_counts=True)
    columns = unique_columns[counts > 1]
    features = features.restricted(columns)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (linear.predict_probabilities(features, weights) - targets) / max(
            len(targets), 1
        )
        return features.gradient(errors, len(columns)) + SHRINKAGE * weights

    weights = linear.minimize_adam(
        compute_gradient, np.zeros(len(columns) + 1), STEPS, RATE
    )
    return LinearModel(quality_features, columns, weights)


def quality_features(texts: pa.StringArray) -> Features:
    """Compute square-root relative frequencies of words, word shapes and repetition buckets.

    Two more features measure consecutive word repeats and inverse text length.
    """
    words = Words.split(texts)
    shapes = words.vocabulary
    for pattern, symbol in SHAPES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = shapes.dictionary_encode()
    shape_columns = hash_features(shapes.dictionary.to_pylist(), 1)[
        shapes.indices.to_numpy()
    ]

    text_ids, word_ids, counts = count_values_per_text(words.text_of, words.ids)
    term_freq = counts / words.counts[text_ids]
    repetition_buckets = np.where(counts > 1, 1 - np.log2(term_freq), 0).astype(int)
    repeat_text_ids = words.text_of[words.repeats_previous]
    repeat_column, inverse_length_column = hash_features(["stutter", "shortness"], 3)
    all_text_ids = np.arange(len(texts))
    features = Features.summed(
        len(texts),
        (text_ids, hash_features(words.strings, 0)[word_ids], term_freq),
        (text_ids, shape_columns[word_ids], term_freq),
        (
            text_ids,
            hash_features(map(str, range(64)), 2)[repetition_buckets],
            term_freq,
        ),
        (
            repeat_text_ids,
            np.full(len(repeat_text_ids), repeat_column),
            1 / words.counts[repeat_text_ids],
        ),
        (
            all_text_ids,
            np.full(len(texts), inverse_length_column),
            1 / (1 + words.counts),
        ),
    )
    return replace(features, value=np.sqrt(features.value))


def _with_votes(docs: DataFrame, labellers: Sequence[Labeller]) -> DataFrame:
    votes = F.array(*(labeller.vote() for labeller in labellers))
    return add_signals(docs).select(*docs.columns, votes.alias("votes"))


def _vote_matrix(votes: pa.ChunkedArray, labellers: Sequence[Labeller]) -> np.ndarray:
    return pc.list_flatten(votes).to_numpy().reshape(-1, len(labellers))
