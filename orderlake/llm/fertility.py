"""Quality rules based on tokenizer fertility: how heavily public vocabularies fragment a text.

Prose in a given language has a stable tokens-per-character ratio and stable token entropy. Markup,
symbol runs, mojibake and repetitive text don't, so a text is rejected if any metric falls outside
the tolerance band for its language, or the much wider band for its script.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import lookup, unique_column_name
from orderlake.llm.batches import add_columns, text_digest
from orderlake.llm.text_counts import COUNTS_SCHEMA, text_counts
from orderlake.llm.vocabularies import Vocabulary
from orderlake.llm.words import Words, count_values_per_text
from orderlake.operators.joins import join_lookup
from orderlake.sources.workspace import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Entropy grows with text length until it saturates at about this many effective token types.
SATURATION_TYPES = 256


@dataclass(frozen=True)
class Script:
    """A writing system's character class and the thresholds for any language written in it."""

    letters: str
    min_chars_per_token: float
    max_fallback_share: float


SCRIPTS = {
    "latin": Script(r"\p{Latin}", 1.0, 0.35),
    "cyrillic": Script(r"\p{Cyrillic}", 1.0, 0.35),
    "greek": Script(r"\p{Greek}", 0.6, 0.6),
    "arabic": Script(r"\p{Arabic}", 0.6, 0.6),
    "hebrew": Script(r"\p{Hebrew}", 0.6, 0.6),
    "devanagari": Script(r"\p{Devanagari}", 0.4, 0.9),
    "thai": Script(r"\p{Thai}", 0.4, 0.9),
    "hangul": Script(r"\p{Hangul}", 0.4, 0.9),
    "cjk": Script(r"\p{Han}\p{Hiragana}\p{Katakana}", 0.4, 0.9),
}


@dataclass(frozen=True)
class Tolerance:
    """A metric's allowed deviation from its language median; None leaves that side unbounded.

    The band extends by ``below`` or ``above``, or by ``spreads`` times the distance from the median
    to the nearer quartile if that is larger. For a text of n words, ``noise / sqrt(n)`` is added.
    """

    below: float | None
    above: float | None
    noise: float
    spreads: float = 6.0


TOLERANCES = {
    "chars_per_token": Tolerance(below=0.25, above=2.5, noise=4.0),
    "fallback_share": Tolerance(below=None, above=0.05, noise=0.5),
    "relative_entropy": Tolerance(below=0.065, above=None, noise=0.0),
}

SCHEMA = (
    f"{COUNTS_SCHEMA}, script string, chars_per_token double, fallback_share double,"
    " token_entropy double, relative_entropy double"
)
GROUP = ["lang", "script"]


def drop_rejected(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Fit bands on all of ``docs`` and return the rows that pass ``apply_quality_rules``, unchanged.

    Results are joined back on language and text digest, so ids may be null or duplicated.
    """
    join_keys = ["lang", unique_column_name(docs, "digest")]
    keyed = docs.withColumn(join_keys[1], text_digest("text"))
    metrics = materialize(
        measure(keyed.select(*join_keys, "text"), vocabularies).drop("text")
    )
    rejected = (
        apply_quality_rules(metrics, fit_quality_bands(metrics))
        .filter("NOT kept")
        .select(*join_keys)
        .distinct()
    )
    return join_lookup(keyed, rejected, join_keys, "left_anti").drop(join_keys[1])


def measure(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Add the ``text_counts`` columns, the dominant ``script`` and the fertility metrics.

    Words are tokenized individually, so whitespace has no effect, and each metric is averaged over
    the vocabularies. ``token_entropy`` is in bits, and ``relative_entropy`` normalizes it by the
    expected entropy of diverse text of the same length. Null or blank text gets all zeros; text
    without letters gets a null script.
    """
    return add_columns(
        docs, SCHEMA, partial(_compute_text_metrics, vocabularies), "text"
    )


def fit_quality_bands(metrics: DataFrame) -> DataFrame:
    """Compute ``bands``, the median and spread of each metric, per ``lang`` and ``script``.

    Bands are estimated from histograms of all texts that pass the base rules. Texts are not
    deduplicated, and a null language forms its own group.
    """
    histograms = (
        metrics.filter(~_fails_base_rules())
        .unpivot(GROUP, list(TOLERANCES), "measure", "value")
        .groupBy(*GROUP, "measure", F.round("value", 3).alias("value"))
        .count()
    )
    quartiles = F.percentile("value", [0.25, 0.5, 0.75], F.col("count"))
    # Low-quality text skews to one side, so the nearer quartile better reflects clean text.
    spread = F.least(quartiles[1] - quartiles[0], quartiles[2] - quartiles[1])
    return (
        histograms.groupBy(*GROUP, "measure")
        .agg(
            F.struct(quartiles[1].alias("median"), spread.alias("spread")).alias("band")
        )
        .groupBy(*GROUP)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("measure", "band"))).alias(
                "bands"
            )
        )
    )


def apply_quality_rules(
    metrics: DataFrame,
    bands: DataFrame,
    tolerances: Mapping[str, Tolerance] = TOLERANCES,
) -> DataFrame:
    """Add ``base_failed``, the first rejection ``reason``, and ``kept`` (true if no rule fails).

    The base rules reject texts with fewer than ten words, including null and empty ones, and texts
    with over 20% of their words in repeated windows. Band boundaries are inclusive. A language
    with no fitted bands is checked against its script's band only.
    """
    bands_col = unique_column_name(metrics, "bands")
    rules = {
        "too_short": F.col("n_words") < MIN_WORDS,
        "repetitive": _fails_base_rules(),
        "no_letters": F.col("script").isNull(),
        "script_band": _outside_script_band(),
    } | {
        name: _outside_band(name, F.col(bands_col)[name], tol)
        for name, tol in tolerances.items()
    }
    reason = F.coalesce(*(F.when(failed, name) for name, failed in rules.items()))
    return (
        join_lookup(metrics, bands.withColumnRenamed("bands", bands_col), GROUP, "left")
        .withColumns(
            {
                "base_failed": _fails_base_rules(),
                "kept": reason.isNull(),
                "reason": reason,
            }
        )
        .drop(bands_col)
    )


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _outside_script_band() -> Column:
    script = F.col("script")
    min_chars = lookup(
        {name: band.min_chars_per_token for name, band in SCRIPTS.items()}, script
    )
    max_fallback = lookup(
        {name: band.max_fallback_share for name, band in SCRIPTS.items()}, script
    )
    return (F.col("chars_per_token") < min_chars) | (
        F.col("fallback_share") > max_fallback
    )


def _outside_band(metric: str, band: Column, tolerance: Tolerance) -> Column:
    def exceeds_limit(distance: Column, width: float | None) -> Column:
        if width is None:
            return F.lit(False)
        noise = F.try_divide(F.lit(tolerance.noise), F.sqrt("n_words"))
        return (
            distance
            > F.greatest(F.lit(width), tolerance.spreads * band["spread"]) + noise
        )

    deviation = F.col(metric) - band["median"]
    return exceeds_limit(-deviation, tolerance.below) | exceeds_limit(
        deviation, tolerance.above
    )


def _compute_text_metrics(
    vocabularies: Sequence[Vocabulary], texts: pa.StringArray
) -> dict[str, np.ndarray]:
    words = Words.split(texts)
    per_vocab = [_compute_fertility(words, vocabulary) for vocabulary in vocabularies]
    means = {
        name: np.mean([metrics[name] for metrics in per_vocab], axis=0)
        for name in per_vocab[0]
    }
    return {**text_counts(texts, words), "script": _dominant_script(words), **means}


def _compute_fertility(words: Words, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    n_texts = len(words.counts)
    subwords = vocabulary.encode(words.strings)
    n_tokens = words.total(subwords.value_lengths().to_numpy())
    tokens = subwords.take(words.ids).flatten().to_numpy()
    text_idx, token_ids, counts = count_values_per_text(
        np.repeat(np.arange(n_texts), n_tokens), tokens
    )
    probs = counts / n_tokens[text_idx]
    entropy = np.bincount(text_idx, probs * np.log2(1 / probs), n_texts)
    expected_entropy = -np.log2(1 / np.maximum(n_tokens, 2) + 1 / SATURATION_TYPES)
    return {
        "chars_per_token": words.total(words.lengths) / np.maximum(n_tokens, 1),
        "fallback_share": np.bincount(
            text_idx, probs * vocabulary.is_fallback[token_ids], n_texts
        ),
        "token_entropy": entropy,
        "relative_entropy": entropy / expected_entropy,
    }


def _dominant_script(words: Words) -> np.ndarray:
    """Return the script with the most letters in each text, breaking ties by ``SCRIPTS`` order."""
    known_classes = [script.letters for script in SCRIPTS.values()]
    char_classes = [*known_classes, r"^\P{L}" + "".join(known_classes)]
    char_counts = [
        words.total(words.count_chars(f"[{letters}]")) for letters in char_classes
    ]
    names = np.array([None, *SCRIPTS, "other"])
    return names[np.argmax([np.zeros_like(words.counts), *char_counts], axis=0)]
