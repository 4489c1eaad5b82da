"""Cheap, overlapping labelling functions that vote good, bad or abstain on text quality."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import add_columns
from orderlake.llm.text_counts import text_counts
from orderlake.llm.words import Words, count_values_per_text

GOOD, ABSTAIN, BAD = 1, 0, -1

# The most common function words (stop words) in English, German, French and Spanish.
FUNCTION_WORDS = """
    a and are as at be by for from in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et la le les par pour que qui sur un une
    al con del el las lo los no para por se su una y
""".split()

# Letters, optionally joined by hyphens or apostrophes, with normal surrounding punctuation.
PLAIN_WORD = r"""^["'(“«¿¡]?[\pL\pM]+(?:['’-][\pL\pM]+)*[.,;:!?]?["')”»]?[.,;:!?]?$"""


@dataclass(frozen=True)
class Labeller:
    """Votes when a signal reaches the ``good`` or ``bad`` threshold; abstains between or on null."""

    signal: str
    good: float
    bad: float

    def vote(self) -> Column:
        scaled = (F.col(self.signal) - self.bad) / (self.good - self.bad)
        return F.when(scaled >= 1, GOOD).when(scaled <= 0, BAD).otherwise(ABSTAIN)


LABELLERS = (
    Labeller("n_words", good=10, bad=1),
    Labeller("variety", good=3.5, bad=2.8),
    Labeller("repeated_share", good=0.3, bad=0.6),
    Labeller("top_word_share", good=0.15, bad=0.3),
    Labeller("stutter_share", good=0.1, bad=0.3),
    Labeller("symbols_per_word", good=0.1, bad=0.25),
    Labeller("capital_share", good=0.2, bad=0.5),
    Labeller("letter_share", good=0.8, bad=0.72),
    Labeller("plain_word_share", good=0.8, bad=0.6),
    Labeller("function_word_share", good=0.1, bad=0.04),
)

# Ratios are too noisy for texts with fewer words than this.
MIN_WORDS_FOR_SHARES = 10


def add_signals(docs: DataFrame) -> DataFrame:
    """Add the signal columns used by the default labellers, null where not applicable."""
    schema = ", ".join(f"{labeller.signal} double" for labeller in LABELLERS)
    return add_columns(docs, schema, _compute_signals, "text")


def _compute_signals(texts: pa.StringArray) -> dict[str, object]:
    words = Words.split(texts)
    counts = text_counts(texts, words)
    n_words = words.counts

    def count_chars(pattern: str) -> np.ndarray:
        return words.total(words.count_chars(pattern))

    def safe_ratio(
        count: np.ndarray, total: np.ndarray, where: np.ndarray | bool = True
    ) -> pa.Array:
        is_valid = where & (n_words >= MIN_WORDS_FOR_SHARES) & (total > 0)
        return pa.array(count / np.maximum(total, 1), mask=~is_valid)

    text_idx, _, term_counts = count_values_per_text(words.text_of, words.ids)
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, text_idx, term_counts)
    n_adjacent_repeats = np.bincount(
        words.text_of[words.repeats_previous], minlength=len(texts)
    )
    n_letters = count_chars(r"[\pL\pM]")
    is_function_word = pc.is_in(words.vocabulary, pa.array(FUNCTION_WORDS)).to_numpy(
        False
    )
    return {
        "n_words": n_words,
        "variety": safe_ratio(
            np.bincount(text_idx, minlength=len(texts)), np.sqrt(n_words)
        ),
        "repeated_share": safe_ratio(counts["n_repeat_words"], n_words),
        "top_word_share": safe_ratio(max_term_counts, n_words),
        "stutter_share": safe_ratio(n_adjacent_repeats, n_words),
        "symbols_per_word": safe_ratio(counts["n_symbols"], n_words),
        "capital_share": safe_ratio(count_chars(r"\p{Lu}"), n_letters),
        "letter_share": safe_ratio(n_letters, counts["word_chars"]),
        "plain_word_share": safe_ratio(
            words.total(words.matching(PLAIN_WORD)), n_words
        ),
        "function_word_share": safe_ratio(
            words.total(is_function_word),
            n_words,
            2 * count_chars(r"\p{Latin}") > n_letters,
        ),
    }
