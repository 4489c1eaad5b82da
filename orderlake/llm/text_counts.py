"""Word, symbol and repetition counts used by the quality checks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.words import Words, count_values_per_text

COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5


def text_counts(texts: pa.StringArray, words: Words) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS_SCHEMA`` columns from ``texts`` and their tokenized ``words``."""
    return {
        "n_words": words.counts,
        "word_chars": words.total(words.lengths),
        "n_symbols": words.total(words.count_chars(SYMBOLS)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    lines = Words.of(pc.split_pattern(texts, "\n"))
    non_blank = lines.matching(r"[^\x20\x09-\x0D]")[lines.ids]
    text_ids, _, counts = count_values_per_text(
        lines.text_of[non_blank], lines.ids[non_blank]
    )
    return np.bincount(text_ids, counts - 1, len(texts)).astype(np.int64)


def _count_words_in_repeated_windows(words: Words) -> np.ndarray:
    """Count the words covered by an n-gram that occurs more than once in the same text.

    N-grams are compared one word at a time, pruning those with a unique prefix at each step.
    """
    remaining_words = words.offsets[1:][words.text_of] - np.arange(len(words.ids))
    starts = np.flatnonzero(remaining_words >= REPEAT_WINDOW)
    prefix_ids = words.text_of[starts]
    for offset in range(REPEAT_WINDOW):
        prefix_ids, _ = pd.factorize(
            prefix_ids * len(words.vocabulary) + words.ids[starts + offset]
        )
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return np.bincount(words.text_of[covered], minlength=len(words.counts))
