"""Split run-together names into their likeliest words under a unigram model."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import add_columns
from orderlake.operators.joins import join_lookup
from orderlake.sources.workspace import materialize

# Maximum length of a hostname label. Longer letter runs are split into chunks of this length.
RUN_LETTERS = 63
WORD_LETTERS = 24

# Probability mass reserved for the seed words, regardless of their corpus frequency.
SEED_WORD_SHARE = 0.05

# Base and per-letter log probabilities for an out-of-vocabulary word.
UNKNOWN_WORD_LOG_PROB = math.log(1e-6)
UNKNOWN_LETTER_LOG_PROB = math.log(1 / 26)


def letter_runs(text: Column) -> Column:
    """Extract lowercased runs of consecutive letters from ``text``."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"\p{{L}}{{1,{RUN_LETTERS}}}"), 0)


def fit_unigram_model(texts: DataFrame, seed_words: Sequence[str] = ()) -> DataFrame:
    """Estimate ``log_p`` for each ``word`` in the ``text`` column or in ``seed_words``."""
    words = texts.select(F.explode(letter_runs(F.col("text"))).alias("word"))
    counts = materialize(words.groupBy("word").count())
    total = counts.agg(F.sum("count")).first()[0] or 1
    corpus_probs = counts.select(
        "word", ((1 - SEED_WORD_SHARE) * F.col("count") / total).alias("p")
    )
    seed_probs = texts.sparkSession.range(1).select(
        F.explode(F.lit(list(seed_words)).cast("array<string>")),
        F.lit(SEED_WORD_SHARE / max(len(seed_words), 1)),
    )
    return (
        corpus_probs.union(seed_probs)
        .groupBy("word")
        .agg(F.log(F.sum("p")).alias("log_p"))
    )


def segment(runs: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Segment each distinct ``run`` in ``runs`` into ``words``.

    The model stays in a DataFrame, so it can be any size. Each run is joined to the words it
    contains, and only those are passed to the Viterbi search.
    """
    remaining_length = F.length("run") - F.col("start") + 1
    substrings = (
        runs.select("run")
        .distinct()
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("run"))))
        .withColumn(
            "length",
            F.explode(
                F.sequence(F.lit(1), F.least(remaining_length, F.lit(WORD_LETTERS)))
            ),
        )
        .select(
            "run", F.substring("run", F.col("start"), F.col("length")).alias("word")
        )
    )
    known_entry = F.when(F.col("log_p").isNotNull(), F.struct("word", "log_p"))
    lattices = (
        join_lookup(substrings, unigrams, ["word"], "left")
        .groupBy("run")
        .agg(F.collect_set(known_entry).alias("known"))
    )
    segmented = add_columns(
        lattices, "words array<string>", _segment_batch, "run", F.col("known")
    )
    return segmented.drop("known")


def viterbi(run: str, log_p: Mapping[str, float]) -> list[str]:
    """Return the most probable segmentation of ``run``; ties favour longer final words."""
    best_scores, backpointers = [0.0], [0]
    for end in range(1, len(run) + 1):
        scores = {
            start: best_scores[start]
            + log_p.get(
                run[start:end],
                UNKNOWN_WORD_LOG_PROB + (end - start) * UNKNOWN_LETTER_LOG_PROB,
            )
            for start in range(max(0, end - WORD_LETTERS), end)
        }
        backpointers.append(max(scores, key=scores.get))
        best_scores.append(scores[backpointers[-1]])
    words, end = [], len(run)
    while end:
        words.append(run[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def _segment_batch(
    runs: pa.StringArray, known: pa.ListArray
) -> dict[str, list[list[str]]]:
    models = (
        {entry["word"]: entry["log_p"] for entry in entries.as_py()}
        for entries in known
    )
    return {"words": list(map(viterbi, runs.to_pylist(), models))}
