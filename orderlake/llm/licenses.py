"""Detect license mentions, statements and grants in documents by exact template matching."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import add_columns, lists_by_row
from orderlake.llm.license_templates import TEMPLATES, Template
from orderlake.llm.template_automata import Automaton
from orderlake.llm.words import ALPHANUMERIC, Words

SCHEMA = (
    "n_words long, matches array<struct<"
    "label: string, kind: string, first_word: long, end_word: long, n_fixed: long>>"
)

# A match with this many literal template words is very unlikely to occur by chance.
CONFIDENT_MATCH_WORDS = 12


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add ``n_words``, license ``matches``, their distinct ``labels`` and a confidence ``score``.

    A match spans the zero-based word range ``[first_word, end_word)``, and ``n_fixed`` counts its
    literal template words. Matches are sorted by start position, with ties broken by the order of
    ``templates``. ``score`` scales from 0 to 1 with the largest ``n_fixed`` of any match.
    A null or empty text has no words, no matches and score 0.
    """
    if not templates:
        raise ValueError("At least one template is needed")
    automata = [Automaton(template.markup) for template in templates]
    labels = pa.array([template.label for template in templates])
    kinds = pa.array([template.kind for template in templates])

    def scan_batch(texts: pa.StringArray) -> dict[str, object]:
        words = Words.split(texts, ALPHANUMERIC)
        spans = [automaton.find(words) for automaton in automata]
        template_idx = np.repeat(np.arange(len(spans)), list(map(len, spans)))
        spans = np.column_stack([np.concatenate(spans), template_idx])
        start, end, n_fixed, template_idx = spans[
            np.argsort(spans[:, 0], kind="stable")
        ].T
        text_idx = words.text_of[start]
        fields = {
            "label": labels.take(template_idx),
            "kind": kinds.take(template_idx),
            "first_word": start - words.offsets[text_idx],
            "end_word": end - words.offsets[text_idx],
            "n_fixed": n_fixed,
        }
        matches = lists_by_row(
            text_idx, pa.record_batch(fields).to_struct_array(), len(texts)
        )
        return {"n_words": words.counts, "matches": matches}

    max_fixed_words = F.coalesce(F.array_max("matches.n_fixed"), F.lit(0))
    return add_columns(docs, SCHEMA, scan_batch, "text").withColumns(
        {
            "labels": F.array_sort(F.array_distinct("matches.label")),
            "score": F.least(max_fixed_words / CONFIDENT_MATCH_WORDS, F.lit(1.0)),
        }
    )
