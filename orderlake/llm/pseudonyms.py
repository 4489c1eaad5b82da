"""Replace PII in text with keyed, format-preserving pseudonyms.

A pseudonym passes the same validation as the original value, so the text still reads naturally. It
depends only on the key and the value, so equal values stay linkable across documents and runs
without a lookup table or shuffle, and distinct values never collide.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import unique_column_name
from orderlake.llm.batches import add_columns
from orderlake.llm.feistel import Permutation
from orderlake.llm.pii_formats import PREFILTER_PATTERN, PERMUTERS_BY_KIND, PATTERN

MIN_KEY_BYTES = 16


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymise PII in ``text`` and add ``replaced``, the kind of each replaced value in order.

    Covers card, bank account, social security and phone numbers, dates, IP, MAC and email
    addresses, and access tokens. Matches that fail validation, such as a number with a wrong check
    digit, are left unchanged. So are null and empty texts, for which ``replaced`` is empty.

    Anyone with ``key`` can ``restore`` the values. The format and frequency of each value remain
    visible, so this is pseudonymisation, not anonymisation.
    """
    return _permute_documents(docs, Permutation(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Undo ``pseudonymise`` with the same key."""
    return _permute_documents(docs, Permutation(key, step=-1))


def permute_text(text: str, permute: Permutation) -> tuple[str, list[str]]:
    """Return ``text`` with each valid PII value permuted, and the kinds of those values."""
    kinds = []

    def replace_match(match: re.Match[str]) -> str:
        group = match.lastgroup
        permuted = PERMUTERS_BY_KIND[group](match[group], permute)
        if permuted is None:
            return match[0]
        kinds.append(group.partition("__")[0])
        return match[0].removesuffix(match[group]) + permuted

    lines = [
        PATTERN.sub(replace_match, line) if PREFILTER_PATTERN.search(line) else line
        for line in text.split("\n")
    ]
    return "\n".join(lines), kinds


def _permute_documents(docs: DataFrame, permute: Permutation) -> DataFrame:
    if len(permute.key) < MIN_KEY_BYTES:
        raise ValueError(f"The key needs at least {MIN_KEY_BYTES} bytes")
    new_text_col = unique_column_name(docs, "changed")
    schema = f"{new_text_col} string, replaced array<string>"
    return (
        add_columns(
            docs, schema, partial(_permute_batch, permute, new_text_col), "text"
        )
        .withColumn("text", F.coalesce(new_text_col, "text"))
        .drop(new_text_col)
    )


def _permute_batch(
    permute: Permutation, name: str, texts: pa.StringArray
) -> dict[str, list]:
    """Permute a batch of texts. Unchanged texts are returned as null to avoid sending them back."""
    new_texts = [None] * len(texts)
    kinds = [[]] * len(texts)
    for i in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN.pattern)):
        text, kinds[i] = permute_text(texts[i].as_py(), permute)
        new_texts[i] = text if kinds[i] else None
    return {name: new_texts, "replaced": kinds}
