"""Tokenize a batch of texts into one flat array of dictionary-encoded word ids."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte translation tables that normalize text before it is split on whitespace.
PRESERVE_CASE = bytes(range(256))
LOWER_CASE = PRESERVE_CASE.lower()
# Lowercase, and treat every non-alphanumeric ASCII character as a word separator.
ALPHANUMERIC = re.sub(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", LOWER_CASE)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where text ``i`` is ``vocabulary[ids[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.StringArray, translation_table: bytes = PRESERVE_CASE
    ) -> Words:
        """Normalize ``texts`` and split them on ASCII whitespace. Texts must not be null."""
        # A slice shares its parent batch's buffer, so copy it to get only its own bytes.
        validity, offsets, data = pa.concat_arrays([texts.cast(pa.string())]).buffers()
        data = pa.py_buffer(data.to_pybytes().translate(translation_table))
        normalized = pa.Array.from_buffers(
            pa.string(), len(texts), [validity, offsets, data]
        )
        trimmed = pc.ascii_trim_whitespace(normalized)
        return cls.of(
            pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
        )

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> Words:
        """Dictionary-encode ``token_lists``, which has one list of strings per text."""
        encoded = token_lists.flatten().dictionary_encode()
        counts = pc.list_value_length(token_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.append(0, np.cumsum(counts)),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def repeats_previous(self) -> np.ndarray:
        """Whether each word equals the previous word in the same text."""
        return (np.diff(self.ids, prepend=-1) == 0) & (
            np.diff(self.text_of, prepend=-1) == 0
        )

    @cached_property
    def strings(self) -> list[str]:
        """The vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each vocabulary entry, in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()

    @cached_property
    def _spelling(self) -> tuple[pa.StringArray, np.ndarray]:
        """The vocabulary's characters, dictionary-encoded as (alphabet, indices)."""
        code_points = np.frombuffer("".join(self.strings).encode("utf-32-le"), "<u4")
        encoded = pa.array(code_points).dictionary_encode()
        alphabet = pa.array(map(chr, encoded.dictionary.to_pylist()), pa.string())
        return alphabet, encoded.indices.to_numpy()

    def count_chars(self, char_class: str) -> np.ndarray:
        """Count the characters in each vocabulary entry that match the RE2 ``char_class``."""
        alphabet, char_ids = self._spelling
        in_class = pc.match_substring_regex(alphabet, char_class).to_numpy(
            zero_copy_only=False
        )
        if not in_class.any():
            return np.zeros(len(self.vocabulary), np.int64)
        starts = np.cumsum(self.lengths) - self.lengths
        return np.add.reduceat(in_class[char_ids], starts, dtype=np.int64)

    def matching(self, pattern: str) -> np.ndarray:
        """Return whether each vocabulary entry contains a match for the RE2 ``pattern``."""
        return pc.match_substring_regex(self.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )

    def ids_of(self, terms: pa.StringArray) -> np.ndarray:
        """Return the vocabulary id of each term, or -1 if absent. ``terms`` must be distinct."""
        positions = pc.index_in(self.vocabulary, terms).fill_null(-1).to_numpy()
        ids = np.full(len(terms), -1)
        ids[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        return ids

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, one integer per vocabulary entry, over the words of each text."""
        totals = np.zeros(len(self.counts), np.int64)
        if vocab_values.any():
            non_empty = self.counts > 0
            starts = self.offsets[:-1][non_empty]
            totals[non_empty] = np.add.reduceat(
                vocab_values[self.ids], starts, dtype=np.int64
            )
        return totals


def count_values_per_text(
    text_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct (text, value) pairs and their counts. Values must be below 2**32."""
    pairs, counts = np.unique(
        text_ids.astype(np.int64) << 32 | values, return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
