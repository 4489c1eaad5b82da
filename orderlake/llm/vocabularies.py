"""Public tokenizer vocabularies, loaded once and serialized with the tasks that use them."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken

DEFAULT_FILES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

# Pre-tokenization pattern, applied before the BPE merges from a rank file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece model with byte fallback for out-of-vocabulary characters."""

    content: bytes

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Whether each token is a raw byte or the unknown token."""
        tokens = list(range(self._model.get_piece_size()))
        return np.logical_or(
            self._model.is_byte(tokens), self._model.is_unknown(tokens)
        )

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word, encoded as if preceded by a space."""
        return pa.array(self._model.encode(words, num_threads=1), pa.list_(pa.int32()))


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary defined by its merge ranks."""

    content: bytes

    @cached_property
    def _model(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self.content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        # Words never contain newlines, so a newline special token can delimit them in one call.
        return tiktoken.Encoding(
            "words",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={"\n": len(ranks)},
        )

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Whether each token contains a partial UTF-8 character."""
        tokens = self._model.decode_tokens_bytes(range(self._model.n_vocab))
        return np.array(
            [token.decode(errors="ignore").encode() != token for token in tokens]
        )

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word, encoded as if preceded by a space."""
        lines = "".join(map(" {}\n".format, words))
        tokens = self._model.encode_to_numpy(lines, allowed_special="all").astype(
            np.int32
        )
        word_ends = np.flatnonzero(tokens == self._model.max_token_value)
        offsets = np.append(0, word_ends - np.arange(len(word_ends))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(tokens, word_ends))


Vocabulary = PieceVocabulary | ByteVocabulary


def load_vocabularies(
    directory: str | None = None, files: tuple[str, ...] = DEFAULT_FILES
) -> list[Vocabulary]:
    """Load ``.model`` and ``.tiktoken`` files from ``directory`` (default ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    class_by_suffix = {".model": PieceVocabulary, ".tiktoken": ByteVocabulary}
    return [
        class_by_suffix[Path(name).suffix](Path(directory, name).read_bytes())
        for name in files
    ]
