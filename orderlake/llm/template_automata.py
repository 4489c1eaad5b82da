"""Compile license templates into word-level automata and run them on batches of texts.

Templates use the SPDX license list markup, with lengths counted in words:

- ``<<beginOptional>>`` and ``<<endOptional>>`` enclose an optional block, which may be nested.
- ``<<var;match="this|the said">>`` matches one of the listed alternatives.
- ``<<var;match=".{1,12}">>`` matches any one to twelve words, such as a name.

All other words are required. Matching ignores case, punctuation and layout.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderlake.llm.words import ALPHANUMERIC, Words

MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
VARIABLE = re.compile(
    r'var;(?:.*;)?match="(?:\.\{(\d+),(\d+)\}|([^"\\(){}\[\]*+?]*))"', re.DOTALL
)


@dataclass(frozen=True)
class Edge:
    """A transition to ``target`` that consumes ``word`` if set, otherwise any ``skip`` words."""

    target: int
    word: str | None = None
    skip: int = 0


class Automaton:
    """An NFA whose edges all lead to higher-numbered states. The last state is accepting."""

    def __init__(self, template: str) -> None:
        self.edges: list[list[Edge]] = [[]]
        optional_starts: list[int] = []
        for index, part in enumerate(MARKUP.split(template)):
            if index % 2 == 0:
                self._add_wording(self._last, part)
            elif part.partition(";")[0] == "beginOptional":
                optional_starts.append(self._add_state([(self._last, 0)]))
            elif part == "endOptional" and optional_starts:
                self._add_state([(self._last, 0), (optional_starts.pop(), 0)])
            elif variable := VARIABLE.fullmatch(part):
                self._add_variable(*variable.groups())
            else:
                raise ValueError(f"Unknown or misplaced markup <<{part}>>")
        if optional_starts:
            raise ValueError("An optional region is never ended")
        self.first_words = self._first_words()
        self.words = sorted(
            {edge.word for edges in self.edges for edge in edges if edge.word}
        )

    def find(self, words: Words) -> np.ndarray:
        """Return a (start, end, literal word count) row for each match that no other extends.

        Positions index into the whole ``words`` batch, and matches never cross a text boundary.
        Each state is visited once, processing all partial matches that reach it together.
        """
        word_ids = dict(zip(self.words, words.ids_of(pa.array(self.words))))
        starts = np.flatnonzero(
            np.isin(words.ids, [word_ids[word] for word in self.first_words])
        )
        pending = defaultdict(
            list, {0: [np.stack([starts, starts, 0 * starts], axis=1)]}
        )
        for state, edges in enumerate(self.edges[:-1]):
            if state not in pending:
                continue
            partial = _merge_partial_matches(pending.pop(state))
            remaining_words = (
                words.offsets[words.text_of[partial[:, 0]] + 1] - partial[:, 1]
            )
            for edge in edges:
                if edge.word is None:
                    advanced = partial[remaining_words >= edge.skip] + [0, edge.skip, 0]
                else:
                    advanced = partial[remaining_words > 0]
                    advanced = advanced[
                        words.ids[advanced[:, 1]] == word_ids[edge.word]
                    ] + [0, 1, 1]
                if len(advanced):
                    pending[edge.target].append(advanced)
        matches = np.concatenate([np.empty((0, 3), np.int64), *pending[self._last]])
        return _longest_match_per_key(_longest_match_per_key(matches, 0), 1)

    @property
    def _last(self) -> int:
        return len(self.edges) - 1

    def _add_state(self, skips: list[tuple[int, int]]) -> int:
        """Add a state with one incoming edge per (source state, words to skip) pair."""
        self.edges.append([])
        for state, skip in skips:
            self.edges[state].append(Edge(self._last, skip=skip))
        return self._last

    def _add_wording(self, state: int, text: str) -> int:
        for word in text.encode().translate(ALPHANUMERIC).split():
            self.edges[state].append(Edge(self._add_state([]), word.decode()))
            state = self._last
        return state

    def _add_variable(
        self, min_words: str | None, max_words: str | None, alternatives: str | None
    ) -> None:
        start = self._last
        if alternatives is None:
            self._add_state(
                [(start, skip) for skip in range(int(min_words), int(max_words) + 1)]
            )
        else:
            self._add_state(
                [
                    (self._add_wording(start, text), 0)
                    for text in alternatives.split("|")
                ]
            )

    def _first_words(self) -> set[str]:
        reachable, initial_edges = {0}, []
        for state, edges in enumerate(self.edges):
            if state in reachable:
                reachable |= {edge.target for edge in edges if edge.word is None}
                initial_edges += edges
        if self._last in reachable or any(edge.skip for edge in initial_edges):
            raise ValueError(
                "A template needs mandatory wording, and can't start with free words"
            )
        return {edge.word for edge in initial_edges if edge.word}


def _merge_partial_matches(batches: list[np.ndarray]) -> np.ndarray:
    """Deduplicate partial matches by span, keeping the one with the most literal words."""
    if len(batches) == 1:
        return batches[0]
    matches = np.concatenate(batches)
    matches = matches[np.argsort(-matches[:, 2], kind="stable")]
    return matches[np.unique(matches[:, 0] << 32 | matches[:, 1], return_index=True)[1]]


def _longest_match_per_key(matches: np.ndarray, key_column: int) -> np.ndarray:
    """Return the longest match for each distinct value in ``key_column``."""
    matches = matches[np.lexsort((-matches[:, 2], matches[:, 0] - matches[:, 1]))]
    return matches[np.unique(matches[:, key_column], return_index=True)[1]]
