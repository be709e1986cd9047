"""Suffix automaton construction and greedy longest-match parsing."""

from __future__ import annotations

import numpy as np

_PADDING, _UNSEEN = 0, 1


def suffix_automaton(sample: bytes) -> np.ndarray:
    """Build a suffix automaton and return its transitions as (state, byte, next state) rows.

    The paths from state 0 are exactly the substrings of ``sample``.
    """
    edges: list[dict[int, int]] = [{}]
    suffix_link, max_len, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], link: int, length: int) -> int:
        edges.append(outgoing)
        suffix_link.append(link)
        max_len.append(length)
        return len(edges) - 1

    for byte in sample:
        state, last = last, add_state({}, 0, max_len[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = target = edges[state][byte]
        if max_len[target] > max_len[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_link[target], max_len[state] + 1
            )
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_link[state]
    rows = [
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


class PhraseCounter:
    """Vectorized counter of longest-match phrases in a batch of byte strings.

    The automaton is compiled to a dense transition table. A missing edge leads to a restart state,
    a copy of the state that the byte reaches from the root. Restart states are stored first, so one
    comparison detects a new phrase. A byte absent from the sample counts as its own phrase.
    """

    def __init__(self, edges: np.ndarray) -> None:
        source, byte, target = edges.T
        alphabet = np.unique(byte)
        self._width = width = len(alphabet) + 2
        self._symbols = np.full(256, _UNSEEN, np.int32)
        self._symbols[alphabet] = np.arange(2, width)
        self._symbols[0] = _PADDING

        # Entries are row offsets into the flattened table.
        restart_offsets = np.arange(width, dtype=np.int32) * width
        table = np.tile(restart_offsets, (width + target.max(initial=0) + 1, 1))
        table[:, _PADDING] = width * width
        table[source + width, self._symbols[byte]] = (target + width) * width
        table[self._symbols[byte[source == 0]]] = table[target[source == 0] + width]
        self._table = table.ravel()

    def __call__(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix. Columns are zero-padded at the end."""
        state = np.full(byte_matrix.shape[1], _UNSEEN * self._width, np.int32)
        phrase_counts = np.zeros(byte_matrix.shape[1], np.int32)
        for row in byte_matrix:
            state = self._table.take(state + self._symbols.take(row))
            phrase_counts += state < self._width**2
        return phrase_counts
