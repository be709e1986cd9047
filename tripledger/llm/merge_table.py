"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is a word's BPE encoding if and only if each token encodes to itself and each
adjacent pair, encoded in isolation, yields the same two tokens (Berglund and van der Merwe, 2023).
Greedy longest match therefore proposes the tokens, all pairs are validated in bulk, and only words
with an invalid pair fall back to iterative merging. Words are stored in one flat symbol array,
delimited by offsets.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from tripledger.llm import batches

# Longer words are encoded individually, since vectorized merging takes one pass per merge.
LONG_WORD_THRESHOLD = 64


class MergeTable:
    """A vocabulary's BPE merge rules, given as rows of (left, right, merged) ids in rank order."""

    def __init__(self, merges: np.ndarray, size: int) -> None:
        left, right, self._merged = merges.T
        self._size, self._never = size, len(merges)
        self._pairs = pd.Index(left * size + right)
        ranks = np.arange(len(merges))
        self._born, self._left, self._right = np.full((3, size), -1)
        self._born[self._merged] = ranks
        self._left[self._merged], self._right[self._merged] = left, right
        max_input_rank = np.maximum(self._born[left], self._born[right])
        if (self._born[self._merged] != ranks).any() or (max_input_rank >= ranks).any():
            raise ValueError("every merge must make a new token out of earlier ones")
        self._build_trie(merges, self._stay_apart(left, right, ranks))

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words and their per-word offsets. Words must be non-empty."""
        word_ids = batches.offsets_to_group_ids(offsets)
        starts, tokens = self._speculate(symbols, offsets, word_ids)
        pairs = np.flatnonzero(word_ids[starts[1:]] == word_ids[starts[:-1]])
        valid = self._stay_apart(
            tokens[pairs], tokens[pairs + 1], np.full(len(pairs), self._never)
        )
        failed = np.zeros(len(offsets) - 1, bool)
        failed[word_ids[starts[pairs[~valid]]]] = True

        token_at = np.full(len(symbols), -1)
        token_at[starts] = np.where(failed[word_ids[starts]], -1, tokens)
        is_long = np.diff(offsets) > LONG_WORD_THRESHOLD
        fallback = (failed & ~is_long)[word_ids]
        token_at[fallback] = self._merge_in_step(symbols[fallback], word_ids[fallback])
        for word_id in np.flatnonzero(failed & is_long):
            span = slice(offsets[word_id], offsets[word_id + 1])
            token_at[span] = self._merge_alone(symbols[span].tolist())
        token_positions = np.flatnonzero(token_at >= 0)
        return token_at[token_positions], np.searchsorted(token_positions, offsets)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, self._never, ranks)

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs whose boundary is not crossed by any merge ranked below ``limit``.

        Repeatedly undoes the most recent merge in each pair. At every step, the two boundary
        tokens must not merge earlier than the merge just undone. Ties go to the leftmost merge.
        """
        is_valid = np.ones(len(left), bool)
        pair_ids = np.arange(len(left))
        while len(pair_ids):
            crosses_boundary = self._rank(left, right) < limit
            is_valid[pair_ids[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            pair_ids = pair_ids[active]
            left = left[active]
            right = right[active]
            split_left = self._born[left] > self._born[right]
            limit = np.where(split_left, self._born[left], self._born[right] + 1)
            left = np.where(split_left, self._right[left], left)
            right = np.where(split_left, right, self._left[right])
        return is_valid

    def _build_trie(self, merges: np.ndarray, is_reachable: np.ndarray) -> None:
        """Build a trie of tokens that encode to themselves. Base symbol ids double as node ids."""
        symbols_of = {
            symbol: [symbol] for symbol in np.flatnonzero(self._born < 0).tolist()
        }
        node_of = {symbol: symbol for symbol in symbols_of}
        children: dict[int, int] = {}
        for left, right, merged in merges[is_reachable].tolist():
            if left in symbols_of and right in symbols_of:
                node = node_of[left]
                for symbol in symbols_of[right]:
                    edge = node * self._size + symbol
                    node = children.setdefault(edge, self._size + len(children))
                symbols_of[merged], node_of[merged] = (
                    symbols_of[left] + symbols_of[right],
                    node,
                )
        self._children = pd.Index(list(children), np.int64)
        self._token_of = np.full(self._size + len(children), -1)
        self._token_of[list(node_of.values())] = list(node_of)

    def _speculate(
        self, symbols: np.ndarray, offsets: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and token ids of the greedy longest matches."""
        end = offsets[1:][word_ids]
        start = np.arange(len(symbols))
        longest_match = symbols.copy()
        match_end = start + 1
        node, depth = symbols, 1
        while len(start):
            in_bounds = start + depth < end[start]
            start, node = start[in_bounds], node[in_bounds]
            child = self._children.get_indexer(
                node * self._size + symbols[start + depth]
            )
            start = start[child >= 0]
            node = child[child >= 0] + self._size
            depth = depth + 1
            token = self._token_of[node]
            matched = start[token >= 0]
            longest_match[matched], match_end[matched] = (
                token[token >= 0],
                matched + depth,
            )

        is_token_start = np.zeros(len(symbols), bool)
        start = offsets[:-1]
        while len(start):
            is_token_start[start] = True
            start = match_end[start][match_end[start] < end[start]]
        return np.flatnonzero(is_token_start), longest_match[is_token_start]

    def _merge_in_step(self, tokens: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Merge each word's lowest-ranked pair until none remain; -1 marks consumed symbols."""
        result = np.full(len(tokens), -1)
        pos = np.arange(len(tokens))
        rank = np.full(len(tokens), self._never)
        stale = pos
        while len(tokens):
            rank[stale] = self._never
            stale = stale[(stale >= 0) & (stale < len(tokens) - 1)]
            stale = stale[word_ids[stale] == word_ids[stale + 1]]
            rank[stale] = self._rank(tokens[stale], tokens[stale + 1])
            word_starts = np.flatnonzero(batches.run_start_mask(word_ids))
            min_keys = np.minimum.reduceat(
                rank << 32 | np.arange(len(tokens)), word_starts
            )
            can_merge = min_keys >> 32 < self._never
            active = np.repeat(can_merge, np.diff(word_starts, append=len(tokens)))
            result[pos[~active]] = tokens[~active]
            merge_idx = min_keys[can_merge] & 0xFFFFFFFF
            tokens[merge_idx], active[merge_idx + 1] = (
                self._merged[rank[merge_idx]],
                False,
            )
            active = np.flatnonzero(active)
            tokens = tokens[active]
            word_ids = word_ids[active]
            pos = pos[active]
            rank = rank[active]
            merge_idx = np.searchsorted(active, merge_idx)
            stale = np.concatenate([merge_idx - 1, merge_idx])
        return result

    def _merge_alone(self, tokens: list[int]) -> list[int]:
        """Encode one word of any length using a min-heap of pairs; -1 marks consumed symbols."""
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap: list[int] = []

        def get_heap_key(pos: int) -> int | None:
            """Pack the pair's rank and position into one int, or return None if it cannot merge."""
            if pos < 0 or tokens[pos] < 0 or next_pos[pos] == len(tokens):
                return None
            pair = tokens[pos] * self._size + tokens[next_pos[pos]]
            return (
                int(self._pairs.get_loc(pair)) << 32 | pos
                if pair in self._pairs
                else None
            )

        def push_pairs(*positions: int) -> None:
            for key in map(get_heap_key, positions):
                if key is not None:
                    heapq.heappush(heap, key)

        push_pairs(*range(len(tokens)))
        while heap:
            rank, pos = divmod(min_key := heapq.heappop(heap), 1 << 32)
            if get_heap_key(pos) == min_key:
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_pairs(prev_pos[pos], pos)
        return tokens
