"""Find repeated n-grams in a shard of one host's pages, stored as a single token stream."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripledger.llm import batches


def build_suffix_array(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first ``depth`` symbols, and their ranks.

    Uses prefix doubling. Suffixes with equal prefixes share a rank and are ordered by position.
    """
    rank = symbols.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = rank << 32 | np.pad(rank, (0, step))[step:]
        order = np.argsort(keys, kind="stable")
        rank[order] = sorted_ranks = np.cumsum(batches.run_start_mask(keys[order]))
        prefix_length += step
        if prefix_length >= depth:
            return order, sorted_ranks


class PageShard:
    """The concatenated token streams of a group of pages.

    A run is an n-gram of ``ngram_size`` tokens that contains at least one word. Any longer
    repeated sequence is the union of the overlapping n-grams it contains.
    """

    def __init__(self, streams: Sequence[bytes], ngram_size: int) -> None:
        lines = pc.split_pattern(pa.array(streams, pa.large_string()), "\n")
        tokens = pc.split_pattern(lines.flatten(), " ")
        self._length = ngram_size
        self._n_pages = len(streams)
        self._tokens = tokens.flatten()
        self._line = pc.list_parent_indices(tokens).to_numpy()
        self._page = pc.list_parent_indices(lines).to_numpy()[self._line]
        self.is_word = (self._line - lines.offsets.to_numpy()[self._page]) % 2 == 1

    def repeated_runs(self, min_pages: float) -> pa.Array:
        """Return the n-grams that occur on at least ``min_pages`` pages."""
        encoded = self._tokens.dictionary_encode()
        starts, rank = build_suffix_array(encoded.indices.to_numpy(), self._length)
        is_valid = (self._in_window(self.is_word) > 0)[starts]
        starts, rank = starts[is_valid], rank[is_valid]
        is_new_ngram = batches.run_start_mask(rank)
        page_counts = np.bincount(
            rank[is_new_ngram | batches.run_start_mask(self._page[starts])]
        )
        return self._spell(starts[is_new_ngram & (page_counts[rank] >= min_pages)])

    def locate(self, ngrams: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of every n-gram occurrence and its index in ``ngrams``."""
        ngrams = ngrams.cast(pa.large_string())
        in_vocab = pc.is_in(self._tokens, pc.split_pattern(ngrams, " ").flatten())
        in_vocab = self._in_window(in_vocab.to_numpy(zero_copy_only=False))
        starts = np.flatnonzero(in_vocab == self._length)
        indices = (
            pc.index_in(self._spell(starts), ngrams)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        return starts[indices >= 0], indices[indices >= 0]

    def count_pages(self, ngrams: pa.Array) -> np.ndarray:
        """Count the distinct pages that contain each n-gram."""
        starts, ngram_ids = self.locate(ngrams)
        ngram_page_keys = np.unique(ngram_ids * self._n_pages + self._page[starts])
        return np.bincount(ngram_page_keys // self._n_pages, minlength=len(ngrams))

    def words_outside(self, starts: np.ndarray) -> np.ndarray:
        """Return a mask of the word tokens that remain after removing the n-grams at ``starts``.

        Segments shorter than an n-gram are kept or removed with the majority of their block. For
        example, a date inside a repeated notice is removed, while a common first word of a unique
        sentence is kept.
        """
        covered = batches.window_coverage_mask(starts, self._length, len(self._tokens))
        segment_id = np.cumsum(
            batches.run_start_mask(covered) | batches.run_start_mask(self._line)
        )
        mostly_covered = 2 * np.bincount(self._line, covered) > np.bincount(self._line)
        is_long_segment = np.bincount(segment_id)[segment_id] >= self._length
        return self.is_word & ~np.where(
            is_long_segment, covered, mostly_covered[self._line]
        )

    def share_of_page(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each page's words selected by ``mask``."""
        selected_counts = np.bincount(self._page, mask)
        return selected_counts / np.maximum(np.bincount(self._page, self.is_word), 1)

    def choose(
        self, page_mask: np.ndarray, if_true: np.ndarray, if_false: np.ndarray
    ) -> np.ndarray:
        """Combine token masks: ``if_true`` for pages in ``page_mask``, otherwise ``if_false``."""
        return np.where(page_mask[self._page], if_true, if_false)

    def texts(self, mask: np.ndarray) -> pa.Array:
        """Return each page's selected words, joined by spaces."""
        offsets = batches.lengths_to_offsets(
            np.bincount(self._page[mask], minlength=self._n_pages)
        )
        return _join_tokens(self._tokens.filter(mask), offsets)

    def _in_window(self, mask: np.ndarray) -> np.ndarray:
        """Sum ``mask`` over the window starting at each token; 0 if it crosses a page boundary."""
        padding = self._length - 1
        prefix_sums = np.pad(batches.lengths_to_offsets(mask), (0, padding), "edge")
        end_page = np.pad(self._page, (0, padding), constant_values=-1)[padding:]
        return (prefix_sums[self._length :] - prefix_sums[: len(mask)]) * (
            end_page == self._page
        )

    def _spell(self, starts: np.ndarray) -> pa.Array:
        tokens = self._tokens.take((starts[:, None] + np.arange(self._length)).ravel())
        return _join_tokens(tokens, np.arange(len(starts) + 1) * self._length)


def _join_tokens(tokens: pa.Array, offsets: np.ndarray) -> pa.Array:
    lists = pa.LargeListArray.from_arrays(offsets, tokens)
    return pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
