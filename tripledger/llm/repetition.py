"""Quality rules based on repetition within a document.

Each task computes rolling n-gram hashes over a batch of documents, extending them by one word per
iteration. An n-gram can only repeat if its (n - 1)-word prefix does, so each iteration prunes the
candidate positions. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import count
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from tripledger.llm import batches
from tripledger.llm.columns import select_id_and_text

SYMBOLS = b"#*$%&|<>"

# Maximum fraction of characters in duplicate n-grams, keyed by n (Rae et al., 2021, table A1).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. A value equal to its threshold passes."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_dup_line_coverage: float = 0.2
    max_ngram_coverage: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)

    def base_failures(self) -> dict[str, Column]:
        """Return the failure conditions of the basic word-count rules, keyed by rule name."""
        n_words = col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repeat_words": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
        }

    def failures(self) -> dict[str, Column]:
        """Return the failure conditions of all rules, keyed by rule name."""
        ngram_failures = {
            f"dup_{n}grams": col(f"dup_{n}gram_coverage") > limit
            for n, limit in self.max_ngram_coverage.items()
        }
        return {
            **self.base_failures(),
            "symbols": col("n_symbols") > self.max_symbols_per_word * col("n_words"),
            "dup_lines": col("dup_line_coverage") > self.max_dup_line_coverage,
            **ngram_failures,
        }


def evaluate_quality(
    docs: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return ``measure_repetition`` metrics plus ``base_failed``, ``failed_rules`` and ``kept``.

    A text with no words fails as too short. Rows are evaluated independently, including duplicates.
    """
    metrics = measure_repetition(
        docs, tuple(rules.max_ngram_coverage), rules.repeat_window
    )
    failed_rules = array(
        *(when(failed, name) for name, failed in rules.failures().items())
    )
    return (
        metrics.withColumn("base_failed", reduce(or_, rules.base_failures().values()))
        .withColumn("failed_rules", array_compact(failed_rules))
        .withColumn("kept", size("failed_rules") == 0)
    )


def measure_repetition(
    docs: DataFrame, ngram_sizes: Sequence[int], window: int = 5
) -> DataFrame:
    """Compute exact repetition metrics per document. All are 0 for a text with no words.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and SYMBOLS.
    - ``n_lines``, ``n_dup_lines``, ``dup_line_coverage``: non-blank lines, those that duplicate an
      earlier line, and the fraction of line characters in those duplicates.
    - ``n_repeat_words``: words in a repeated ``window``-word span, including its first occurrence.
    - ``dup_<n>gram_coverage`` for each of ``ngram_sizes``: the fraction of ``word_chars`` in
      n-grams that duplicate an earlier one. Characters in overlapping n-grams are counted once.
    """
    counts = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    ratios = ("dup_line_coverage", *(f"dup_{n}gram_coverage" for n in ngram_sizes))
    dtypes = (
        {"doc_id": "long"}
        | dict.fromkeys(counts, "long")
        | dict.fromkeys(ratios, "double")
    )

    def compute_metrics(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"]
        metrics = {"doc_id": batch["doc_id"], "n_symbols": _count_symbols(texts)}
        metrics |= _compute_line_metrics(texts) | _compute_word_metrics(
            texts, ngram_sizes, window
        )
        return pa.record_batch({name: metrics[name] for name in dtypes})

    schema = ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
    return batches.map_slices(
        select_id_and_text(docs), "text", lambda: compute_metrics, schema
    )


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = batches.to_flat_bytes(texts)
    return np.diff(
        np.searchsorted(
            np.flatnonzero(batches.byte_lookup_table(SYMBOLS)[data]), offsets
        )
    )


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    doc, line_ids, lengths = _factorize_parts(pc.split_pattern(texts, "\n"))
    doc_sum = partial(_sum_per_document, len(texts))
    is_dup = _first_occurrence_indices(doc * len(line_ids) + line_ids) != np.arange(
        len(line_ids)
    )
    return {
        "n_lines": doc_sum(doc),
        "n_dup_lines": doc_sum(doc[is_dup]),
        "dup_line_coverage": doc_sum(doc[is_dup], lengths[is_dup])
        / np.maximum(doc_sum(doc, lengths), 1),
    }


def _compute_word_metrics(
    texts: pa.Array, ngram_sizes: Sequence[int], window: int
) -> dict[str, np.ndarray]:
    doc, word_ids, lengths = _factorize_parts(pc.ascii_split_whitespace(texts))
    doc_sum = partial(_sum_per_document, len(texts))
    metrics = {"n_words": doc_sum(doc), "word_chars": doc_sum(doc, lengths)}
    for n, starts, is_dup in _find_repeated_ngrams(
        doc, word_ids, max([window, *ngram_sizes])
    ):
        if n == window:
            metrics["n_repeat_words"] = doc_sum(
                doc[batches.window_coverage_mask(starts, n, len(doc))]
            )
        if n in ngram_sizes:
            is_covered = batches.window_coverage_mask(starts[is_dup], n, len(doc))
            covered_chars = doc_sum(doc[is_covered], lengths[is_covered])
            metrics[f"dup_{n}gram_coverage"] = covered_chars / np.maximum(
                metrics["word_chars"], 1
            )
    return metrics


def _factorize_parts(parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, dictionary code and character length of each non-blank part."""
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()[codes]
        > 0
    )
    doc = pc.list_parent_indices(parts).to_numpy()[non_blank]
    codes = codes[non_blank]
    return doc, codes, pc.utf8_length(encoded.dictionary).to_numpy()[codes]


def _find_repeated_ngrams(
    doc: np.ndarray, word_ids: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, start positions, non-first occurrence mask) for n-grams repeated in a document."""
    doc = np.append(doc, -1)
    starts = np.arange(len(word_ids))
    groups = doc[starts]
    hashes = doc[starts].astype(np.uint64)
    for n in range(1, max_n + 1):
        in_doc = doc[starts + n - 1] == doc[starts]
        starts = starts[in_doc]
        hashes, groups = _extend_rolling_hashes(
            hashes[in_doc], groups[in_doc], word_ids[starts + n - 1]
        )
        is_dup = groups != np.arange(len(groups))
        is_repeated = np.bincount(groups, minlength=len(groups))[groups] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        groups = groups[is_repeated]
        yield n, starts, is_dup[is_repeated]


def _extend_rolling_hashes(
    hashes: np.ndarray, groups: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes extended by one word and the index of each n-gram's first occurrence.

    Hash matches are verified against the prefix's group and the new word. On a collision, retry
    with a different multiplier and the group ids mixed into the hashes.
    """
    for attempt in count():
        multiplier = np.uint64(pow(0x9E3779B97F4A7C15, attempt + 1, 2**64))
        extended = hashes * multiplier + word_ids.astype(np.uint64)
        first = _first_occurrence_indices(extended)
        if np.array_equal(groups[first], groups) and np.array_equal(
            word_ids[first], word_ids
        ):
            return extended, first
        hashes = hashes + groups.astype(np.uint64)


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.flatnonzero(batches.run_start_mask(np.maximum.accumulate(codes)))[codes]


def _sum_per_document(
    n_docs: int, doc: np.ndarray, amounts: np.ndarray | None = None
) -> np.ndarray:
    return np.bincount(doc, amounts, n_docs).astype(np.int64)
