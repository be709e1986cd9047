"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language sample; the better the
language matches, the fewer phrases are needed. The sample's suffix automaton finds them with one
table lookup per byte, vectorised over thousands of text segments in each task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    col,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    xxhash64,
)

from tripledger.llm import batches
from tripledger.llm.columns import select_id_and_text
from tripledger.llm.suffix_automaton import PhraseCounter, suffix_automaton
from tripledger.sources.readers import create_inline_table

UNDETERMINED = "und"
MAX_LANGUAGES = 1024
EXCERPT_CHARS = 256
SEGMENT_BYTES = 256

# A language that needs this many more bits than another is half as likely.
_BITS_PER_HALVING = 8
_SPACE = ord(" ")
_LETTER_BYTES = batches.byte_lookup_table(
    ascii_lowercase.encode() + bytes(range(128, 256))
)

Samples = Mapping[str, bytes]


def sample_languages(
    labelled_docs: DataFrame,
    sample_bytes: int = 64 * 1024,
    total_bytes: int = 512 * 1024,
) -> dict[str, bytes]:
    """Build the model by sampling normalised ``text`` for each value of ``lang``.

    Each sample is capped at ``sample_bytes``, and their combined size at ``total_bytes``. Samples
    consist of short excerpts from across the table, selected by text hash so that row order and
    duplicates have no effect. If a language has few texts, each contributes several evenly spaced
    excerpts. Rows with no label or no letters are ignored.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.select(
        col("lang").cast("string"), "text", xxhash64("text").alias("draw")
    )
    lang_counts = (
        valid_docs.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    bytes_per_lang = min(sample_bytes, total_bytes // max(len(lang_counts), 1))
    target_excerpts = 2 * bytes_per_lang // EXCERPT_CHARS + 16
    rates = [(lang, target_excerpts / text_count) for lang, text_count in lang_counts]
    rates = create_inline_table(
        labelled_docs.sparkSession, rates, "lang string, rate double"
    )

    docs_with_rate = valid_docs.join(broadcast(rates), "lang")
    sampled = _extract_excerpts(
        docs_with_rate.filter(col("draw") / 2.0**64 + 0.5 <= col("rate"))
    ).distinct()
    excerpts = defaultdict(list)
    for *_, lang, excerpt in sampled.sort(*sampled.columns).take(
        4 * target_excerpts * len(lang_counts)
    ):
        excerpts[lang].append(excerpt)
    text_by_lang = {
        lang: pa.array([" ".join(parts)]) for lang, parts in sorted(excerpts.items())
    }
    return {
        lang: _normalise(text)[0][:bytes_per_lang].tobytes()
        for lang, text in text_by_lang.items()
    }


def identify_languages(docs: DataFrame, samples: Samples) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each document.

    Predictions use only the text. ``bits_per_byte`` is the predicted language's cross-entropy, and
    ``score`` (0 to 1) is its likelihood normalised over all languages. Ties are broken by language
    name. If a text has no letters or there are no samples, it is UNDETERMINED with both metrics 0.
    """
    broadcast_models = _broadcast_language_models(docs, samples)

    def make_transform() -> batches.BatchFunction:
        parser = _CrossParser(broadcast_models.value)
        return lambda batch: pa.record_batch(
            {"doc_id": batch["doc_id"]} | parser(batch["text"])
        )

    schema = "doc_id long, lang_pred string, score double, bits_per_byte double"
    return batches.map_slices(select_id_and_text(docs), "text", make_transform, schema)


def filter_by_language(
    docs: DataFrame,
    samples: Samples,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least ``min_score``.

    ``languages`` restricts the accepted languages. Texts with no letters are always dropped.
    """
    broadcast_models = _broadcast_language_models(docs, samples)
    accepted_langs = [
        lang for lang in samples if languages is None or lang in languages
    ]

    def make_transform() -> batches.BatchFunction:
        parser = _CrossParser(broadcast_models.value)

        def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            predictions = parser(batch["text"])
            is_accepted = np.isin(predictions["lang_pred"], accepted_langs) & (
                predictions["score"] > 0
            )
            return batch.filter(is_accepted & (predictions["score"] >= min_score))

        return filter_batch

    renamed = batches.rename_by_position(docs, but="text")
    return batches.map_slices(renamed, "text", make_transform, renamed.schema).toDF(
        *docs.columns
    )


def _extract_excerpts(sampled_docs: DataFrame) -> DataFrame:
    """Split each text into ``ceil(rate)`` spans, or as many as fit, and take one excerpt each."""
    max_excerpts = greatest(floor(length("text") / EXCERPT_CHARS), lit(1))
    start_expr = (
        f"int(stretch * chars + pmod(draw, greatest(chars - {EXCERPT_CHARS}, 1)) + 1)"
    )
    return (
        sampled_docs.withColumn("stretches", least(ceil("rate"), max_excerpts))
        .withColumn("chars", expr("length(text) div stretches"))
        .withColumn("stretch", expr("explode(sequence(0, stretches - 1))"))
        .selectExpr(
            "stretch",
            "draw",
            "lang",
            f"substr(text, {start_expr}, {EXCERPT_CHARS}) AS text",
        )
    )


def _broadcast_language_models(docs: DataFrame, samples: Samples):
    """Broadcast each language's sample size and suffix automaton (under three edges per byte)."""
    models = {
        lang: (len(text), suffix_automaton(text))
        for lang, text in sorted(samples.items())
    }
    return docs.sparkSession.sparkContext.broadcast(models)


class _CrossParser:
    """Cross-parses texts against every language and predicts the one needing the fewest bits."""

    def __init__(self, models: Mapping[str, tuple[int, np.ndarray]]) -> None:
        self._names = np.array([*models, UNDETERMINED], object)
        self._counters = [PhraseCounter(edges) for _, edges in models.values()]
        # A phrase costs a pointer into the sample plus one byte, which corrects for sample size.
        self._phrase_bits = np.array(
            [[np.log2(size + 1) + 8] for size, _ in models.values()]
        )

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        texts = batches.sanitize_utf8(texts).cast(pa.large_string())
        lang_ids = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        entropy = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self._counters and has_letters.any():
            data, offsets = _normalise(texts.filter(has_letters))
            segments, text_starts = _split_into_segments(data, offsets)
            phrase_counts = [
                np.add.reduceat(counter(segments), text_starts)
                for counter in self._counters
            ]
            bits = np.array(phrase_counts) * self._phrase_bits
            min_bits = bits.min(axis=0)
            lang_ids[has_letters] = bits.argmin(axis=0)
            score[has_letters] = 1 / np.exp2((min_bits - bits) / _BITS_PER_HALVING).sum(
                axis=0
            )
            entropy[has_letters] = min_bits / np.diff(offsets)
        return {
            "lang_pred": self._names[lang_ids],
            "score": score,
            "bits_per_byte": entropy,
        }


def _normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad each text, collapsing each run of ASCII non-letters to one space."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    data, offsets = batches.to_flat_bytes(padded)
    is_letter = _LETTER_BYTES[data]
    drop_mask = ~(is_letter | np.roll(is_letter, 1))
    drop_mask[offsets[:-1]] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets)
    return np.where(is_letter, data, _SPACE)[~drop_mask], offsets


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as zero-padded columns of SEGMENT_BYTES, and each text's first column index.

    Each column starts a new phrase, which adds at most one phrase per column for any language.
    """
    lengths = np.diff(offsets)
    segment_offsets = batches.lengths_to_offsets(-(-lengths // SEGMENT_BYTES))
    segment_lengths = np.full(segment_offsets[-1], SEGMENT_BYTES)
    segment_lengths[segment_offsets[1:] - 1] = (lengths - 1) % SEGMENT_BYTES + 1
    segments = np.zeros((segment_offsets[-1], SEGMENT_BYTES), np.uint8)
    segments[np.arange(SEGMENT_BYTES) < segment_lengths[:, None]] = data
    return np.ascontiguousarray(segments.T), segment_offsets[:-1]
