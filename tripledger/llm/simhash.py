"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

When split into k // 2 + 1 segments, two fingerprints within Hamming distance k differ by at most
one bit in some segment. Each segment is therefore indexed once per bit with that bit wildcarded;
fingerprints that share a signature are joined and their distance is verified. Fingerprints are
deduplicated before indexing, and oversized buckets use an exact fallback with no pairwise
comparisons, so the work is linear in the number of distinct fingerprints regardless of skew.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    posexplode,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tripledger.llm import batches
from tripledger.llm.columns import null_to_empty
from tripledger.llm.components import find_component_roots
from tripledger.llm.groups import (
    select_survivors,
    filter_survivors,
    row_identity_columns,
)
from tripledger.operators.lookup import broadcast_if_small, salted_left_join
from tripledger.sources.scratch import materialize

BITS = 64
SEED = 42
MAX_DISTANCE = 4
MAX_BUCKET_SIZE = 16

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Shingles are word n-grams, built after ASCII lowercasing and splitting on ASCII whitespace.

    Returns one row per input row: ``doc_id``, the BIGINT ``fingerprint``, ``component_id`` (the
    group's smallest id), ``group_size``, ``kept``, and ``text_hash``, which distinguishes rows that
    share an id. ``kept`` marks exactly one row per group, with the smallest id, even if that row is
    duplicated. Texts with no words have fingerprint 0 and are linked like any other.
    """
    hashed = materialize(_fingerprints(docs, shingle_words))
    roots = find_component_roots(link_fingerprints(hashed, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = salted_left_join(hashed, roots, ["fingerprint"], "row_id")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    return select_survivors(with_roots, "root").selectExpr(
        "doc_id",
        "fingerprint",
        "keep_id AS component_id",
        "group_size",
        "kept",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, preserving all columns."""
    return filter_survivors(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def link_fingerprints(
    df: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return enough ``fingerprint`` pairs within ``max_distance`` bits to connect all such pairs.

    Signature buckets larger than ``max_bucket_size`` are never self-joined. That limit affects
    which edges are returned, but not the resulting connected components.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    bucket_keys = ["variant", "signature"]
    signatures = (
        _distinct_fingerprints(df)
        .select(
            "*",
            posexplode(_bigint_array_literal(_signature_masks(max_distance))).alias(
                "variant", "mask"
            ),
        )
        .selectExpr("variant", "fingerprint & mask AS signature", "fingerprint")
    )
    shared_buckets = materialize(
        signatures.groupBy(*bucket_keys).count().filter("count > 1")
    )
    members = materialize(
        signatures.join(broadcast_if_small(shared_buckets), bucket_keys)
    )

    small_buckets = members.filter(col("count") <= max_bucket_size).select(
        *bucket_keys, "fingerprint"
    )
    candidates = small_buckets.toDF(*bucket_keys, "a").join(
        small_buckets.toDF(*bucket_keys, "b"), bucket_keys
    )
    verified = candidates.filter(
        f"a < b AND bit_count(a ^ b) <= {max_distance}"
    ).select("a", "b")
    large_bucket_members = _distinct_fingerprints(
        members.filter(col("count") > max_bucket_size)
    )
    return verified.union(_link_at_midpoints(large_bucket_members, max_distance))


def _distinct_fingerprints(df: DataFrame) -> DataFrame:
    """Deduplicate fingerprints and repartition to prevent coalescing before they are exploded."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.select("fingerprint")
        .distinct()
        .repartition(n_partitions, xxhash64("fingerprint"))
    )


def _signature_masks(max_distance: int) -> list[int]:
    """Return the bitmask for each signature variant.

    For an even distance the last segment needs no wildcard: if every other segment differs by two
    bits, the last one must match exactly.
    """
    segments = np.array_split(np.arange(BITS), max_distance // 2 + 1)
    masks = []
    for segment_number, segment in enumerate(segments, start=1):
        bits = [1 << bit for bit in segment.tolist()]
        exact_match = segment_number == len(segments) and max_distance % 2 == 0
        masks += (
            [sum(bits)] if exact_match else [sum(bits) - wildcard for wildcard in bits]
        )
    return masks


def _link_at_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect fingerprints within ``max_distance`` bits using a fixed fan-out per fingerprint.

    Any such pair has a midpoint within floor(max_distance / 2) bits of one fingerprint and
    ceil(max_distance / 2) bits of the other. Each fingerprint in a midpoint's outer radius is
    linked to the smallest one in its inner radius, which is valid by the triangle inequality.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    bits = [1 << bit for bit in range(BITS)]
    flip_masks = [
        sum(subset) for n in range(outer_radius + 1) for subset in combinations(bits, n)
    ]
    hub = F.min(when(bit_count("flip") <= inner_radius, col("fingerprint")))
    return (
        fingerprints.withColumn("flip", explode(_bigint_array_literal(flip_masks)))
        .withColumn("hub", hub.over(Window.partitionBy(expr("fingerprint ^ flip"))))
        .filter("hub <> fingerprint")
        .select("hub", "fingerprint")
    )


def _bigint_array_literal(patterns: Iterable[int]) -> Column:
    """Convert unsigned bit patterns to a BIGINT array literal."""
    signed = np.array(list(patterns), np.uint64).view(np.int64)
    return expr(f"array({', '.join(f'{value}L' for value in signed)})")


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's identity columns and SimHash ``fingerprint``."""
    texts = docs.select(*row_identity_columns(), null_to_empty("text"))

    def compute_simhash(batch: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = _majority_bits(
            *_hash_shingles(batch["text"], shingle_words), len(batch)
        )
        return batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )

    schema = texts.drop("text").schema.add("fingerprint", "long")
    return batches.map_slices(texts, "text", lambda: compute_simhash, schema)


def _hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash and document index of each shingle of ``n_words`` words.

    A text with fewer words forms a single shingle. All words are concatenated into one buffer,
    each followed by a space, so every shingle is a slice of that buffer.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(non_empty)
    doc_idx = pc.list_parent_indices(tokens).to_numpy()[non_empty]
    empty = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    buffer, offsets = batches.to_flat_bytes(
        pc.binary_join_element_wise(words, empty, space)
    )

    doc_ends = np.cumsum(np.bincount(doc_idx))[doc_idx]
    starts = np.flatnonzero(
        batches.run_start_mask(doc_idx)
        | (np.arange(len(doc_idx)) + n_words <= doc_ends)
    )
    end_offsets = offsets[np.minimum(starts + n_words, doc_ends[starts])] - 1
    shingles = map(
        buffer.tobytes().__getitem__,
        map(slice, offsets[starts].tolist(), end_offsets.tolist()),
    )
    return (
        np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(starts)),
        doc_idx[starts],
    )


def _majority_bits(hashes: np.ndarray, doc_idx: np.ndarray, n_docs: int) -> np.ndarray:
    """Return, for each document, the bits that are set in more than half of its hashes."""
    bin_offsets = doc_idx * 256
    octets = hashes.view(np.uint8).reshape(-1, 8)
    histograms = (
        np.bincount(bin_offsets + octet, minlength=256 * n_docs) for octet in octets.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    bits = 2 * bit_counts > np.bincount(doc_idx, minlength=n_docs)[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
