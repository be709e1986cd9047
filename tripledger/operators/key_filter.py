"""Hash-based prefilters that prune non-matching rows before a join or aggregation.

Keys are compared by a 64-bit hash, which is much cheaper to shuffle than a full row. There are no
false negatives, and a hash collision only passes an extra row to the exact comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tripledger.sources.scratch import materialize

MAX_BROADCAST_KEYS = 2_000_000

Key = Sequence[Column | str]


class KeyFilter:
    """Hashes of the keys that occur ``at_least`` times. Construction scans the table eagerly."""

    def __init__(self, df: DataFrame, key: Key, at_least: int = 1) -> None:
        counts = df.groupBy(xxhash64(*key).alias("_fingerprint")).count()
        self._fingerprints = materialize(
            counts.filter(col("count") >= at_least).drop("count")
        )
        self._size = self._fingerprints.count()
        self._types = _key_types(df, key)

    def split(self, df: DataFrame, key: Key) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite non-matches and candidate matches, without a shuffle.

        Every row is a candidate if there are too many keys to broadcast or the key types differ.
        """
        if not self._size:
            return df, df.limit(0)
        if self._size > MAX_BROADCAST_KEYS or self._types != _key_types(df, key):
            return df.limit(0), df
        hashes_df = broadcast(self._fingerprints)
        condition = xxhash64(*key) == col("_fingerprint")
        return df.join(hashes_df, condition, "left_anti"), df.join(
            hashes_df, condition, "left_semi"
        )


def split_duplicate_candidates(df: DataFrame, key: Key) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a guaranteed unique key and candidate duplicates."""
    return KeyFilter(df, key, at_least=2).split(df, key)


def possible_matches(df: DataFrame, other_df: DataFrame, key: Key) -> DataFrame:
    """Return all rows of ``df`` whose key is in ``other_df``, possibly with false positives."""
    return KeyFilter(other_df, key).split(df, key)[1]


def _key_types(df: DataFrame, key: Key) -> list[str]:
    return [dtype for _, dtype in df.select(*key).dtypes]
