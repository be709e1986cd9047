"""Join helpers and dimension surrogate key lookups. Lookups never drop unmatched facts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, isnull, lit, pmod, xxhash64

from tripledger.functions.values import Expr, as_column
from tripledger.sources.scratch import materialize

UNKNOWN_KEY = -1
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if a flat table's estimated size is at most ``max_bytes``.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skew.
    Estimating the size scans the table, so pass a materialized DataFrame.
    """
    return broadcast(df) if fits_in_broadcast(df, max_bytes) else df


def fits_in_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether a flat table's estimated size is at most ``max_bytes``."""
    string_sizes = [
        f"nvl(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{8 * (len(df.columns) + 1)}L", *string_sizes])
    return (df.selectExpr(f"sum({row_bytes})").collect()[0][0] or 0) <= max_bytes


def broadcast_anti_join(
    df: DataFrame, keys_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame | None:
    """Anti-join without shuffling ``df``, or return None if ``keys_df`` is too large to broadcast.

    A large set of BIGINT keys is packed into a bitmap of 64-bit words, compressing dense ranges.
    """
    if fits_in_broadcast(keys_df, max_bytes):
        return df.join(broadcast(keys_df), keys_df.columns, "left_anti")
    if [dtype for _, dtype in keys_df.dtypes] != ["bigint"]:
        return None
    word_index = f"shiftright(`{keys_df.columns[0]}`, 6)"
    bit_index = f"int(`{keys_df.columns[0]}` & 63)"
    keys_by_word = keys_df.groupBy(expr(f"{word_index} AS _word"))
    bitmap_df = materialize(
        keys_by_word.agg(expr(f"bit_or(shiftleft(1L, {bit_index})) AS _bits"))
    )
    if not fits_in_broadcast(bitmap_df, max_bytes):
        return None
    joined_df = df.join(broadcast(bitmap_df), expr(f"{word_index} = _word"), "left")
    return joined_df.filter(f"_bits IS NULL OR bit_get(_bits, {bit_index}) = 0").drop(
        *bitmap_df.columns
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], *salt_cols: str
) -> DataFrame:
    """Left-join a skewed DataFrame to a lookup table of any size with one row per key.

    Salting by a hash of ``salt_cols`` distributes each key across shuffle partitions. Lookup rows
    are replicated only for the salts their key uses, which avoids needless copies of rare keys.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", pmod(xxhash64(*salt_cols), lit(num_salts)))
    replicated_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")


def lookup_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    natural_key: str,
    surrogate_key: str,
) -> DataFrame:
    """Add ``surrogate_key`` by matching ``join_key`` to the natural key, using -1 if unmatched."""
    # Grouping proves the join key is unique, so Catalyst can eliminate the join if it is unused.
    by_natural_key = dimension.groupBy(expr(f"{natural_key} AS _member"))
    lookup_df = by_natural_key.agg(expr(f"max({surrogate_key}) AS _key"))
    return _resolve_surrogate_key(
        facts, lookup_df, expr(f"{join_key} = _member"), surrogate_key
    )


def lookup_as_of(
    facts: DataFrame,
    dimension: DataFrame,
    roles: Mapping[str, str],
    natural_key: str,
    surrogate_key: str,
    at: Expr,
) -> DataFrame:
    """Add the surrogate key of the SCD Type 2 version valid as of ``at``, using -1 if unmatched.

    ``roles`` maps each output column to its join key in ``facts``, to support role-playing
    dimensions. The equality condition on the natural key keeps each join a hash join.
    """
    versions = dimension.selectExpr(
        f"{natural_key} AS _member",
        f"{surrogate_key} AS _key",
        "valid_from AS _from",
        "valid_to AS _to",
    )
    is_valid = valid_at(at, "_from", "_to")
    for output_col, join_key in roles.items():
        facts = _resolve_surrogate_key(
            facts, versions, expr(f"{join_key} = _member") & is_valid, output_col
        )
    return facts


def valid_at(
    at: Expr, valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> Column:
    """Test whether ``at`` is in ``[valid_from, valid_to)``. A null ``valid_to`` is open-ended."""
    as_of = as_column(at)
    start = as_column(valid_from)
    end = as_column(valid_to)
    return (start <= as_of) & (isnull(end) | (as_of < end))


def _resolve_surrogate_key(
    facts: DataFrame, lookup_df: DataFrame, condition: Column, output_col: str
) -> DataFrame:
    key = expr(f"coalesce(_key, {UNKNOWN_KEY})")
    return (
        facts.join(lookup_df, condition, "left")
        .withColumn(output_col, key)
        .drop(*lookup_df.columns)
    )
