"""Deterministic deduplication by key and sort order, independent of input order or partitioning.

Uses aggregations rather than ranking windows, so duplicates are combined map-side before the
shuffle. Even a heavily skewed key reaches its reducer as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct


def group_by_key(df: DataFrame, key: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate by key, treating values with the same string form as equal, like a content hash.

    Equivalent to ``groupBy``, except that 0.0 and -0.0 stay distinct and keep their signs. Grouping
    on the values shuffles far less than grouping on their hash, and each key is hashed only once.
    """
    dtypes = dict(df.dtypes)
    sign_cols = {
        name: f"_minus_zero_{name}" for name in key if dtypes.get(name) == "double"
    }
    negative_zero_flags = [
        expr(f"`{name}` = 0 AND string(`{name}`) = '-0.0' AS `{sign_col}`")
        for name, sign_col in sign_cols.items()
    ]
    signed_keys = {
        name: expr(f"if(`{sign_col}`, -`{name}`, `{name}`)")
        for name, sign_col in sign_cols.items()
    }
    agg_df = df.groupBy(*key, *negative_zero_flags).agg(*aggregates)
    return (
        agg_df.withColumns(signed_keys).drop(*sign_cols.values())
        if sign_cols
        else agg_df
    )


def count_by_key(
    df: DataFrame, key: Sequence[str], count_col: str = "copies"
) -> DataFrame:
    """Return the row count for each distinct key."""
    return group_by_key(df, key, count("*").alias(count_col))


def ascending_sort_key(
    order_by: Sequence[str], tiebreakers: Sequence[str] = ()
) -> Column:
    """Build a struct that sorts like ``ORDER BY order_by NULLS LAST, tiebreakers``."""
    sort_exprs = [f"`{name}` IS NULL AS `_no_{name}`, `{name}`" for name in order_by]
    return expr(
        f"struct({', '.join([*sort_exprs, *(f'`{name}`' for name in tiebreakers)])})"
    )


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the first row per key (nulls last), adding ``aggregates`` over all the key's rows."""
    tiebreakers = [name for name in df.columns if name not in (*key, *order_by)]
    return _deduplicate(
        df, key, F.min(ascending_sort_key(order_by, tiebreakers)), aggregates
    )


def keep_last(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the last row per key in ``order_by`` order, preferring non-null values."""
    tiebreakers = [name for name in df.columns if name not in (*key, *order_by)]
    return _deduplicate(df, key, F.max(struct(*order_by, *tiebreakers)), aggregates)


def _deduplicate(
    df: DataFrame,
    key: Sequence[str],
    row_selector: Column,
    aggregates: dict[str, Column],
) -> DataFrame:
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    columns = [
        f"`{name}`" if name in key else f"_survivor.`{name}`" for name in df.columns
    ]
    return group_by_key(
        df, key, row_selector.alias("_survivor"), *agg_exprs
    ).selectExpr(*columns, *aggregates)
