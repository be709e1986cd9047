"""Small relational helpers that the DataFrame API lacks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tripledger.functions.values import Expr, as_column


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def update_where(
    df: DataFrame, condition: Expr, values: Mapping[str, object]
) -> DataFrame:
    """Set columns to literals or expressions on the rows that match the condition."""
    predicate = as_column(condition)
    return df.withColumns(
        {
            name: when(predicate, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left or semi join, keeping the join keys from ``left``."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def aggregate_to_rows(
    df: DataFrame,
    label_col: str,
    aggregates: Mapping[object, Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute several sets of aggregates in one pass, and return each set as a labelled row."""
    structs = [
        struct(
            lit(key).alias(label_col),
            *(agg.alias(name) for name, agg in metrics.items()),
        )
        for key, metrics in aggregates.items()
    ]
    return (
        df.groupBy(*by).agg(array(*structs).alias("_rows")).select(*by, inline("_rows"))
    )
