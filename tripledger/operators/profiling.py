"""Schema-agnostic data profiling. Extra columns or candidate keys never add table scans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, TimestampNTZType

from tripledger.functions.values import Expr, as_column, nan_to_null, safe_divide
from tripledger.operators.lookup import broadcast_if_small
from tripledger.operators.reshape import (
    aggregate_to_rows,
    join_null_safe,
    union_by_name,
)
from tripledger.operators.rules import Rule, flag_array
from tripledger.sources.scratch import materialize

# HLL sketches with 2^14 buckets have a 0.8% standard error and are exact for a few hundred values.
SKETCH_BITS = 14


def with_share(
    df: DataFrame, name: str, measure: str = "row_count", within: Sequence[str] = ()
) -> DataFrame:
    """Add each aggregated row's share of the grand or group total, or null if that total is 0."""
    if within:
        group_total = F.sum(measure).over(Window.partitionBy(*within))
        return df.withColumn(name, safe_divide(measure, group_total))
    df = materialize(df)
    return df.withColumn(name, safe_divide(measure, df.agg(F.sum(measure)).scalar()))


def column_nulls(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type, null count and null rate."""
    row_count = count("*")
    metrics = {
        name: {
            "ordinal": lit(ordinal),
            "data_type": lit(data_type),
            "total_rows": row_count,
            "null_rows": row_count - count(name),
        }
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    }
    profile_df = aggregate_to_rows(df, "column_name", metrics)
    return profile_df.withColumn("null_share", safe_divide("null_rows", "total_rows"))


def column_ranges(df: DataFrame) -> DataFrame:
    """Return the min and max of each numeric and ``timestamp_ntz`` column, ignoring null and NaN."""
    metrics = {}
    for field in df.schema:
        if isinstance(field.dataType, NumericType):
            kind = "number"
            value = nan_to_null(col(field.name).cast("double"))
        elif isinstance(field.dataType, TimestampNTZType):
            kind, value = "time", col(field.name)
        else:
            continue
        metrics[field.name] = {
            "total_rows": count("*"),
            "value_rows": count(value),
            **dict.fromkeys(["min_number", "max_number"], expr("CAST(NULL AS double)")),
            **dict.fromkeys(
                ["min_time", "max_time"], expr("CAST(NULL AS timestamp_ntz)")
            ),
            f"min_{kind}": F.min(value),
            f"max_{kind}": F.max(value),
        }
    return aggregate_to_rows(df, "column_name", metrics)


def null_patterns(df: DataFrame) -> DataFrame:
    """Count rows by their combination of null columns, listed in the ``null_columns`` array."""
    null_mask_df = df.selectExpr(
        *(f"`{name}` IS NULL AS `{name}`" for name in df.columns)
    )
    null_cols = flag_array([Rule(name, col(name)) for name in df.columns])
    counts_df = null_mask_df.groupBy(*df.columns).agg(count("*").alias("_rows"))
    return counts_df.select(
        null_cols.alias("null_columns"), col("_rows").alias("row_count")
    )


def rule_shares(df: DataFrame, rules: Sequence[Rule], label_col: str) -> DataFrame:
    """Return the hit count, total row count and hit rate per rule, including rules with no hits."""
    row_count = count("*")
    metrics = {
        rule.name: {
            "hit_rows": count_if(as_column(rule.condition)),
            "total_rows": row_count,
        }
        for rule in rules
    }
    hits_df = aggregate_to_rows(df, label_col, metrics)
    return hits_df.withColumn("share", safe_divide("hit_rows", "total_rows"))


def hit_rates(
    df: DataFrame, by: Sequence[Expr], name: str, condition: Expr
) -> DataFrame:
    """Return each group's ``row_count``, ``<name>_rows`` matching the condition, and match rate."""
    counts_df = df.groupBy(*map(as_column, by)).agg(
        count("*").alias("row_count"),
        count_if(as_column(condition)).alias(f"{name}_rows"),
    )
    return counts_df.withColumn(
        f"{name}_rate", safe_divide(f"{name}_rows", "row_count")
    )


def key_collisions(
    df: DataFrame, keys: Mapping[object, Sequence[str]], label_col: str
) -> DataFrame:
    """Count distinct values, duplicated values and rows lost to deduplication per candidate key.

    Rows can only collide on a key if they also collide on the columns shared by all keys. A single
    shuffle finds that small subset, and each key is then evaluated on the subset only.
    """
    row_count, candidates_df = df.count(), df
    if shared_cols := [
        name for name in df.columns if all(name in key for key in keys.values())
    ]:
        duplicate_keys_df = materialize(
            df.groupBy(*shared_cols).count().filter("count > 1").drop("count")
        )
        candidates_df = join_null_safe(
            df, broadcast_if_small(duplicate_keys_df), shared_cols, "left_semi"
        )
    key_cols = [
        name for name in df.columns if any(name in key for key in keys.values())
    ]
    counts_df = materialize(
        candidates_df.groupBy(*key_cols).agg(count("*").alias("_copies"))
    )
    summaries = [
        counts_df.groupBy(*key)
        .agg(F.sum("_copies").alias("_copies"))
        .selectExpr(
            f"{row_count}L - coalesce(sum(_copies - 1), 0) AS distinct_keys",
            "count_if(_copies > 1) AS colliding_keys",
            "coalesce(sum(_copies - 1), 0) AS surplus_rows",
            "coalesce(max(_copies), 0) AS largest_group",
        )
        .select(lit(name).alias(label_col), "*")
        for name, key in keys.items()
    ]
    return union_by_name(summaries)


def offsetting_pairs(
    df: DataFrame, match_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Match negative amounts to positive ones of equal magnitude, using counts instead of a join.

    Returns the groups of ``match_cols`` and absolute ``amount`` with at least one negative row.
    """
    return (
        df.filter(col(amount_col) != 0)
        .groupBy(*match_cols, F.abs(amount_col).alias("amount"))
        .agg(
            count_if(col(amount_col) > 0).alias("charges"),
            count_if(col(amount_col) < 0).alias("reversals"),
        )
        .filter("reversals > 0")
        .withColumn("pairs", least("charges", "reversals"))
        .withColumn("unmatched_reversals", expr("reversals - pairs"))
    )


def approx_distinct_values(df: DataFrame, by: str) -> DataFrame:
    """Return non-null and approximate distinct counts per non-key column, by group and overall.

    The grand total rows have a null ``by``. They merge the per-group HLL sketches, so the table is
    scanned once and only sketches are shuffled.
    """
    metrics = {
        name: {
            "value_rows": count(name),
            "sketch": hll_sketch_agg(
                when(isnotnull(name), xxhash64(name)), SKETCH_BITS
            ),
        }
        for name in df.columns
        if name != by
    }
    return (
        aggregate_to_rows(df, "column_name", metrics, by=[by])
        .groupingSets([[by, "column_name"], ["column_name"]], by, "column_name")
        .agg(
            F.sum("value_rows").alias("value_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
