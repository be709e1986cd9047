"""Exact percentiles and trimmed means, computed without holding a whole group in memory.

Spark's ``percentile`` and ``median`` collect a group's distinct values in one hash map. Here rows
are first counted per value, which shrinks skewed groups before the shuffle, and the counts are
ranked by a sort that can spill. The aggregates below run on the output of :func:`ranked_values`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, lit, nvl2, when

from tripledger.functions.values import Expr, as_column, safe_divide
from tripledger.operators.reshape import join_null_safe

# Order-preserving logarithmic buckets, each spanning about 0.1% of the value's magnitude.
_VALUE_BUCKET = "floor(signum(value) * log1p(abs(value)) * 1024)"


def ranked_values(
    df: DataFrame, by: Sequence[str], value: Expr, weight: Expr = "1L", **also: Column
) -> DataFrame:
    """Build a cumulative frequency table with one row per group and distinct ``value``.

    ``copies`` is the value's frequency, ``below`` counts rows with a smaller value, and ``total``
    counts the group's non-null values. Nulls get a row with zero ``copies`` that doesn't affect
    the ranking. ``also`` adds aggregates per value. For pre-aggregated input, ``weight`` is the
    number of source rows that each row represents.

    Floating-point values must be finite. They may all be distinct, so they are ranked within
    narrow value buckets to avoid sending a whole group to one task.
    """
    extra_aggs = [aggregate.alias(name) for name, aggregate in also.items()]
    counts_df = (
        df.withColumn("value", as_column(value))
        .groupBy(*by, "value")
        .agg(
            F.sum(nvl2("value", as_column(weight), lit(0))).alias("copies"), *extra_aggs
        )
    )
    if dict(counts_df.dtypes)["value"] not in ("float", "double"):
        return _rank(counts_df, by, "value")

    bucketed_df = counts_df.withColumn("_range", expr(_VALUE_BUCKET))
    sizes_df = bucketed_df.groupBy(*by, "_range").agg(F.sum("copies").alias("copies"))
    offsets_df = _rank(sizes_df, by, "_range").selectExpr(
        *by, "_range", "below AS _offset", "total"
    )
    bucket_ranks_df = _rank(bucketed_df, [*by, "_range"], "value").drop("total")
    return (
        join_null_safe(bucket_ranks_df, offsets_df, [*by, "_range"], "inner")
        .withColumn("below", expr("below + _offset"))
        .drop("_range", "_offset")
    )


def value_count() -> Column:
    """Return an aggregate for the number of non-null values in the group."""
    return F.sum("copies")


def percentile(fraction: float) -> Column:
    """Return an aggregate for the linearly interpolated value at index ``fraction * (n - 1)``."""
    position = (col("total") - 1) * fraction
    lower = _value_at(floor(position)).cast("double")
    upper = _value_at(ceil(position)).cast("double")
    return lower + (upper - lower) * F.max(position - floor(position))


def median() -> Column:
    """Return an aggregate for the median, averaging the two middle values for an even count."""
    return (lower_median() + _value_at(expr("total div 2"))).cast("double") / 2


def lower_median() -> Column:
    """Return an aggregate for the lower median, preserving the value's data type."""
    return _value_at(expr("(total - 1) div 2"))


def mean() -> Column:
    """Return an aggregate for the arithmetic mean."""
    return safe_divide(expr("sum(value * copies)"), value_count())


def trimmed_mean(trim_divisor: int) -> Column:
    """Return an aggregate for the mean, excluding ``n // trim_divisor`` values from each tail."""
    trim_count = f"total div {trim_divisor:d}"
    retained_count = expr(
        f"greatest(least(below + copies, total - {trim_count}) - greatest(below, {trim_count}), 0)"
    )
    return safe_divide(F.sum(col("value") * retained_count), F.sum(retained_count))


def _value_at(position: Column) -> Column:
    return F.max(when(col("below") <= position, col("value")))


def _rank(counts_df: DataFrame, by: Sequence[str], order_by: str) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.sum("copies")
    return counts_df.withColumns(
        {
            "below": row_count.over(running_window) - col("copies"),
            "total": row_count.over(full_window),
        }
    )
