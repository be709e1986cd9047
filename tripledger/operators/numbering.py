"""Gapless, globally ordered row numbering without a single-partition bottleneck."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tripledger.session import get_task_slots
from tripledger.sources.readers import create_inline_table
from tripledger.sources.scratch import materialize

ROWS_PER_RANGE = 2_000_000
MIN_ROWS_PER_RANGE = 1_000
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 200
MAX_SAMPLES = 1_000_000


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    after: int = 0,
    rows: int | None = None,
) -> DataFrame:
    """Add BIGINT row numbers as ``output_col``, starting at ``after + 1``, ordered by a unique key.

    Rows are range-partitioned about evenly, even if the leading key columns are skewed. Each range
    is numbered independently and offset by the row count of the preceding ranges. Boundaries are
    precomputed, so task retries assign the same numbers. ``df`` is shuffled once, but its key is
    scanned twice beforehand, so pass a materialized DataFrame. Pass an estimate as ``rows`` to skip
    the count; an inaccurate estimate affects only the partitioning, not the row numbers.
    """
    rows = df.count() if rows is None else rows
    target_ranges = max(rows // ROWS_PER_RANGE, get_task_slots(df.sparkSession))
    num_ranges = min(target_ranges, rows // MIN_ROWS_PER_RANGE, MAX_RANGES)
    if num_ranges < 2:
        sorted_df = df.coalesce(1).sortWithinPartitions(*order_by)
        return sorted_df.withColumn(
            output_col, monotonically_increasing_id() + (after + 1)
        )

    ranged_df = _with_range_id(
        df, order_by, _compute_range_bounds(df, order_by, rows, num_ranges), num_ranges
    )
    # Each partition holds one range, and the low 33 bits index its rows. A window would copy them.
    local_row_number = monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1
    return (
        ranged_df.repartitionById(num_ranges, col("_range"))
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, local_row_number)
        .join(broadcast(_compute_range_offsets(ranged_df, after)), "_range", "left")
        .withColumn(output_col, col("_offset") + col(output_col))
        .drop("_range", "_offset")
    )


def _compute_range_bounds(
    df: DataFrame, order_by: Sequence[str], rows: int, num_ranges: int
) -> DataFrame:
    """Return one row with a sorted array of up to ``num_ranges - 1`` sampled key quantiles."""
    fraction = min(num_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES) / rows
    sample_df = df.select(struct(*order_by).alias("key")).sample(fraction, seed=0)
    sorted_keys = sample_df.agg(sort_array(collect_list("key")).alias("keys"))
    bounds_expr = (
        f"filter(keys, (key, i) -> i > 0 AND i % ceil(size(keys) / {num_ranges}) = 0)"
    )
    return materialize(sorted_keys.selectExpr(bounds_expr))


def _with_range_id(
    df: DataFrame, order_by: Sequence[str], bounds_df: DataFrame, num_ranges: int
) -> DataFrame:
    """Add ``_range``, the number of boundaries at or below the row's key, using binary search."""
    key = struct(*order_by)
    bounds = bounds_df.scalar()
    range_id = col("_range")
    ranged_df = df.withColumn("_range", lit(0))
    for bit in reversed(range((num_ranges - 1).bit_length())):
        candidate_id = range_id + (1 << bit)
        meets_bound = get(bounds, candidate_id - 1) <= key
        ranged_df = ranged_df.withColumn(
            "_range", when(meets_bound, candidate_id).otherwise(range_id)
        )
    return ranged_df


def _compute_range_offsets(ranged_df: DataFrame, after: int) -> DataFrame:
    """Compute each range's row number offset, collecting at most MAX_RANGES rows to the driver."""
    row_counts = dict(sorted(ranged_df.groupBy("_range").count().collect()))
    offsets = zip(row_counts, accumulate(row_counts.values(), initial=after))
    return create_inline_table(
        ranged_df.sparkSession, offsets, "_range int, _offset bigint"
    )
