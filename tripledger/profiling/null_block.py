"""Profile the null block (optional fields that are missing together) by vendor, zone and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    unix_date,
    when,
)

from tripledger.config import DECLARED_PERIOD, Period
from tripledger.functions.clock import event_date, month_index, month_start
from tripledger.functions.values import Expr, finite_or_null, safe_divide
from tripledger.operators.periods import prior_period
from tripledger.operators.profiling import hit_rates, with_share
from tripledger.plans.trips import PICKUP
from tripledger.profiling.structure import unpivot_zone_roles
from tripledger.sources.scratch import materialize

IN_NULL_BLOCK = "passenger_count IS NULL"
BUSY_ZONE_MIN_ROWS = 10_000
MID_MONTH_DAY = 15


def compute_rates_by_vendor(raw: DataFrame) -> DataFrame:
    """Compute each vendor's null-block rate and share of all null-block rows."""
    vendor_rates = _compute_null_block_rates(raw, "vendorid AS vendor_id")
    return with_share(vendor_rates, "share_of_block", measure="null_block_rows")


def summarize_null_block_by_zone(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute the count and mean raw distance of null-block trips per pickup and dropoff zone."""
    zone_stats = (
        unpivot_zone_roles(raw.filter(IN_NULL_BLOCK))
        .groupBy("zone_role", "location_id")
        .agg(
            count("*").alias("row_count"),
            avg(finite_or_null("trip_distance")).alias("mean_distance"),
        )
    )
    joined = zone_stats.join(lookup, expr("location_id = locationid"), "left")
    return joined.select(
        "zone_role", "location_id", "borough", "zone", "row_count", "mean_distance"
    )


def rank_zones_by_rate(
    raw: DataFrame, lookup: DataFrame, busy_threshold: int = BUSY_ZONE_MIN_ROWS
) -> DataFrame:
    """Rank pickup zones by null-block rate, since ranking by count only finds the busiest zones.

    Zones with more than ``busy_threshold`` rows are ranked separately, so that noisy rates from
    low-volume zones cannot displace them.
    """
    zone_rates = _compute_null_block_rates(raw, "pulocationid AS location_id")
    rank_window = Window.partitionBy("is_busy").orderBy(
        desc("null_block_rate"), "location_id"
    )
    return (
        zone_rates.join(lookup, expr("location_id = locationid"))
        .select(
            "location_id", "zone", "row_count", "null_block_rows", "null_block_rate"
        )
        .withColumn("is_busy", col("row_count") > busy_threshold)
        .withColumn("rate_rank", row_number().over(rank_window))
    )


def compute_rate_trend(raw: DataFrame) -> DataFrame:
    """Compute daily and monthly null-block rates alongside the previous period's rate.

    The comparison distinguishes a gradual trend from a step change.
    """
    daily_rates = _compute_daily_rates(raw.filter(isnotnull(PICKUP)))
    grains = (
        "stack(2, 'day', day, 'month', trunc(day, 'month')) AS (grain, period_start)"
    )
    period_index = when(col("grain") == "day", unix_date("period_start")).otherwise(
        month_index("period_start")
    )
    return (
        daily_rates.selectExpr("*", grains)
        .groupBy("grain", "period_start")
        .agg(*(F.sum(name).alias(name) for name in ("row_count", "null_block_rows")))
        .withColumn("null_block_rate", safe_divide("null_block_rows", "row_count"))
        .withColumn(
            "previous_rate", prior_period("null_block_rate", ["grain"], period_index)
        )
    )


def project_monthly_rates(
    raw: DataFrame, observed_period: Period = DECLARED_PERIOD, num_months: int = 12
) -> DataFrame:
    """Fit a linear regression to the daily null-block rates and evaluate it at each mid-month."""
    start_date = lit(observed_period.start)
    daily_rates = materialize(
        _compute_daily_rates(raw.filter(observed_period.holds(PICKUP)))
    )
    day_offset = datediff("day", start_date)
    coefficients = daily_rates.agg(
        regr_slope("null_block_rate", day_offset).alias("slope_per_day"),
        regr_intercept("null_block_rate", day_offset).alias("intercept"),
    )
    observed_rates = daily_rates.groupBy(month_start("day").alias("month_start")).agg(
        safe_divide(F.sum("null_block_rows"), F.sum("row_count")).alias("observed_rate")
    )

    first_month = month_start(start_date)
    horizon = sequence(
        first_month, add_months(first_month, num_months - 1), expr("INTERVAL 1 MONTH")
    )
    mid_month_offset = datediff("month_start", start_date) + (MID_MONTH_DAY - 1)
    rate = col("intercept") + col("slope_per_day") * mid_month_offset
    projected = (
        when(rate < 0, 0.0).when(rate > 1, 1.0).otherwise(rate).alias("projected_rate")
    )
    return (
        coefficients.withColumn("month_start", explode(horizon))
        .join(observed_rates, "month_start", "left")
        .select("month_start", "observed_rate", projected, "slope_per_day", "intercept")
    )


def _compute_null_block_rates(raw: DataFrame, group_key: Expr) -> DataFrame:
    return hit_rates(raw, [group_key], "null_block", IN_NULL_BLOCK)


def _compute_daily_rates(raw: DataFrame) -> DataFrame:
    return _compute_null_block_rates(raw, event_date(PICKUP).alias("day"))
