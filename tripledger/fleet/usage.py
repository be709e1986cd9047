"""Fleet utilisation metrics: revenue per hour, idle supply and cancellations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    when,
)

from tripledger.fleet.events import (
    OUTCOME_TYPES,
    get_first_event_per_request,
    filter_events_by_type,
    filter_valid_reports,
)
from tripledger.functions.clock import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    SECONDS_PER_HOUR,
    event_date,
    hour_start,
)
from tripledger.functions.money import total
from tripledger.functions.values import get_json_string, safe_divide
from tripledger.operators.profiling import SKETCH_BITS
from tripledger.operators.reshape import union_by_name
from tripledger.operators.timeline import split_spans


def compute_utilisation(history_df: DataFrame, trip_events_df: DataFrame) -> DataFrame:
    """Compute active hours, idle hours, rides and revenue per vehicle and day."""
    active_df = split_spans(
        history_df.filter("vehicle_state <> 'offline'"), MINUTES_PER_DAY
    )
    durations_df = active_df.selectExpr(
        "vehicle_id", "date(slot) AS work_date", "vehicle_state", "seconds"
    )
    outcomes_df = filter_events_by_type(trip_events_df, OUTCOME_TYPES)
    rides_df = (
        get_first_event_per_request(outcomes_df, "event_type", "vehicle_id", "amount")
        .filter("event_type = 'completed' AND vehicle_id IS NOT NULL")
        .selectExpr("vehicle_id", "date(event_ts) AS work_date", "request_id", "amount")
    )
    return (
        union_by_name([durations_df, rides_df])
        .groupBy("vehicle_id", "work_date")
        .agg(
            _hours("seconds").alias("active_hours"),
            _hours("if(vehicle_state = 'idle', seconds, NULL)").alias("idle_hours"),
            count("request_id").alias("rides"),
            total("amount").alias("revenue"),
        )
        .withColumn("idle_share", safe_divide("idle_hours", "active_hours"))
        .withColumn("revenue_per_hour", safe_divide("revenue", "active_hours"))
    )


def compute_idle_supply(history_df: DataFrame, trip_events_df: DataFrame) -> DataFrame:
    """Compare idle hours and idle vehicles with ride requests, per zone and hour."""
    idle_df = split_spans(history_df.filter("vehicle_state = 'idle'"), MINUTES_PER_HOUR)
    durations_df = idle_df.selectExpr(
        "zone_id", "slot AS hour_ts", "vehicle_id", "seconds"
    )
    request_events_df = get_first_event_per_request(
        filter_events_by_type(trip_events_df, ["requested"]), "zone_id"
    )
    requests_df = request_events_df.select(
        "zone_id", hour_start("event_ts").alias("hour_ts"), "request_id"
    )
    return (
        union_by_name([durations_df, requests_df])
        .filter("zone_id IS NOT NULL")
        .groupBy("zone_id", "hour_ts")
        .agg(
            _hours("seconds").alias("idle_hours"),
            count_distinct("vehicle_id").alias("idle_vehicles"),
            count("request_id").alias("requests"),
        )
        .withColumn("idle_hours_per_request", safe_divide("idle_hours", "requests"))
    )


def compute_cancellation_rates(trip_events_df: DataFrame) -> DataFrame:
    """Compute the cancellation rate and most common cancellation reason per zone and day."""
    # Extract the reason first to avoid shuffling the long notes in the details payload.
    parsed_reason = coalesce(
        lower(get_json_string("details", "reason")), lit("unknown")
    )
    reason = when(col("event_type") == "cancelled", parsed_reason).alias("reason")
    outcomes_df = get_first_event_per_request(
        filter_events_by_type(trip_events_df, OUTCOME_TYPES), "zone_id", reason
    )
    by_reason = outcomes_df.groupBy(
        "zone_id", event_date("event_ts").alias("event_date"), "reason"
    )
    cancellations = expr("sum(if(reason IS NULL, 0, count))")
    top_reason = expr("min(struct(-count, reason)) FILTER (WHERE reason IS NOT NULL)")
    return (
        by_reason.count()
        .groupBy("zone_id", "event_date")
        .agg(
            F.sum("count").alias("outcomes"),
            cancellations.alias("cancellations"),
            safe_divide(cancellations, F.sum("count")).alias("cancellation_rate"),
            top_reason["reason"].alias("top_reason"),
        )
    )


def estimate_idle_vehicles(vehicle_events_df: DataFrame) -> DataFrame:
    """Estimate distinct idle vehicles per zone and day, per zone, per day and overall.

    Coarser grains merge the zone-day HLL sketches, so the reports are read and shuffled once.
    """
    idle_df = filter_valid_reports(vehicle_events_df).filter(
        "vehicle_state = 'idle' AND zone_id IS NOT NULL"
    )
    sketches_df = idle_df.groupBy(
        "zone_id", event_date("event_ts").alias("event_date")
    ).agg(
        hll_sketch_agg("vehicle_id", SKETCH_BITS).alias("vehicles"),
        F.max("event_ts").alias("last_report"),
    )
    grain = get(lit(["zone_day", "zone", "day", "all"]), grouping_id().cast("int"))
    cube_df = sketches_df.cube("zone_id", "event_date").agg(
        grain.alias("grain"),
        hll_sketch_estimate(hll_union_agg("vehicles")).alias("approx_vehicles"),
        F.max("last_report").alias("last_report"),
    )
    return cube_df.select(
        "grain", "zone_id", "event_date", "approx_vehicles", "last_report"
    )


def _hours(seconds_expr: str) -> Column:
    return expr(f"double(coalesce(sum({seconds_expr}), 0)) / {SECONDS_PER_HOUR}")
