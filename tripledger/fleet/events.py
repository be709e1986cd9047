"""Trip and vehicle event definitions shared by the batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tripledger.functions.values import normalize_label
from tripledger.operators.dedup import keep_first, keep_last

EVENT_TYPES = ("requested", "dispatched", "picked_up", "completed", "cancelled")
OUTCOME_TYPES = ("completed", "cancelled")
VEHICLE_STATES = ("idle", "dispatched", "on_trip", "offline")

# Order events by the producer's timestamp, breaking ties by the broker-assigned id.
EVENT_ORDER = ("event_ts", "event_id")

# A telemetry report expires after this long, leaving the vehicle's state unknown.
REPORT_TTL_MINUTES = 30

LATE_AFTER_MINUTES = 60
IS_FUTURE_DATED = "event_ts > received_at"
IS_LATE = f"received_at > event_ts + INTERVAL {LATE_AFTER_MINUTES} MINUTES"


def classify_timing_error() -> Column:
    """Return FUTURE_TIME or LATE, or null if the event arrived on time."""
    return when(expr(IS_FUTURE_DATED), "FUTURE_TIME").when(expr(IS_LATE), "LATE")


def filter_events_by_type(
    trip_events_df: DataFrame, event_types: Sequence[str]
) -> DataFrame:
    """Normalize ``event_type`` and keep the trip events of the given types."""
    normalized_df = trip_events_df.withColumn(
        "event_type", normalize_label("event_type")
    )
    return normalized_df.filter(col("event_type").isin(*event_types))


def get_first_event_per_request(
    events_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select columns from each request's first event, so repeated and resent events count once."""
    selected_df = events_df.select("request_id", *EVENT_ORDER, *columns)
    return keep_first(selected_df, ["request_id"], EVENT_ORDER)


def filter_known_state_reports(vehicle_events_df: DataFrame) -> DataFrame:
    """Normalize ``vehicle_state`` and keep the telemetry reports with a known state."""
    normalized_df = vehicle_events_df.withColumn(
        "vehicle_state", normalize_label("vehicle_state")
    )
    return normalized_df.filter(col("vehicle_state").isin(*VEHICLE_STATES))


def filter_valid_reports(vehicle_events_df: DataFrame) -> DataFrame:
    """Keep the reports that have a known state and are not future-dated."""
    return filter_known_state_reports(vehicle_events_df).filter(
        f"NOT {IS_FUTURE_DATED}"
    )


def deduplicate_reports(reports_df: DataFrame) -> DataFrame:
    """Deduplicate reports by vehicle and timestamp, keeping the highest ``event_id``."""
    states_df = reports_df.select(
        "vehicle_id", *EVENT_ORDER, "vehicle_state", "zone_id"
    )
    return keep_last(states_df, ["vehicle_id", "event_ts"], ["event_id"])
