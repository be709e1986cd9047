"""SCD Type 2 history of each vehicle's state and zone, with point-in-time event lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripledger.fleet.events import (
    REPORT_TTL_MINUTES,
    deduplicate_reports,
    filter_valid_reports,
)
from tripledger.operators.timeline import attach_version, collapse_runs
from tripledger.plans.layers import Layers

STATE_HISTORY = "vehicle_state_history"


def build_state_history(
    vehicle_events_df: DataFrame, ttl_minutes: int = REPORT_TTL_MINUTES
) -> DataFrame:
    """Return one row per interval that a vehicle spent in the same state and zone.

    A report is valid until the next one, for at most ``ttl_minutes``, so missing telemetry leaves
    gaps and a vehicle's versions never overlap.
    """
    reports_df = deduplicate_reports(filter_valid_reports(vehicle_events_df))
    state_columns = ["vehicle_state", "zone_id"]
    return collapse_runs(
        reports_df, "vehicle_id", "event_ts", state_columns, ttl_minutes
    ).selectExpr(
        "vehicle_id",
        "first_ts AS valid_from",
        f"least(next_ts, last_ts + INTERVAL {ttl_minutes:d} MINUTES) AS valid_to",
        *state_columns,
        "reports",
    )


def get_state_history(layers: Layers) -> DataFrame:
    """Read the published state history, or build it from telemetry if there is none."""
    if STATE_HISTORY in layers.published:
        return layers.published.read(STATE_HISTORY)
    return build_state_history(layers.source("vehicle_events"))


def join_states_to_events(
    trip_events_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Join each trip event that has a vehicle to that vehicle's state and zone at event time."""
    assigned_df = trip_events_df.filter("vehicle_id IS NOT NULL")
    events_df = assigned_df.select("event_id", "vehicle_id", "event_ts").distinct()
    return attach_version(
        events_df, history_df.drop("reports"), "vehicle_id", "event_ts"
    ).selectExpr(
        *events_df.columns,
        "coalesce(version.vehicle_state, 'unknown') AS vehicle_state",
        "version.zone_id AS vehicle_zone_id",
        "version.valid_from AS state_since",
    )
