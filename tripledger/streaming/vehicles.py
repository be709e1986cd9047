"""Track currently idle vehicles and long idle spells from the telemetry stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tripledger.fleet.events import (
    EVENT_ORDER,
    REPORT_TTL_MINUTES,
    filter_known_state_reports,
    deduplicate_reports,
    classify_timing_error,
    filter_valid_reports,
)
from tripledger.functions.clock import event_date, minutes_interval
from tripledger.operators.timeline import collapse_runs
from tripledger.session import run_concurrently
from tripledger.sources.warehouse import Release, Snapshot, Warehouse
from tripledger.streaming.merges import (
    EVENT_DATE_PARTITION,
    RunsTable,
    append_new_events,
    upsert_min_max,
)
from tripledger.streaming.runner import start_stream

LATEST_STATES_TABLE = "vehicle_latest_state"
TIMELY_REPORTS_TABLE = "vehicle_reports"
UNTIMELY_REPORTS_TABLE = "vehicle_reports_untimely"
IDLE_SPELLS_TABLE = "idle_spells"

LONG_SPELL_MINUTES = 30


def start_latest_states(
    events: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each vehicle's latest report by event time."""
    report = struct(*EVENT_ORDER, "vehicle_state", "zone_id").alias("report")

    def write_batch(release: Release, batch: DataFrame) -> None:
        reports = filter_valid_reports(batch).select("vehicle_id", report)
        upsert_min_max(
            release, LATEST_STATES_TABLE, reports, "vehicle_id", greatest=True
        )

    return start_stream(
        events, warehouse, LATEST_STATES_TABLE, write_batch, trigger_interval
    )


def read_latest_states(snapshot: Snapshot) -> DataFrame:
    """Return each vehicle's latest state and zone with an ``is_idle_now`` flag.

    The report TTL is measured against the maximum event time across all vehicles. If a vehicle
    stops reporting, its idle status expires as other reports arrive, without rewriting its row.
    """
    vehicles = snapshot.read(LATEST_STATES_TABLE).selectExpr(
        "vehicle_id",
        "report.vehicle_state",
        "report.zone_id",
        "report.event_ts AS last_seen",
    )
    max_event_ts = vehicles.agg(F.max("last_seen")).scalar()
    is_within_ttl = col("last_seen") >= max_event_ts - minutes_interval(
        REPORT_TTL_MINUTES
    )
    return vehicles.withColumn(
        "is_idle_now", (col("vehicle_state") == "idle") & is_within_ttl
    )


def start_idle_spells(
    events: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates long idle spells, including ongoing ones.

    Reports with timing errors are quarantined in a separate table.
    """
    spells_table = RunsTable(
        IDLE_SPELLS_TABLE,
        entity="vehicle_id",
        start="spell_start",
        end="spell_end",
        source=TIMELY_REPORTS_TABLE,
        at="event_ts",
        # A new report can extend a run up to one TTL away that was previously too short to store.
        reach_minutes=REPORT_TTL_MINUTES + LONG_SPELL_MINUTES,
        find=idle_spells,
    )

    def write_batch(release: Release, batch: DataFrame) -> None:
        classified = filter_known_state_reports(batch).withColumn(
            "reason", classify_timing_error()
        )
        reports = release.stage(classified.distinct())
        untimely = reports.filter("reason IS NOT NULL")
        timely = reports.filter("reason IS NULL").withColumn(
            EVENT_DATE_PARTITION, event_date("event_ts")
        )
        run_concurrently(
            release.spark,
            lambda: append_new_events(release, UNTIMELY_REPORTS_TABLE, untimely),
            lambda: release.append(
                TIMELY_REPORTS_TABLE, timely.drop("reason"), EVENT_DATE_PARTITION
            ),
        )
        spells_table.refresh(release, timely)

    return start_stream(
        events, warehouse, IDLE_SPELLS_TABLE, write_batch, trigger_interval
    )


def idle_spells(reports: DataFrame) -> DataFrame:
    """Return each vehicle's runs of idle reports lasting at least ``LONG_SPELL_MINUTES``.

    A reporting gap longer than the TTL ends a run; a zone change does not.
    """
    states = deduplicate_reports(reports).withColumn(
        "is_idle", col("vehicle_state") == "idle"
    )
    runs = collapse_runs(
        states,
        "vehicle_id",
        "event_ts",
        ["is_idle"],
        REPORT_TTL_MINUTES,
        latest=["zone_id"],
    )
    is_long = col("last_ts") >= col("first_ts") + minutes_interval(LONG_SPELL_MINUTES)
    return runs.filter(col("is_idle") & is_long).selectExpr(
        "vehicle_id",
        "first_ts AS spell_start",
        "last_ts AS spell_end",
        "reports",
        "zone_id",
    )
