"""Ride-request streaming jobs that produce exact results despite late or duplicate events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tripledger.fleet.events import (
    EVENT_ORDER,
    EVENT_TYPES,
    IS_FUTURE_DATED,
    IS_LATE,
    OUTCOME_TYPES,
    filter_events_by_type,
)
from tripledger.functions.clock import event_date, hour_start, seconds_between
from tripledger.functions.money import total
from tripledger.functions.values import normalize_label
from tripledger.operators.lookup import broadcast_if_small, lookup_as_of
from tripledger.operators.reshape import union_by_name
from tripledger.session import run_concurrently
from tripledger.sources.warehouse import Release, Snapshot, Warehouse
from tripledger.streaming.merges import (
    EVENT_DATE_PARTITION,
    add_to_totals,
    append_new_events,
    upsert_min_max,
)
from tripledger.streaming.runner import start_stream

ACCEPTED_EVENTS_TABLE = "silver_trip_event"
REJECTED_EVENTS_TABLE = "silver_trip_event_quarantine"
REQUEST_STEPS_TABLE = "request_steps"
COMPLETED_RIDES_TABLE = "completed_rides"
ZONE_REVENUE_TABLE = "zone_revenue_hourly"


def start_event_ingest(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest each event once, quarantining invalid events with the reason in ``status``."""
    is_valid_type = coalesce(col("event_type").isin(*EVENT_TYPES), lit(False))
    status = when(~is_valid_type, "BAD_TYPE").when(expr(IS_FUTURE_DATED), "FUTURE_TIME")
    validation_columns = {"status": status.otherwise("OK"), "is_late": expr(IS_LATE)}

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        validated_df = batch_df.withColumn(
            "event_type", normalize_label("event_type")
        ).withColumns(validation_columns)
        deduplicated_df = release.stage(validated_df.distinct())
        run_concurrently(
            release.spark,
            lambda: append_new_events(
                release, ACCEPTED_EVENTS_TABLE, deduplicated_df.filter("status = 'OK'")
            ),
            lambda: append_new_events(
                release, REJECTED_EVENTS_TABLE, deduplicated_df.filter("status <> 'OK'")
            ),
        )

    return start_stream(events, warehouse, ACCEPTED_EVENTS_TABLE, process_batch, every)


def start_request_outcomes(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track the earliest request, pickup and outcome per request, regardless of arrival order."""

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        steps = filter_events_by_type(
            batch_df, ["requested", "picked_up", *OUTCOME_TYPES]
        ).select(
            "request_id",
            _build_step_struct(["requested"], "zone_id").alias("requested"),
            _build_step_struct(["picked_up"]).alias("picked_up"),
            _build_step_struct(
                OUTCOME_TYPES, "event_type", "vehicle_id", "amount"
            ).alias("ended"),
        )
        upsert_min_max(release, REQUEST_STEPS_TABLE, steps, "request_id")

    return start_stream(events, warehouse, REQUEST_STEPS_TABLE, process_batch, every)


def read_request_outcomes(snapshot: Snapshot) -> DataFrame:
    """Read requests with their wait times. Requests with no outcome yet are marked 'open'."""
    requests = snapshot.read(REQUEST_STEPS_TABLE).selectExpr(
        "request_id",
        "requested.zone_id",
        "requested.event_ts AS requested_ts",
        "picked_up.event_ts AS picked_up_ts",
        "coalesce(ended.event_type, 'open') AS outcome",
        "ended.event_ts AS outcome_ts",
        "ended.vehicle_id",
        "ended.amount",
    )
    wait_seconds = seconds_between("requested_ts", "picked_up_ts")
    return requests.withColumn("wait_seconds", wait_seconds.cast("double"))


def start_zone_revenue(
    events: DataFrame, zones: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Aggregate rides and revenue by zone version and hour, using each request's first completion.

    If an earlier completion arrives out of order, the previously counted one is retracted.
    """
    zones = broadcast_if_small(zones)
    boroughs = zones.select("zone_sk", "borough")

    def process_batch(release: Release, batch_df: DataFrame) -> None:
        key_mapping = {"zone_sk": "zone_id"}
        as_of_date = event_date("event_ts")
        completions = filter_events_by_type(batch_df, ["completed"])
        rides = lookup_as_of(
            completions, zones, key_mapping, "location_id", "zone_sk", at=as_of_date
        ).select("request_id", struct(*EVENT_ORDER, "zone_sk", "amount").alias("ride"))
        changes = upsert_min_max(release, COMPLETED_RIDES_TABLE, rides, "request_id")
        deltas = union_by_name(
            [
                _build_revenue_deltas(changes, "ride", 1),
                _build_revenue_deltas(changes, "before.ride", -1),
            ]
        )
        deltas = deltas.join(boroughs, "zone_sk", "left")
        group_columns = ["zone_sk", "hour_ts", "borough", EVENT_DATE_PARTITION]
        add_to_totals(
            release, ZONE_REVENUE_TABLE, deltas, group_columns, _compute_hourly_totals
        )

    return start_stream(events, warehouse, ZONE_REVENUE_TABLE, process_batch, every)


def _build_step_struct(event_types: Sequence[str], *columns: str) -> Column:
    return when(col("event_type").isin(*event_types), struct(*EVENT_ORDER, *columns))


def _build_revenue_deltas(changes: DataFrame, ride_column: str, sign: int) -> DataFrame:
    rides = changes.filter(isnotnull(ride_column)).select(f"{ride_column}.*")
    return rides.select(
        "zone_sk",
        hour_start("event_ts").alias("hour_ts"),
        event_date("event_ts").alias(EVENT_DATE_PARTITION),
        lit(sign).alias("rides"),
        (col("amount") * sign).alias("revenue"),
    )


def _compute_hourly_totals(hours: GroupedData) -> DataFrame:
    totals = hours.agg(F.sum("rides").alias("rides"), total("revenue").alias("revenue"))
    return totals.filter("rides > 0")
