"""Entry points that run each streaming job over the files available in a source directory.

Each returns its output table once all available files are processed. Rerunning with the same
``warehouse_dir`` resumes from the checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.plans.bronze import BY_ARRIVAL_DATE
from tripledger.plans.layers import Layers
from tripledger.plans.silver import read_silver
from tripledger.sources import schemas
from tripledger.sources.readers import stream_files, get_table_path
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming import cancellations, requests, trips, vehicles
from tripledger.streaming.merges import END_DATE_PARTITION, EVENT_DATE_PARTITION
from tripledger.streaming.runner import await_termination


def stream_silver(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply Silver type casts, validation rules and deduplication to incoming trips."""
    warehouse = Warehouse(spark, warehouse_dir)
    await_termination(trips.start_silver(_stream_trips(spark, data_dir), warehouse))
    return read_silver(warehouse)


def stream_dq_monitor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return running data quality counts per month and vendor."""
    warehouse = Warehouse(spark, warehouse_dir)
    await_termination(
        trips.start_quality_monitor(_stream_trips(spark, data_dir), warehouse)
    )
    return warehouse.read(trips.LIVE_QUALITY_TABLE)


def stream_event_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate trip events, returning both accepted and quarantined events."""
    warehouse = Warehouse(spark, warehouse_dir)
    await_termination(
        requests.start_event_ingest(_stream_trip_events(spark, data_dir), warehouse)
    )
    accepted_events = warehouse.read(requests.ACCEPTED_EVENTS_TABLE)
    events = accepted_events.unionByName(warehouse.read(requests.REJECTED_EVENTS_TABLE))
    return events.drop("received_at", "details", BY_ARRIVAL_DATE)


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each ride request's pickup and outcome, handling out-of-order events."""
    warehouse = Warehouse(spark, warehouse_dir)
    await_termination(
        requests.start_request_outcomes(_stream_trip_events(spark, data_dir), warehouse)
    )
    return requests.read_request_outcomes(warehouse)


def stream_zone_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return running revenue totals per hour and zone version."""
    warehouse = Warehouse(spark, warehouse_dir)
    zones = Layers(spark, data_dir).zones
    await_termination(
        requests.start_zone_revenue(
            _stream_trip_events(spark, data_dir), zones, warehouse
        )
    )
    return warehouse.read(requests.ZONE_REVENUE_TABLE).drop(EVENT_DATE_PARTITION)


def stream_cancellation_rate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each zone's cancellation rate over a one-hour sliding window, with spikes flagged."""
    warehouse = Warehouse(spark, warehouse_dir)
    await_termination(
        cancellations.start_cancellation_monitor(
            _stream_trip_events(spark, data_dir), warehouse
        )
    )
    return warehouse.read(cancellations.RATES_TABLE).drop(EVENT_DATE_PARTITION)


def stream_cancellation_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one alert per cancellation spike in a zone, even if it spans multiple windows."""
    warehouse = Warehouse(spark, warehouse_dir)
    await_termination(
        cancellations.start_cancellation_monitor(
            _stream_trip_events(spark, data_dir), warehouse
        )
    )
    return warehouse.read(cancellations.ALERTS_TABLE).drop(END_DATE_PARTITION)


def stream_idle_vehicles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each vehicle's latest state and zone, and whether it is currently idle."""
    warehouse = Warehouse(spark, warehouse_dir)
    await_termination(
        vehicles.start_latest_states(_stream_vehicle_events(spark, data_dir), warehouse)
    )
    return vehicles.read_latest_states(warehouse)


def stream_idle_spells(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the periods in which a vehicle was idle for at least 30 minutes."""
    warehouse = Warehouse(spark, warehouse_dir)
    await_termination(
        vehicles.start_idle_spells(_stream_vehicle_events(spark, data_dir), warehouse)
    )
    return warehouse.read(vehicles.IDLE_SPELLS_TABLE).drop(END_DATE_PARTITION)


def _stream_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.stream_trip_files(spark, get_table_path(data_dir, "raw_trips"))


def _stream_trip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(
        spark, get_table_path(data_dir, "trip_events"), schemas.TRIP_EVENTS_SCHEMA
    )


def _stream_vehicle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(
        spark, get_table_path(data_dir, "vehicle_events"), schemas.VEHICLE_EVENTS_SCHEMA
    )
