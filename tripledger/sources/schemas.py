"""Schemas for the source tables."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

# The 19 columns of a monthly trip file, in file order.
TRIP_FILE_SCHEMA: Schema = {
    "vendorid": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "int",
    "dolocationid": "int",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

RAW_TRIPS_SCHEMA: Schema = {**TRIP_FILE_SCHEMA, "source_file": "string"}

ZONE_LOOKUP_SCHEMA: Schema = {
    "locationid": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}

_BASE_EVENT_SCHEMA: Schema = {
    "event_id": "bigint",
    "event_ts": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

TRIP_EVENTS_SCHEMA: Schema = {
    **_BASE_EVENT_SCHEMA,
    "request_id": "bigint",
    "vehicle_id": "bigint",
    "zone_id": "int",
    "event_type": "string",
    "amount": "decimal(10,2)",
    "details": "string",
}

VEHICLE_EVENTS_SCHEMA: Schema = {
    **_BASE_EVENT_SCHEMA,
    "vehicle_id": "bigint",
    "zone_id": "int",
    "vehicle_state": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
