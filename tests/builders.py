"""Builders for synthetic source rows and tables. Tests override only the fields they need."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tripledger.sources import schemas
from tripledger.sources.filesystem import Folder
from tripledger.sources.readers import create_inline_table
from tripledger.sources.warehouse import Snapshot

SCHEMAS = {
    "trip_file": schemas.TRIP_FILE_SCHEMA,
    "raw_trips": schemas.RAW_TRIPS_SCHEMA,
    "raw_trips_2025": {
        **schemas.TRIP_FILE_SCHEMA,
        "cbd_congestion_fee": "double",
        **schemas.RAW_TRIPS_SCHEMA,
    },
    "zone_lookup": schemas.ZONE_LOOKUP_SCHEMA,
    "zone_snapshots": {"snapshot_date": "date", **schemas.ZONE_LOOKUP_SCHEMA},
    "weather_hourly": {
        "hour_ts": "timestamp_ntz",
        "temperature_c": "double",
        "precipitation_mm": "double",
        "received_at": "timestamp_ntz",
    },
    "trip_events": schemas.TRIP_EVENTS_SCHEMA,
    "vehicle_events": schemas.VEHICLE_EVENTS_SCHEMA,
    "cab_telemetry": schemas.VEHICLE_EVENTS_SCHEMA,
    "unit_costs": {
        "rate_id": "bigint",
        "valid_from": "date",
        **dict.fromkeys(
            ["cost_per_mile", "cost_per_hour", "card_fee_rate"], "decimal(8,4)"
        ),
    },
    "borough_grants": {"user_name": "string", "borough": "string"},
    "load_control": {
        "source_name": "string",
        "is_enabled": "boolean",
        "high_water": "timestamp_ntz",
    },
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(8,4)": pa.decimal128(8, 4),
    "decimal(10,2)": pa.decimal128(10, 2),
}

JANUARY, FEBRUARY, MARCH = (f"tripdata_2024-0{month}.parquet" for month in (1, 2, 3))
SHIFT_START = datetime(2024, 2, 29, 22)

at = datetime.fromisoformat
parse_date = date.fromisoformat


def make_trip(
    pickup: str | datetime = "2024-01-10 10:00", minutes: float = 15, **overrides
) -> dict:
    """Build a raw trip row with valid defaults."""
    pickup_ts = at(str(pickup))
    return {
        **dict.fromkeys(schemas.TRIP_FILE_SCHEMA, 0.0),
        "vendorid": 1,
        "tpep_pickup_datetime": pickup_ts,
        "tpep_dropoff_datetime": pickup_ts + timedelta(seconds=round(minutes * 60)),
        "passenger_count": 1,
        "trip_distance": 2.5,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 12.0,
        "total_amount": 15.0,
        "source_file": JANUARY,
        **overrides,
    }


def zone(locationid: int, as_of: str | None = None, **overrides) -> dict:
    """Build a zone lookup row, or a zone snapshot row if an ``as_of`` date is given."""
    row = {"locationid": locationid, "borough": "North", "zone": f"Zone {locationid}"}
    return {
        **row,
        "service_zone": "Street",
        "snapshot_date": as_of and parse_date(as_of),
        **overrides,
    }


def make_event(event_id: int, minute: float, delay: float = 0, **fields) -> dict:
    """Build an event ``minute`` minutes after ``SHIFT_START``, received ``delay`` minutes later."""
    event_ts = SHIFT_START + timedelta(minutes=minute)
    received_at = event_ts + timedelta(minutes=delay)
    return {
        "event_id": event_id,
        "event_ts": event_ts,
        "received_at": received_at,
        **fields,
    }


def make_vehicle_event(
    event_id: int, minute: float, state: str | None = "idle", **overrides
) -> dict:
    """Build a vehicle telemetry event."""
    fields = {"vehicle_id": 1, "zone_id": 1, "vehicle_state": state, **overrides}
    return make_event(event_id, minute, **fields)


def make_trip_event(
    event_id: int, minute: float, event_type: str | None, **overrides
) -> dict:
    """Build a ride request lifecycle event. ``request_id`` defaults to ``event_id``."""
    fields = {"request_id": event_id, "vehicle_id": 1, "zone_id": 1, **overrides}
    return make_event(event_id, minute, event_type=event_type, **fields)


def make_source_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using a source table's schema."""
    values = [[row.get(name) for name in SCHEMAS[table]] for row in rows]
    return create_inline_table(spark, values, schemas.to_ddl(SCHEMAS[table]))


def write_parquet_file(path: Path, table: str, rows: list[dict]) -> str:
    """Write rows to a single Parquet file using a source table's schema, and return its path."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path, write_statistics=False)
    return str(path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every source table to ``folder``. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_parquet_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


@contextmanager
def stopped_at_release(number: int, published: bool = False) -> Iterator[None]:
    """Inject a failure at the n-th release and assert that the block raises it.

    The failure occurs just before the release is published, or just after if ``published`` is set.
    """
    original_create_text = Folder.create_text
    calls = []

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        calls.append(name)
        if len(calls) != number or published:
            original_create_text(folder, name, text)
        if len(calls) == number:
            raise ConnectionError("stopped for the test")

    with mock.patch.object(Folder, "create_text", failing_create_text):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def partitions_read() -> Iterator[dict[str, set[str]]]:
    """Record the partitions scanned inside the block, keyed by table name."""
    original_scan = Snapshot._scan
    scanned_partitions = defaultdict(set)

    def record_scan(snapshot: Snapshot, name: str, folders: list[str]) -> DataFrame:
        scanned_partitions[name].update(folder.rpartition("=")[2] for folder in folders)
        return original_scan(snapshot, name, folders)

    with mock.patch.object(Snapshot, "_scan", record_scan):
        yield scanned_partitions
