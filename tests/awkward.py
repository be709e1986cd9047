"""Synthetic test tables covering edge cases: nulls, NaN, ties, boundary values and malformed text.

The data is skewed: within each table, one key holds a large share of the rows.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from math import inf, nan
from random import Random

from tests.builders import (
    FEBRUARY,
    JANUARY,
    at,
    make_vehicle_event,
    make_trip_event,
    make_trip,
    zone,
)

_PICKUP_TIMES = (
    *("2024-01-01 00:00:00", "2024-01-08 09:59:59", "2024-01-31 23:50:00"),
    *("2024-02-14 23:59:30", "2024-02-15 00:00:00", "2024-02-19 12:00:59"),
    *(
        "2024-03-10 01:55:00",
        "2024-03-10 02:30:00",
        "2024-03-24 23:10:00",
        "2024-03-31 23:59:59",
    ),
    *(
        "2024-04-01 00:00:00",
        "2024-12-20 08:00:00",
        "2023-01-05 10:00:00",
        "1969-12-31 23:59:30",
    ),
)
_DURATIONS_MINUTES = (*[15] * 8, 40, 0.5, 0, -5, 720, 720.5, 721, 1440, 1441)
_DISTANCES_MILES = (
    2.5,
    2.5,
    1.2,
    0.8,
    7.35,
    0.0,
    -0.0,
    0.004,
    -1.5,
    100.0,
    100.004,
    150.0,
    200.004,
)
_INVALID_DISTANCES_MILES = (200.01, 31272.3, None, nan, inf)
_AMOUNTS = (
    15.0,
    15.0,
    22.4,
    9.99,
    1.005,
    2.675,
    0.125,
    0.0,
    -0.0,
    -0.004,
    -15.0,
    None,
    nan,
)
_ZONE_IDS = (1, 1, 1, 2, 3, 4, 7, 8, 999, -1, None)
_EVENT_DETAILS = (
    *(
        '{"reason": "price"}',
        '{"reason": "Price"}',
        '{"reason": "é"}',
        '{"reason": ""}',
    ),
    *(
        '{"note": {"reason": "x"}, "reason": "late"}',
        '{"reason": 5}',
        '{"reason": null}',
        "{}",
    ),
    *(
        '{"reason": "cut',
        '{"reason": "a"} x',
        "{'reason': 'a'}",
        '[{"reason": "a"}]',
        "",
        None,
    ),
)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return the rows of each source table, keyed by table name."""
    rng = Random(seed)
    trips = _make_trips(rng)
    next_year_trips = [
        row
        | _shift_timestamps(row, days=366)
        | {"cbd_congestion_fee": rng.choice(_AMOUNTS)}
        for row in trips[:150]
    ]
    return {
        "raw_trips": trips,
        "raw_trips_2025": [
            row | {"source_file": "tripdata_2025-01.parquet"}
            for row in next_year_trips + trips[:20]
        ],
        "zone_lookup": _make_zone_lookup(),
        "zone_snapshots": _make_zone_snapshots(),
        "weather_hourly": _make_weather(rng),
        "trip_events": _add_redeliveries(rng, _make_trip_events(rng)),
        "vehicle_events": _add_redeliveries(rng, _make_vehicle_events(rng)),
        "borough_grants": [
            {"user_name": user, "borough": borough}
            for user, boroughs in {
                "ann": ["North", "North", "South"],
                "Ann": ["north", "North ", None],
                "bo": ["Unknown"],
            }.items()
            for borough in boroughs
        ],
        "load_control": [
            {
                "source_name": "trip_events",
                "is_enabled": True,
                "high_water": at("2024-03-01"),
            },
            {"source_name": "vehicle_events", "is_enabled": False},
            {
                "source_name": "weather_hourly",
                "is_enabled": True,
                "high_water": at("2030-01-01"),
            },
            {"source_name": "Trip_Events", "is_enabled": True},
        ],
    }


def _make_trips(rng: Random) -> list[dict]:
    def make_submission_fields() -> dict:
        return {
            "passenger_count": rng.choice([1, 1, 2, 0, -1, 2**40, None]),
            "ratecodeid": rng.choice([1, 99, 2**40, None]),
            "store_and_fwd_flag": rng.choice(["N", "Y", "y", "", None]),
            "congestion_surcharge": rng.choice([2.5, -2.5, 1e9, nan, None]),
            "airport_fee": rng.choice([0.0, 1.75, 99_999_999.99, 99_999_999.996, None]),
            "source_file": rng.choice(
                [JANUARY, FEBRUARY, "late {1}, a=b/tripdata_2024-13"]
            ),
        }

    rows = []
    for _ in range(400):
        row = make_trip(
            rng.choice(_PICKUP_TIMES),
            rng.choice(_DURATIONS_MINUTES),
            vendorid=rng.choice([1, 2, 2, 6, 7, 0, None]),
            trip_distance=rng.choice(_DISTANCES_MILES * 3 + _INVALID_DISTANCES_MILES),
            pulocationid=rng.choice(_ZONE_IDS),
            dolocationid=rng.choice(_ZONE_IDS),
            payment_type=rng.choice([1, 1, 2, 5, 0, 9, 2**40, None]),
            fare_amount=rng.choice(_AMOUNTS),
            total_amount=rng.choice(_AMOUNTS),
            tip_amount=rng.choice([1.0, 0.005, -inf, 8e8]),
        )
        if rng.random() < 0.05:
            row[rng.choice(["tpep_pickup_datetime", "tpep_dropoff_datetime"])] = None
        rows += [
            row | make_submission_fields() for _ in range(rng.choice([1, 1, 2, 4]))
        ]
        if row["total_amount"] == 15.0:
            rows += [row | {"total_amount": -15.0, "payment_type": 4}] * rng.choice(
                [0, 1, 3]
            )
    null_columns = [
        "passenger_count",
        "ratecodeid",
        "store_and_fwd_flag",
        "congestion_surcharge",
    ]
    return rows + [make_trip(**dict.fromkeys([*null_columns, "airport_fee"]))] * (
        len(rows) // 2
    )


def _shift_timestamps(row: dict, days: int) -> dict:
    timestamp_columns = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return {
        name: row[name] and row[name] + timedelta(days=days)
        for name in timestamp_columns
    }


def _make_zone_lookup() -> list[dict]:
    return [
        zone(4, borough=None, zone=' Søndré, "the|quay"\\ 港 ', service_zone=""),
        zone(1),
        zone(2, borough="South", zone="N/A"),
        zone(3, borough="Unknown", zone="Zone 1"),
        zone(9, zone="Two\nlines", service_zone="null"),
    ]


def _make_zone_snapshots() -> list[dict]:
    return [
        *(zone(1, "2023-12-15", zone="Stale"), zone(8, "2024-01-01")),
        *[zone(1, "2024-02-15", borough="South")] * 2,
        *(zone(2, "2024-02-15", zone="One"), zone(2, "2024-02-15", zone="Another")),
        _make_zone_lookup()[0]
        | {"snapshot_date": at("2024-02-15").date(), "borough": ""},
        zone(7, "2024-02-15", borough=""),
        *(
            zone(1, "2024-03-10"),
            zone(3, "2024-03-10", borough="unknown", zone="Zone 1"),
        ),
        zone(7, "2024-03-10", borough=None),
        zone(2, "2024-06-01", borough="South", zone="N/A "),
    ]


def _make_weather(rng: Random) -> list[dict]:
    return [
        {
            "hour_ts": at(rng.choice(_PICKUP_TIMES))
            - timedelta(hours=rng.choice([0, 0, 1, 24])),
            "temperature_c": rng.choice([-3.5, 8.0, nan, None]),
            "precipitation_mm": rng.choice(
                [0.0, 0.0, 0.09, 0.1, 2.5, 7.6, -999.0, nan, None]
            ),
            "received_at": at(rng.choice(["2024-04-02", "2024-04-03"])),
        }
        for _ in range(70)
    ]


def _make_trip_events(rng: Random) -> list[dict]:
    event_types = [
        "requested",
        "dispatched",
        " Picked_Up ",
        "completed",
        "COMPLETED",
        "rated",
        "",
        None,
    ]
    return [
        make_trip_event(
            event_id,
            rng.choice([*range(0, 360, 5), 59.99999, -40_000_000]),
            rng.choice([*event_types, "cancelled", "cancelled ", "\tcancelled"]),
            delay=rng.choice([0, 0, 0.5, 3, 45, 60, 60.001, 3000, -0.001]),
            request_id=rng.choice([0, *rng.sample(range(150), 2)]),
            vehicle_id=rng.choice([1, 1, 2, 3, 99, None]),
            zone_id=rng.choice([1, 1, 1, 1, 4, 999, None]),
            amount=rng.choice([Decimal("12.50"), Decimal("-3.25"), None]),
            details=rng.choice(_EVENT_DETAILS),
        )
        for event_id in range(900)
    ]


def _make_vehicle_events(rng: Random) -> list[dict]:
    states = [
        *["idle"] * 10,
        " IDLE ",
        "dispatched",
        "on_trip",
        "offline",
        "parked",
        None,
    ]
    return [
        make_vehicle_event(
            event_id,
            rng.choice([*range(0, 600, 5), 119.99999, 30.00001, -40_000_000]),
            rng.choice(states),
            delay=rng.choice([0, 0, 0, 0.5, 3, 45, 60, 60.001, 3000, -0.001]),
            vehicle_id=rng.choice([1, *rng.sample(range(2, 10), 2)]),
            zone_id=rng.choice([1, 1, 1, 1, 1, 2, None]),
        )
        for event_id in range(700)
    ]


def _add_redeliveries(rng: Random, events: list[dict]) -> list[dict]:
    deliveries = events + rng.sample(events, 100) + [events[0]] * 200
    rng.shuffle(deliveries)
    return deliveries
