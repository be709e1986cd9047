"""Tests that approximate queries stay within their stated error bounds."""

import math

from tests.compare import connect, collect_rows
from tripledger.fleet.queries import approx_idle_vehicles
from tripledger.profiling.queries import (
    approx_distance_percentiles,
    approx_distinct_profile,
)
from tripledger.sources.schemas import TRIP_FILE_SCHEMA


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = connect(data_dir).sql("""
        SELECT pulocationid, if(passenger_count IS NULL, 'null_block', 'normal'),
               list(trip_distance ORDER BY trip_distance)
        FROM raw_trips WHERE isfinite(trip_distance) GROUP BY ALL""")
    groups = {row[:2]: row[2] for row in exact.fetchall()}
    for zone, cohort, n, max_distance, *estimates in collect_rows(
        approx_distance_percentiles(spark, data_dir)
    ):
        distances = groups.pop((zone, cohort))
        assert (n, max_distance) == (len(distances), distances[-1])
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            low = math.floor((quantile - 0.005) * n)
            high = math.ceil((quantile + 0.005) * n)
            assert distances[max(low, 1) - 1] <= estimate <= distances[min(high, n) - 1]
    assert not groups


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    column_queries = (
        f"""SELECT source_file, '{name}', count({name}), count(DISTINCT {name})
            FROM raw_trips GROUP BY ROLLUP (source_file)""" for name in TRIP_FILE_SCHEMA
    )
    exact = connect(data_dir).sql(" UNION ALL ".join(column_queries))
    groups = {row[:2]: row[2:] for row in exact.fetchall()}
    for file, column, count, estimate in collect_rows(
        approx_distinct_profile(spark, data_dir)
    ):
        exact_count, exact_distinct = groups.pop((file, column))
        assert count == exact_count and is_close(estimate, exact_distinct)
    assert not groups


def test_approx_idle_vehicles_counts_each_vehicle_once_in_subtotals(spark, data_dir):
    exact = connect(data_dir).sql("""
        SELECT ['zone_day', 'zone', 'day', 'all'][grouping(zone_id, day) + 1], zone_id, day,
               count(DISTINCT vehicle_id), max(event_ts)
        FROM (SELECT *, event_ts::DATE AS day FROM vehicle_events)
        WHERE zone_id IS NOT NULL AND event_ts <= received_at AND trim(vehicle_state) ILIKE 'idle'
        GROUP BY CUBE (zone_id, day)""")
    groups = {row[:3]: row[3:] for row in exact.fetchall()}
    for *key, estimate, last_event_ts in collect_rows(
        approx_idle_vehicles(spark, data_dir)
    ):
        exact_count, expected_ts = groups.pop(tuple(key))
        assert is_close(estimate, exact_count) and last_event_ts == expected_ts
    assert not groups
