"""Independent DuckDB SQL reference queries that define the expected audit reports in tests."""

from tripledger.plans.gold_sql import (
    INITIAL_ZONES_SQL,
    KEYED_TRIPS_SQL,
    ZONE_HASH_SQL,
    ZONE_HISTORY_SQL,
)
from tripledger.plans.silver_sql import (
    CLEAN_TRIPS_SQL,
    IS_VALID_SQL,
    TYPED_TRIPS_SQL,
    total_sql,
    typed_trips_sql,
)

RULE_RESULTS_SQL = f"""
    SELECT *, dropoff_ts <= pickup_ts AS is_impossible_duration,
           trip_duration_min > 720 AS is_excessive_duration,
           trip_distance > 200 AS is_impossible_distance,
           passenger_count_raw IS NULL AS is_null_block, fare_amount < 0 AS is_negative_fare,
           total_amount < 0 AS is_negative_total, trip_distance = 0 AS is_zero_distance,
           passenger_count_raw = 0 AS is_zero_passengers,
           vendor_id NOT BETWEEN 1 AND 2 AS is_unknown_vendor,
           year(pickup_ts) <> 2024 OR quarter(pickup_ts) <> 1 AS is_out_of_period
    FROM ({TYPED_TRIPS_SQL})"""

_SUBMISSION = """, source_file, row(r.passenger_count, ratecodeid, store_and_fwd_flag, extra,
    mta_tax, tip_amount, tolls_amount, improvement_surcharge, r.congestion_surcharge,
    r.airport_fee) AS details"""

DUPLICATE_TRIPS_SQL = f"""
    SELECT trip_id, pickup_ts, count(*) - 1 AS collapsed_rows,
           count(DISTINCT details) = 1 AS is_exact, min(source_file) AS first_file,
           max(source_file) AS last_file,
           coalesce(sum(total_amount) - max(total_amount), 0)::DECIMAL(20,2) AS collapsed_amount
    FROM ({typed_trips_sql("raw_trips", _SUBMISSION)}) WHERE {IS_VALID_SQL}
    GROUP BY 1, 2 HAVING count(*) > 1"""

FLAG_COMBINATIONS_SQL = f"""
    SELECT coalesce(array_to_string(dq_flags, ','), '') AS flags, count(*) AS trips,
           {total_sql("total_amount")} AS total_amount, trips / sum(trips) OVER () AS share
    FROM ({CLEAN_TRIPS_SQL}) GROUP BY dq_flags"""

REJECTED_ZONES_SQL = f"""
    WITH trips AS ({CLEAN_TRIPS_SQL})
    SELECT snapshot_date AS effective_date, locationid::INT AS location_id, borough, zone,
           service_zone, if(variants > 1, 'CONFLICTING', 'BACKDATED') AS reject_reason,
           (SELECT count(*) FROM trips
            WHERE pu_location_id = locationid AND partition_date >= snapshot_date) AS pickups
    FROM (SELECT *, count(*) OVER (PARTITION BY snapshot_date, locationid) AS variants
          FROM (SELECT DISTINCT * FROM zone_snapshots))
    LEFT JOIN (SELECT location_id AS locationid, valid_from AS snapshot_date, row_hash
               FROM ({INITIAL_ZONES_SQL})) USING (locationid, snapshot_date)
    WHERE variants > 1
       OR snapshot_date <= DATE '2024-01-01' AND row_hash IS DISTINCT FROM {ZONE_HASH_SQL}"""

ZONE_CHANGES_SQL = f"""
    WITH zones AS ({ZONE_HISTORY_SQL}), trips AS ({KEYED_TRIPS_SQL})
    SELECT *, (SELECT count(*) FROM trips WHERE pickup_zone_sk = zone_sk) AS pickups
    FROM (SELECT z.zone_sk, z.location_id, z.valid_from,
                 unnest(['borough', 'zone', 'service_zone']) AS attribute,
                 unnest([p.borough, p.zone, p.service_zone]) AS old_value,
                 unnest([z.borough, z.zone, z.service_zone]) AS new_value
          FROM zones z JOIN zones p ON p.location_id = z.location_id AND p.valid_to = z.valid_from)
    WHERE concat(old_value) <> concat(new_value)"""

UNRESOLVED_VALUES_SQL = f"WITH keyed AS ({KEYED_TRIPS_SQL})" + " UNION ALL ".join(
    f"""
    SELECT '{key}' AS fact_key, {source}::TEXT AS source_value, count(*) AS trips,
           {total_sql("total_amount")} AS total_amount
    FROM keyed WHERE {key} = -1 GROUP BY 2"""
    for key, source in (
        ("date_sk", "partition_date"),
        ("pickup_zone_sk", "pu_location_id"),
        ("dropoff_zone_sk", "do_location_id"),
        ("vendor_sk", "vendor_id"),
        ("payment_sk", "payment_type"),
    )
)
