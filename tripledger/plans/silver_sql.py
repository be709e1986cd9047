"""Independent DuckDB SQL reference queries used to test the Bronze and Silver jobs."""


def amount_sql(column: str) -> str:
    """Return SQL that casts a raw double to DECIMAL(10,2), or null if it doesn't fit."""
    return f"(try_cast(round({column} * 100) AS DECIMAL(10,0)) * 0.01)::DECIMAL(10,2)"


def total_sql(amount: str) -> str:
    """Return SQL for an exact decimal sum that defaults to 0 for empty or all-null input."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(20,2)"


def typed_trips_sql(raw: str, extra_columns: str = "") -> str:
    """Return SQL that casts the rows of the relation ``raw`` to the schema contract."""
    return f"""
    SELECT md5(list_aggregate(
               [ifnull(part.replace('nan', 'NaN').replace('inf', 'Infinity'), '') FOR part IN [
                   tpep_pickup_datetime::TEXT, tpep_dropoff_datetime::TEXT, pulocationid::TEXT,
                   dolocationid::TEXT, r.trip_distance::TEXT, r.fare_amount::TEXT,
                   r.total_amount::TEXT, r.payment_type::TEXT, vendorid::TEXT]],
               'string_agg', '|')) AS trip_id,
           vendorid AS vendor_id, tpep_pickup_datetime AS pickup_ts,
           tpep_dropoff_datetime AS dropoff_ts, pickup_ts::DATE AS partition_date,
           r.passenger_count AS passenger_count_raw,
           try_cast(nullif(r.passenger_count, 0) AS INT) AS passenger_count,
           {amount_sql("r.trip_distance")} AS trip_distance,
           try_cast(ratecodeid AS INT) AS ratecode_id,
           if(store_and_fwd_flag IN ('Y', 'N'), store_and_fwd_flag = 'Y', NULL) AS store_and_fwd,
           pulocationid AS pu_location_id, dolocationid AS do_location_id,
           try_cast(r.payment_type AS INT) AS payment_type,
           {amount_sql("r.fare_amount")} AS fare_amount,
           {amount_sql("r.total_amount")} AS total_amount,
           {amount_sql("r.congestion_surcharge")} AS congestion_surcharge,
           {amount_sql("r.airport_fee")} AS airport_fee,
           (floor(epoch(dropoff_ts) / 60) - floor(epoch(pickup_ts) / 60))::BIGINT
               AS trip_duration_min {extra_columns}
    FROM {raw} r"""


_IS_VALID = (
    "(dropoff_ts > pickup_ts AND trip_duration_min <= {} AND trip_distance <= 200)"
)
IS_VALID_SQL = _IS_VALID.format(720)
_MONTHS = "'2024-01', '2024-02', '2024-03'"
_BOTH_YEARS = "(FROM raw_trips UNION ALL BY NAME FROM raw_trips_2025)"


def clean_trips_sql(
    raw: str, extra_columns: str = "", max_minutes: int = 720, months: str = _MONTHS
) -> str:
    """Return SQL for the valid, deduplicated trips in ``raw``, with their data quality flags.

    Trips with a pickup outside ``months`` are flagged ``OUT_OF_PERIOD``.
    """
    return f"""
    SELECT * EXCLUDE (passenger_count_raw, source_file, place, copies, earliest_file),
           CASE WHEN total_amount <= 0 OR trip_distance <= 0 THEN false
                WHEN total_amount IS NOT NULL THEN true END AS is_billable,
           if(passenger_count_raw IS NULL, ['NULL_BLOCK'], [])
               || if(fare_amount < 0, ['NEGATIVE_FARE'], [])
               || if(total_amount < 0, ['NEGATIVE_TOTAL'], [])
               || if(trip_distance = 0, ['ZERO_DISTANCE'], [])
               || if(passenger_count_raw = 0, ['ZERO_PASSENGERS'], [])
               || if(vendor_id NOT BETWEEN 1 AND 2, ['UNKNOWN_VENDOR'], [])
               || if(strftime(pickup_ts, '%Y-%m') IN ({months}), [], ['OUT_OF_PERIOD'])
               AS dq_flags {extra_columns}
    FROM (SELECT *, count(*) OVER trip AS copies, min(source_file) OVER trip AS earliest_file,
                 row_number() OVER (trip ORDER BY passenger_count_raw, ratecode_id, store_and_fwd,
                                    congestion_surcharge, airport_fee, source_file) AS place
          FROM ({typed_trips_sql(raw, ", source_file")})
          WHERE {_IS_VALID.format(max_minutes)}
          WINDOW trip AS (PARTITION BY trip_id))
    WHERE place = 1"""


def quarantined_trips_sql(raw: str) -> str:
    """Return SQL for the rows of the relation ``raw`` that are invalid or cannot be validated."""
    return f"""
    SELECT trip_id, vendor_id, pickup_ts, dropoff_ts, partition_date, trip_distance,
           trip_duration_min, fare_amount, total_amount, pu_location_id, do_location_id,
           if(failed = [], ['UNDECIDABLE'], failed) AS quarantine_flags
    FROM (SELECT *, if(dropoff_ts <= pickup_ts, ['IMPOSSIBLE_DURATION'], [])
                        || if(trip_duration_min > 720, ['EXCESSIVE_DURATION'], [])
                        || if(trip_distance > 200, ['IMPOSSIBLE_DISTANCE'], []) AS failed
          FROM ({typed_trips_sql(raw)}))
    WHERE {IS_VALID_SQL} IS NOT TRUE"""


TYPED_TRIPS_SQL = typed_trips_sql("raw_trips")
CLEAN_TRIPS_SQL = clean_trips_sql("raw_trips")
QUARANTINED_TRIPS_SQL = quarantined_trips_sql("raw_trips")
MERGED_TRIPS_SQL = clean_trips_sql(
    "raw_trips", ", earliest_file AS first_file, source_file AS changed_file"
)

TWO_YEAR_TRIPS_SQL = clean_trips_sql(_BOTH_YEARS, months=f"{_MONTHS}, '2025-01'")

_CHARGES = """fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge
              congestion_surcharge airport_fee cbd_congestion_fee""".split()
_TYPED_CHARGES = "".join(
    f", {amount_sql(f'r.{name}')} AS typed_{name}" for name in _CHARGES
)
_LOST_VALUES = " + ".join(
    f"(r.{name} IS NOT NULL AND {amount_sql(f'r.{name}')} IS NULL)::INT"
    for name in (*_CHARGES, "total_amount")
)

TRIP_CHARGES_SQL = f"""
    SELECT trip_id, partition_date, pu_location_id, payment_type,
           {", ".join(f"typed_{name} AS {name}" for name in _CHARGES)}, total_amount, lost_values,
           list_sum([0, {", ".join(f"typed_{name}" for name in _CHARGES)}])::DECIMAL(20,2)
               AS charges_total,
           (total_amount - charges_total)::DECIMAL(20,2) AS unexplained,
           unexplained = 0 AS is_reconciled
    FROM ({typed_trips_sql(_BOTH_YEARS, f"{_TYPED_CHARGES}, {_LOST_VALUES} AS lost_values")})
    WHERE {IS_VALID_SQL}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trip_id
        ORDER BY passenger_count_raw, ratecode_id, store_and_fwd, congestion_surcharge, airport_fee,
                 {", ".join(f"typed_{name}" for name in _CHARGES)}, lost_values)"""

LIMIT_IMPACT_SQL = " UNION ALL ".join(
    f"""
    (WITH judged AS (
        SELECT trip_id, total_amount, {IS_VALID_SQL} IS TRUE AS was_kept,
               (dropoff_ts > pickup_ts AND trip_duration_min <= {minutes}
                AND trip_distance <= {miles}) IS TRUE AS is_kept
        FROM ({TYPED_TRIPS_SQL}))
     SELECT {minutes} AS max_minutes, {miles} AS max_miles,
            (SELECT count(*) FROM judged WHERE NOT is_kept) AS quarantined_rows,
            count(*) FILTER (is_kept) AS clean_trips,
            count(*) FILTER (was_kept AND NOT is_kept) AS trips_lost,
            count(*) FILTER (is_kept AND NOT was_kept) AS trips_gained,
            ({total_sql("if(is_kept, total_amount, 0)")}
             - {total_sql("if(was_kept, total_amount, 0)")})::DECIMAL(20,2) AS revenue_change
     FROM (SELECT DISTINCT * FROM judged))"""
    for minutes in (360, 720, 1440)
    for miles in (50, 100, 200)
)

RELEASED_TRIPS_SQL = f"""
    FROM ({clean_trips_sql("raw_trips", ", copies AS released_rows", max_minutes=1440)})
    WHERE trip_duration_min > 720"""

WIDENED_BRONZE_TOTALS_SQL = f"""
    SELECT source_file, count(*) AS row_count, count(cbd_congestion_fee) AS fee_rows,
           sum({amount_sql("cbd_congestion_fee")})::DECIMAL(20,2) AS fee_total,
           sum({amount_sql("total_amount")})::DECIMAL(20,2) AS total_amount
    FROM {_BOTH_YEARS}
    GROUP BY source_file"""

LOAD_LOG_SQL = """
    WITH arrivals AS (
        SELECT 'trip_events' AS feed, received_at FROM trip_events
        UNION ALL SELECT 'vehicle_events', received_at FROM vehicle_events
        UNION ALL SELECT 'weather_hourly', received_at FROM weather_hourly)
    SELECT source_name,
           if(is_enabled AND source_name IN ('trip_events', 'vehicle_events', 'weather_hourly'),
              'loaded', 'skipped') AS status,
           high_water AS old_high_water, coalesce(max(received_at), high_water) AS new_high_water,
           count(received_at) AS rows_loaded
    FROM load_control LEFT JOIN arrivals
         ON feed = source_name AND is_enabled AND coalesce(received_at > high_water, true)
    GROUP BY source_name, is_enabled, high_water"""

PASSED_SILVER_CHECKS_SQL = f"""
    SELECT *, 0::BIGINT AS violations, true AS passed
    FROM (SELECT 'conservation' AS check_name, count(*) AS rows_checked FROM raw_trips
          UNION ALL SELECT 'quarantine_has_reason', count(*) FROM ({QUARANTINED_TRIPS_SQL})
          UNION ALL SELECT unnest(['no_overlap', 'flags_not_null', 'no_impossible_in_clean',
                                   'partition_matches_pickup', 'trip_id_unique']), count(*)
                    FROM ({CLEAN_TRIPS_SQL}))"""

ROW_DISPOSITION_SQL = f"""
    WITH fates AS (
        SELECT 'source' AS fate, pickup_ts, total_amount FROM ({TYPED_TRIPS_SQL})
        UNION ALL SELECT 'clean', pickup_ts, total_amount FROM ({CLEAN_TRIPS_SQL})
        UNION ALL SELECT 'quarantined', pickup_ts, total_amount FROM ({QUARANTINED_TRIPS_SQL}))
    SELECT date_trunc('month', pickup_ts)::DATE AS pickup_month,
           count(*) FILTER (fate = 'source') AS source_rows,
           count(*) FILTER (fate = 'clean') AS clean_rows,
           count(*) FILTER (fate = 'quarantined') AS quarantined_rows,
           source_rows - clean_rows - quarantined_rows AS collapsed_rows,
           {total_sql("if(fate = 'source', total_amount, 0)")} AS source_amount,
           {total_sql("if(fate = 'clean', total_amount, 0)")} AS clean_amount,
           {total_sql("if(fate = 'quarantined', total_amount, 0)")} AS quarantined_amount,
           (source_amount - clean_amount - quarantined_amount)::DECIMAL(20,2) AS collapsed_amount
    FROM fates GROUP BY 1"""

RULE_HITS_SQL = f"""
    WITH hits AS (
        SELECT unnest(quarantine_flags || ['ANY']) AS rule_name, len(quarantine_flags) AS reasons
        FROM ({QUARANTINED_TRIPS_SQL}))
    SELECT rule_name, count(reasons) AS hit_rows, count(*) FILTER (reasons = 1) AS sole_rows,
           hit_rows / nullif((SELECT count(*) FROM raw_trips), 0) AS share
    FROM unnest(['IMPOSSIBLE_DURATION', 'EXCESSIVE_DURATION', 'IMPOSSIBLE_DISTANCE',
                 'UNDECIDABLE', 'ANY']) rules(rule_name)
    LEFT JOIN hits USING (rule_name) GROUP BY rule_name"""

TYPING_LOSSES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(raw) AS source_values,
           count(raw) FILTER (typed IS NULL) AS lost_values,
           count(*) FILTER (abs(typed::DOUBLE - raw) > 0.0001) AS rounded_values,
           {total_sql("typed")} AS typed_total, lost_values = 0 AS passed
    FROM (SELECT {column} AS raw, {amount_sql(column)} AS typed FROM raw_trips)"""
    for column in """fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge
                     total_amount congestion_surcharge airport_fee""".split()
)

FLAG_COUNTS_SQL = f"""
    SELECT DATE '2024-04-02' AS run_date, partition_month, flag, count(*) AS row_count
    FROM (SELECT make_timestamp(year(pickup_ts), month(pickup_ts), 1, 0, 0, 0) AS partition_month,
                 unnest(dq_flags) AS flag
          FROM ({CLEAN_TRIPS_SQL}))
    GROUP BY ALL"""

_CUMULATIVE_RAW_TRIPS = "(FROM raw_trips WHERE source_file <= runs.newest_file)"

FLAG_HISTORY_SQL = f"""
    WITH runs AS (
        SELECT source_file AS newest_file,
               DATE '2024-04-01' + (row_number() OVER (ORDER BY source_file))::INT AS run_date
        FROM raw_trips GROUP BY source_file)
    SELECT run_date, date_trunc('month', pickup_ts)::TIMESTAMP AS partition_month, flag,
           disposition, count(*) AS row_count
    FROM runs, LATERAL (
        SELECT pickup_ts, unnest(dq_flags) AS flag, 'keep' AS disposition
        FROM ({clean_trips_sql(_CUMULATIVE_RAW_TRIPS)})
        UNION ALL SELECT pickup_ts, unnest(quarantine_flags), 'quarantine'
        FROM ({quarantined_trips_sql(_CUMULATIVE_RAW_TRIPS)}))
    GROUP BY ALL"""

FLAG_TREND_SQL = f"""
    WITH counts AS ({FLAG_COUNTS_SQL}),
    months AS (
        SELECT date_trunc('month', pickup_ts) AS partition_month, count(*) AS month_rows
        FROM ({CLEAN_TRIPS_SQL}) GROUP BY 1)
    SELECT c.flag, c.partition_month,
           (row_number() OVER (PARTITION BY c.flag ORDER BY c.partition_month))::INT
               AS series_position,
           c.row_count, month_rows, c.row_count / month_rows AS rate,
           c.row_count - coalesce(p.row_count, 0) AS count_change
    FROM counts c JOIN months USING (partition_month)
    LEFT JOIN counts p
         ON p.flag = c.flag AND p.partition_month + INTERVAL 1 MONTH = c.partition_month"""

PARTITION_TOTALS_SQL = f"""
    SELECT partition_date, count(*) AS row_count, {total_sql("total_amount")} AS total_amount,
           min(pickup_ts) AS min_pickup, max(pickup_ts) AS max_pickup
    FROM ({CLEAN_TRIPS_SQL}) GROUP BY partition_date"""

HOURLY_WEATHER_SQL = """
    WITH winners AS (
        SELECT DISTINCT ON (hour) date_trunc('hour', hour_ts) AS hour, received_at,
               if(isnan(temperature_c), NULL, temperature_c) AS degrees,
               if(isnan(precipitation_mm), NULL, precipitation_mm) AS mm
        FROM weather_hourly
        ORDER BY hour, received_at DESC, mm DESC NULLS LAST, degrees DESC NULLS LAST)
    SELECT hour AS hour_ts, degrees AS temperature_c, if(mm < 0, NULL, mm) AS precipitation_mm,
           CASE WHEN precipitation_mm IS NULL THEN -1 WHEN mm < 0.1 THEN 1 WHEN mm < 2.5 THEN 2
                WHEN mm < 7.6 THEN 3 ELSE 4 END AS band_sk,
           ['Dry', 'Light', 'Moderate', 'Heavy', 'Unknown'][band_sk] AS band_name, received_at
    FROM winners"""

TRIP_WEATHER_SQL = f"""
    SELECT trip_id, date_trunc('hour', pickup_ts) AS pickup_hour, pu_location_id, total_amount,
           temperature_c, precipitation_mm, coalesce(band_sk, -1) AS band_sk,
           coalesce(band_name, 'Unknown') AS band_name
    FROM ({CLEAN_TRIPS_SQL}) LEFT JOIN ({HOURLY_WEATHER_SQL})
         ON hour_ts = date_trunc('hour', pickup_ts)"""
