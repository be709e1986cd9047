"""Independent DuckDB SQL reference queries that give the profiles' expected results in tests."""

from tripledger.plans.silver_sql import CLEAN_TRIPS_SQL, TYPED_TRIPS_SQL, total_sql
from tripledger.sources.schemas import TRIP_FILE_SCHEMA

_PICKUP = "tpep_pickup_datetime"
_DROPOFF = "tpep_dropoff_datetime"
_MONTH = f"date_trunc('month', {_PICKUP})::DATE"
_COHORT = "if(passenger_count IS NULL, 'null_block', 'normal') AS cohort"
_NULL_BLOCK_RATE = """count(*) AS row_count, count(*) - count(passenger_count) AS null_block_rows,
    null_block_rows / row_count AS null_block_rate"""
_TRIPS_BY_ZONE_ROLE = """(
    SELECT *, 'pickup' AS zone_role, pulocationid AS location_id FROM raw_trips
    UNION ALL SELECT *, 'dropoff', dolocationid FROM raw_trips)"""

COLUMN_NULLS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type,
           count(*) AS total_rows, count(*) FILTER ({name} IS NULL) AS null_rows,
           null_rows / nullif(total_rows, 0) AS null_share
    FROM raw_trips"""
    for ordinal, (name, data_type) in enumerate(TRIP_FILE_SCHEMA.items(), start=1)
)


def _build_range_sql(name: str, is_timestamp: bool) -> str:
    numeric_expr = (
        "NULL::DOUBLE"
        if is_timestamp
        else f"if(isnan({name}::DOUBLE), NULL, {name}::DOUBLE)"
    )
    timestamp_expr = name if is_timestamp else "NULL::TIMESTAMP"
    return f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(n) + count(t) AS value_rows,
           min(n) AS min_number, max(n) AS max_number, min(t) AS min_time, max(t) AS max_time
    FROM (SELECT {numeric_expr} AS n, {timestamp_expr} AS t FROM raw_trips)"""


COLUMN_RANGES_SQL = " UNION ALL ".join(
    _build_range_sql(name, data_type == "timestamp_ntz")
    for name, data_type in TRIP_FILE_SCHEMA.items()
    if data_type != "string"
)

RULE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{finding}' AS finding, count(*) FILTER ({condition}) AS hit_rows,
           count(*) AS total_rows, hit_rows / nullif(total_rows, 0) AS share, '{verdict}' AS verdict
    FROM raw_trips LEFT JOIN zone_lookup ON pulocationid = locationid"""
    for finding, verdict, condition in (
        ("NULL_BLOCK", "keep", "passenger_count IS NULL"),
        ("NEGATIVE_FARE", "keep", "fare_amount < 0"),
        ("NEGATIVE_TOTAL", "keep", "total_amount < 0"),
        ("ZERO_DISTANCE", "keep", "trip_distance = 0"),
        ("ZERO_PASSENGERS", "keep", "passenger_count = 0"),
        ("IMPOSSIBLE_DURATION", "quarantine", f"{_DROPOFF} <= {_PICKUP}"),
        (
            "EXCESSIVE_DURATION",
            "quarantine",
            f"floor(epoch({_DROPOFF}) / 60) - floor(epoch({_PICKUP}) / 60) > 720",
        ),
        (
            "IMPOSSIBLE_DISTANCE",
            "quarantine",
            "trip_distance > 200 AND NOT isnan(trip_distance)",
        ),
        (
            "OUT_OF_PERIOD",
            "keep",
            f"year({_PICKUP}) <> 2024 OR quarter({_PICKUP}) <> 1",
        ),
        ("UNKNOWN_VENDOR", "keep", "vendorid NOT BETWEEN 1 AND 2"),
        (
            "ORPHAN_PICKUP_ZONE",
            "keep",
            "pulocationid IS NOT NULL AND locationid IS NULL",
        ),
    )
)

PICKUP_MONTHS_SQL = f"""
    SELECT {_MONTH} AS pickup_month, count(*) AS row_count,
           row_count / sum(row_count) OVER () AS share,
           count(DISTINCT {_PICKUP}::DATE) AS active_days,
           coalesce(pickup_month BETWEEN '2024-01-01' AND '2024-03-01', false) AS in_period
    FROM raw_trips GROUP BY 1"""

FILE_PERIODS_SQL = rf"""
    SELECT source_file, pickup_month,
           if(regexp_full_match(source_file, 'tripdata_\d{{4}}-\d\d\.parquet'),
              try_cast(source_file[10:16] || '-01' AS DATE), NULL) AS file_month,
           datediff('month', file_month, pickup_month)::INT AS months_off,
           months_off <> 0 AS is_misfiled, row_count,
           row_count / sum(row_count) OVER (PARTITION BY source_file) AS file_share
    FROM (SELECT source_file, {_MONTH} AS pickup_month, count(*) AS row_count
          FROM raw_trips GROUP BY ALL)"""

_NULL_COLUMN_NAMES = " || ".join(
    f"if({name} IS NULL, ['{name}'], [])" for name in TRIP_FILE_SCHEMA
)

NULL_PATTERNS_SQL = f"""
    SELECT coalesce(array_to_string(names, ','), '') AS null_columns,
           len(names)::INT AS null_count, count(*) AS row_count,
           row_count / sum(row_count) OVER () AS share,
           list_has_all(names, ['passenger_count', 'ratecodeid', 'store_and_fwd_flag',
                                'congestion_surcharge', 'airport_fee']) AS has_null_block
    FROM (SELECT {_NULL_COLUMN_NAMES} AS names FROM raw_trips) GROUP BY names"""

ORPHAN_ZONES_SQL = f"""
    SELECT zone_role, location_id, count(*) AS row_count, min({_PICKUP}) AS first_pickup,
           max({_PICKUP}) AS last_pickup
    FROM {_TRIPS_BY_ZONE_ROLE} ANTI JOIN zone_lookup ON location_id = locationid GROUP BY ALL"""

VENDOR_ACTIVITY_SQL = f"""
    SELECT date_trunc('month', pickup_ts)::DATE AS pickup_month, vendor_id, count(*) AS row_count,
           count(DISTINCT partition_date) AS active_days,
           count(DISTINCT pu_location_id) AS pickup_zones,
           {total_sql("total_amount")} AS total_amount, vendor_id IN (1, 2) AS is_documented,
           row_count / sum(row_count) OVER (PARTITION BY pickup_month) AS month_share
    FROM ({TYPED_TRIPS_SQL}) GROUP BY 1, 2"""

_BASE_TRIP_KEY = [
    _PICKUP,
    _DROPOFF,
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "fare_amount",
]

KEY_COLLISIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT {len(key)} AS key_columns, count(*) AS distinct_keys,
           count(*) FILTER (n > 1) AS colliding_keys,
           (SELECT count(*) FROM raw_trips) - distinct_keys AS surplus_rows,
           coalesce(max(n), 0) AS largest_group
    FROM (SELECT count(*) AS n FROM raw_trips GROUP BY {", ".join(key)})"""
    for key in (
        _BASE_TRIP_KEY,
        [*_BASE_TRIP_KEY, "vendorid"],
        [*_BASE_TRIP_KEY, "vendorid", "total_amount", "payment_type"],
        list(TRIP_FILE_SCHEMA),
    )
)

REFUND_PAIRS_SQL = f"""
    SELECT *, least(charges, reversals) AS pairs, reversals - pairs AS unmatched_reversals
    FROM (SELECT pickup_ts, dropoff_ts, pu_location_id, do_location_id, trip_distance, vendor_id,
                 abs(total_amount) AS amount, count(*) FILTER (total_amount > 0) AS charges,
                 count(*) FILTER (total_amount < 0) AS reversals
          FROM ({TYPED_TRIPS_SQL}) GROUP BY ALL)
    WHERE reversals > 0"""

VENDOR_RATES_SQL = f"""
    SELECT *, null_block_rows / nullif(sum(null_block_rows) OVER (), 0) AS share_of_block
    FROM (SELECT vendorid AS vendor_id, {_NULL_BLOCK_RATE} FROM raw_trips GROUP BY 1)"""

NULL_BLOCK_BY_ZONE_SQL = f"""
    SELECT zone_role, location_id, borough, zone, count(*) AS row_count,
           avg(trip_distance) FILTER (isfinite(trip_distance)) AS mean_distance
    FROM {_TRIPS_BY_ZONE_ROLE} LEFT JOIN zone_lookup ON location_id = locationid
    WHERE passenger_count IS NULL GROUP BY ALL"""

ZONES_BY_RATE_SQL = f"""
    SELECT *, (rank() OVER (PARTITION BY is_busy ORDER BY null_block_rate DESC, location_id))::INT
                  AS rate_rank
    FROM (SELECT pulocationid AS location_id, zone, {_NULL_BLOCK_RATE}, row_count > 10000 AS is_busy
          FROM raw_trips JOIN zone_lookup ON pulocationid = locationid GROUP BY 1, 2)"""

RATE_TREND_SQL = f"""
    WITH rates AS (
        SELECT grain, date_trunc(grain, {_PICKUP})::DATE AS period_start, {_NULL_BLOCK_RATE}
        FROM (SELECT *, unnest(['day', 'month']) AS grain FROM raw_trips)
        WHERE {_PICKUP} IS NOT NULL GROUP BY 1, 2)
    SELECT r.*, p.null_block_rate AS previous_rate
    FROM rates r LEFT JOIN rates p
         ON p.grain = r.grain AND p.period_start = date_trunc(r.grain, r.period_start - 1)"""

PROJECTED_RATES_SQL = f"""
    WITH days AS (
        SELECT {_PICKUP}::DATE AS day, {_NULL_BLOCK_RATE}, day - DATE '2024-01-01' AS x
        FROM raw_trips WHERE year({_PICKUP}) = 2024 AND quarter({_PICKUP}) = 1 GROUP BY 1),
    line AS (
        SELECT covar_pop(null_block_rate, x) / nullif(var_pop(x), 0) AS slope_per_day,
               avg(null_block_rate) - slope_per_day * avg(x) AS intercept
        FROM days)
    SELECT make_date(2024, m, 1) AS month_start,
           (SELECT sum(null_block_rows) / sum(row_count) FROM days WHERE month(day) = m)
               AS observed_rate,
           if(intercept IS NULL, NULL, least(1, greatest(0, intercept
              + slope_per_day * (make_date(2024, m, 15) - DATE '2024-01-01')))) AS projected_rate,
           slope_per_day, intercept
    FROM (SELECT *, unnest(range(1, 13)) AS m FROM line)"""

DISTANCE_PERCENTILES_SQL = f"""
    SELECT {_COHORT}, count(*) AS row_count, quantile_cont(trip_distance, 0.5) AS p50,
           quantile_cont(trip_distance, 0.9) AS p90, quantile_cont(trip_distance, 0.99) AS p99,
           max(trip_distance) AS max_distance, avg(trip_distance) AS mean_distance
    FROM raw_trips WHERE isfinite(trip_distance) GROUP BY 1"""

OUTLIER_SHARES_SQL = f"""
    WITH cohorts AS (
        SELECT {_COHORT}, count(*) AS row_count,
               count(*) FILTER (trip_distance > 100 AND NOT isnan(trip_distance)) AS outlier_rows,
               outlier_rows / row_count AS outlier_share
        FROM raw_trips GROUP BY 1)
    SELECT *, outlier_share / (SELECT nullif(outlier_share, 0) FROM cohorts WHERE cohort = 'normal')
                  AS times_normal
    FROM cohorts"""

CAPPED_MEANS_SQL = f"""
    SELECT {_COHORT}, count(*) AS row_count, avg(trip_distance) AS raw_mean,
           avg(if(trip_distance > 100, 100, trip_distance)) AS clipped_mean,
           avg(trip_distance) FILTER (trip_distance <= 100) AS filtered_mean,
           raw_mean / nullif(clipped_mean, 0) AS inflation
    FROM raw_trips WHERE isfinite(trip_distance) GROUP BY 1"""

IMPUTED_DISTANCES_SQL = f"""
    SELECT c.*, count(p.trip_id) AS peer_trips,
           median(p.trip_distance::DOUBLE) AS recovered_distance, peer_trips > 0 AS is_recoverable
    FROM (SELECT DISTINCT trip_id, pu_location_id, do_location_id,
                 trip_distance AS recorded_distance
          FROM ({TYPED_TRIPS_SQL}) WHERE trip_distance > 100) c
    LEFT JOIN (FROM ({CLEAN_TRIPS_SQL}) WHERE trip_distance BETWEEN 0.01 AND 100) p
         USING (pu_location_id, do_location_id)
    GROUP BY 1, 2, 3, 4"""
