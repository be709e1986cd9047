"""Independent DuckDB reference queries that compute the expected Gold output for tests."""

from tripledger.plans.silver_sql import CLEAN_TRIPS_SQL, MERGED_TRIPS_SQL

ZONE_HASH_SQL = """
    md5(ifnull(borough, '') || '|' || ifnull(zone, '') || '|' || ifnull(service_zone, ''))"""

INITIAL_ZONES_SQL = f"""
    SELECT *, DATE '2024-01-01' AS valid_from, NULL::DATE AS valid_to, true AS is_current
    FROM (SELECT rank() OVER (ORDER BY locationid) AS zone_sk, locationid::INT AS location_id,
                 nullif(COLUMNS(['borough', 'zone', 'service_zone']), ''),
                 {ZONE_HASH_SQL} AS row_hash
          FROM zone_lookup
          UNION ALL VALUES (-1, -1, 'Unknown', 'Unknown', 'Unknown', md5('unknown')))"""

ZONE_HISTORY_SQL = f"""
    WITH agreed AS (
        SELECT locationid::INT AS location_id, borough, zone, service_zone,
               {ZONE_HASH_SQL} AS row_hash, snapshot_date AS valid_from
        FROM (SELECT DISTINCT * FROM zone_snapshots WHERE snapshot_date > DATE '2024-01-01')
        QUALIFY count(*) OVER (PARTITION BY locationid, snapshot_date) = 1),
    changes AS (
        FROM (FROM ({INITIAL_ZONES_SQL}) UNION ALL BY NAME FROM agreed)
        QUALIFY row_hash <> lag(row_hash, 1, '')
                            OVER (PARTITION BY location_id ORDER BY valid_from))
    SELECT coalesce(zone_sk, rank() OVER (ORDER BY valid_from, location_id) - 1) AS zone_sk,
           location_id, borough, zone, service_zone, row_hash, valid_from,
           lead(valid_from) OVER history AS valid_to,
           lead(valid_from) OVER history IS NULL AS is_current
    FROM changes WINDOW history AS (PARTITION BY location_id ORDER BY valid_from)"""

# The listed dates are the US federal holidays of 2024.
CALENDAR_SQL = """
    SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INT AS date_sk, d AS date,
           year(d) AS year, quarter(d) AS quarter, month(d) AS month, monthname(d) AS month_name,
           day(d) AS day, isodow(d) % 7 AS day_of_week, dayname(d) AS day_name,
           isodow(d) > 5 AS is_weekend,
           d IN (DATE '2024-01-01', DATE '2024-01-15', DATE '2024-02-19', DATE '2024-05-27',
                 DATE '2024-06-19', DATE '2024-07-04', DATE '2024-09-02', DATE '2024-10-14',
                 DATE '2024-11-11', DATE '2024-11-28', DATE '2024-12-25') AS is_us_holiday
    FROM (SELECT DATE '2024-01-01' + n::INT AS d FROM range(366) days(n))
    UNION ALL BY NAME
    SELECT -1 AS date_sk, 'Unknown' AS month_name, 'Unknown' AS day_name, false AS is_weekend,
           false AS is_us_holiday"""

_DATE_KEY = """
    if(year(pickup_ts) BETWEEN 2024 AND {}, strftime(pickup_ts, '%Y%m%d'), '-1')::INT"""
_VENDOR_KEY = "CASE vendor_id WHEN 1 THEN 1 WHEN 2 THEN 2 WHEN 6 THEN 3 ELSE -1 END"
_PAYMENT_KEY = "if(payment_type BETWEEN 1 AND 6, payment_type, -1)"

CALENDAR_USAGE_SQL = f"""
    SELECT days.*, count(trip_id) AS trips
    FROM ({CALENDAR_SQL}) days LEFT JOIN ({CLEAN_TRIPS_SQL}) ON date_sk = {_DATE_KEY.format(2024)}
    GROUP BY ALL"""

# The VALUES clause lists the members of the vendor and payment dimensions.
CODE_USAGE_SQL = f"""
    WITH uses AS (
        SELECT unnest(['vendor', 'payment']) AS dimension,
               unnest([{_VENDOR_KEY}, {_PAYMENT_KEY}]) AS member_sk, trip_id
        FROM ({CLEAN_TRIPS_SQL}))
    SELECT members.*, count(trip_id) AS trips
    FROM (VALUES ('vendor', -1, 0, 'Unknown / not provided'),
                 ('vendor', 1, 1, 'Creative Mobile Technologies'),
                 ('vendor', 2, 2, 'Curb / VeriFone'),
                 ('vendor', 3, 6, 'Undocumented vendor code 6'),
                 ('payment', -1, 0, 'Unknown / not provided'),
                 ('payment', 1, 1, 'Credit card'),
                 ('payment', 2, 2, 'Cash'),
                 ('payment', 3, 3, 'No charge'),
                 ('payment', 4, 4, 'Dispute'),
                 ('payment', 5, 5, 'Unknown'),
                 ('payment', 6, 6, 'Voided trip')) members(dimension, member_sk, code, member_name)
    LEFT JOIN uses USING (dimension, member_sk) GROUP BY ALL"""


def keyed_trips_sql(
    zones_sql: str, trips_sql: str = MERGED_TRIPS_SQL, last_year: int = 2024
) -> str:
    """Build a query that adds the five dimension keys to Silver trips, using the given zones."""
    return f"""
    WITH versions AS ({zones_sql})
    SELECT t.*, {_DATE_KEY.format(last_year)} AS date_sk,
           ifnull(origin.zone_sk, -1) AS pickup_zone_sk,
           ifnull(destination.zone_sk, -1) AS dropoff_zone_sk, {_VENDOR_KEY} AS vendor_sk,
           {_PAYMENT_KEY} AS payment_sk, array_length(dq_flags) AS dq_flag_count
    FROM ({trips_sql}) t
    ASOF LEFT JOIN versions origin
         ON pu_location_id = origin.location_id AND partition_date >= origin.valid_from
    ASOF LEFT JOIN versions destination
         ON do_location_id = destination.location_id AND partition_date >= destination.valid_from"""


KEYED_TRIPS_SQL = keyed_trips_sql(ZONE_HISTORY_SQL)

FACTS_SQL = f"""
    SELECT rank() OVER (ORDER BY pickup_ts, trip_id) AS trip_sk, trip_id, date_sk, pickup_zone_sk,
           dropoff_zone_sk, vendor_sk, payment_sk, passenger_count, trip_distance,
           trip_duration_min, fare_amount, total_amount, congestion_surcharge, airport_fee,
           is_billable, 'NULL_BLOCK' IN dq_flags AS is_null_block,
           trip_distance = 0 AS is_zero_distance,
           least(fare_amount, total_amount, 0) < 0 AS is_negative_amount,
           'UNKNOWN_VENDOR' IN dq_flags AS is_unknown_vendor, dq_flag_count
    FROM ({KEYED_TRIPS_SQL})"""

FACTS_BY_DELIVERY_SQL = f"""
    SELECT trip_id, rank() OVER (ORDER BY first_file, pickup_ts, trip_id) AS trip_sk, first_file,
           date_sk, pickup_zone_sk, dropoff_zone_sk, vendor_sk, payment_sk, passenger_count,
           total_amount, dq_flag_count
    FROM ({KEYED_TRIPS_SQL})"""

REKEYED_FACTS_SQL = f"""
    SELECT trip_id, was.date_sk, was.pickup_zone_sk AS old_pickup_zone_sk,
           now.pickup_zone_sk AS new_pickup_zone_sk, was.dropoff_zone_sk AS old_dropoff_zone_sk,
           now.dropoff_zone_sk AS new_dropoff_zone_sk, was.total_amount
    FROM ({keyed_trips_sql(INITIAL_ZONES_SQL)}) was JOIN ({KEYED_TRIPS_SQL}) now USING (trip_id)
    WHERE old_pickup_zone_sk <> new_pickup_zone_sk OR old_dropoff_zone_sk <> new_dropoff_zone_sk"""

PASSED_GOLD_CHECKS_SQL = f"""
    SELECT *, 0::BIGINT AS violations, true AS passed
    FROM (SELECT 'one_current' AS check_name, count(DISTINCT location_id) AS rows_checked
          FROM ({ZONE_HISTORY_SQL})
          UNION ALL SELECT unnest(['grain', 'keys_not_null', 'fk_date', 'fk_zone', 'fk_vendor',
                                   'fk_payment', 'money']), count(*)
                    FROM ({CLEAN_TRIPS_SQL}))"""
