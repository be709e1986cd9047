"""Independent DuckDB reference queries that define the expected report results for tests."""

from tripledger.plans.gold_sql import CALENDAR_SQL, KEYED_TRIPS_SQL, ZONE_HISTORY_SQL
from tripledger.plans.silver_sql import (
    CLEAN_TRIPS_SQL,
    HOURLY_WEATHER_SQL,
    clean_trips_sql,
    total_sql,
)

_STAR_CTES = f"""
    zones AS ({ZONE_HISTORY_SQL}),
    facts AS (
        SELECT t.*, if(date_sk = -1, NULL, partition_date) AS trip_date,
               date_trunc('month', trip_date)::DATE AS month_start, z.location_id, z.borough
        FROM ({KEYED_TRIPS_SQL}) t JOIN zones z ON zone_sk = pickup_zone_sk)"""

_DAILY_CTE = """
    daily AS (
        SELECT location_id, trip_date AS day, sum(total_amount) AS revenue, count(*) AS trips
        FROM facts WHERE date_sk <> -1 GROUP BY ALL)"""

_RIDES_CTE = f"""
    rides AS (
        SELECT *, date_trunc('hour', pickup_ts) AS hour_ts FROM ({CLEAN_TRIPS_SQL})
        WHERE pu_location_id IS NOT NULL
          AND NOT list_has_any(dq_flags, ['NEGATIVE_TOTAL', 'OUT_OF_PERIOD'])),
    hours AS (SELECT TIMESTAMP '2024-01-01' + to_hours(n) AS hour_ts FROM range(2184) series(n))"""

ZONE_MONTH_REVENUE_SQL = f"""
    WITH {_STAR_CTES}
    SELECT location_id, month_start, z.borough, z.zone, count(*) AS trips,
           count(*) FILTER (total_amount < 0) AS refund_trips,
           {total_sql("if(total_amount > 0, total_amount, 0)")} AS charges,
           {total_sql("if(total_amount < 0, total_amount, 0)")} AS refunds,
           {total_sql("total_amount")} AS net_revenue
    FROM facts JOIN zones z USING (location_id) WHERE is_current GROUP BY ALL"""

REVENUE_PER_MILE_SQL = f"""
    WITH {_STAR_CTES}
    SELECT borough, month_start, count(*) AS trips, {total_sql("total_amount")} AS revenue,
           {total_sql("trip_distance")} AS miles, revenue::DOUBLE / miles AS revenue_per_mile
    FROM facts WHERE is_billable GROUP BY 1, 2"""

MONTH_TO_DATE_SQL = f"""
    WITH {_STAR_CTES}, {_DAILY_CTE}
    SELECT location_id, date AS trip_date,
           {total_sql("if(d.day = date, revenue, 0)")} AS day_revenue,
           {total_sql("if(d.day <= date, revenue, 0)")} AS mtd_revenue,
           sum(if(d.day <= date, trips, 0))::BIGINT AS mtd_trips
    FROM daily d JOIN ({CALENDAR_SQL}) ON month = month(d.day) GROUP BY ALL"""

TRAILING_28_DAYS_SQL = f"""
    WITH {_STAR_CTES}, {_DAILY_CTE}
    SELECT location_id, date AS trip_date,
           {total_sql("if(d.day = date, revenue, 0)")} AS day_revenue,
           {total_sql("revenue")} AS revenue_28d, sum(trips)::BIGINT AS trips_28d
    FROM daily d JOIN ({CALENDAR_SQL}) ON d.day BETWEEN date - 27 AND date GROUP BY ALL"""

YEAR_OVER_YEAR_SQL = f"""
    WITH months AS (
        SELECT pu_location_id, date_trunc('month', pickup_ts)::DATE AS month_start,
               count(*) AS trips, {total_sql("total_amount")} AS revenue
        FROM ({clean_trips_sql("(FROM raw_trips UNION ALL BY NAME FROM raw_trips_2025)")})
        GROUP BY ALL)
    SELECT m.*, p.trips AS prior_trips, p.revenue AS prior_revenue,
           (m.revenue - p.revenue)::DECIMAL(20,2) AS revenue_change,
           revenue_change::DOUBLE / nullif(abs(p.revenue), 0) AS revenue_growth
    FROM months m LEFT JOIN months p
         ON p.pu_location_id IS NOT DISTINCT FROM m.pu_location_id
        AND p.month_start + INTERVAL 1 YEAR = m.month_start"""

CHANGE_EFFECTS_SQL = f"""
    WITH {_STAR_CTES},
    sides AS (
        SELECT make_date(2024, later, 1) AS later_month, location_id,
               month(month_start) = later AS is_later, (total_amount * 100)::HUGEINT AS cents
        FROM facts JOIN (VALUES (2), (3)) comparisons(later)
             ON month(month_start) IN (later - 1, later)),
    figures AS (
        SELECT later_month AS month_start, location_id,
               count(*) FILTER (cents > 0 AND NOT is_later) AS n0,
               count(*) FILTER (cents > 0 AND is_later) AS n1,
               sum(if(cents > 0 AND NOT is_later, cents, 0)) AS c0,
               sum(if(cents > 0 AND is_later, cents, 0)) AS c1,
               sum(if(cents < 0, if(is_later, cents, -cents), 0)) AS refunds,
               if(n0 = 0, c1, sign(n1 - n0) * ((2 * abs(n1 - n0) * c0 + n0) // (2 * n0))) AS volume
        FROM sides GROUP BY 1, 2)
    SELECT month_start, location_id,
           ((c1 - c0 + refunds)::BIGINT * 0.01)::DECIMAL(20,2) AS revenue_change,
           (volume::BIGINT * 0.01)::DECIMAL(20,2) AS volume_effect,
           ((c1 - c0 - volume)::BIGINT * 0.01)::DECIMAL(20,2) AS price_effect,
           (refunds::BIGINT * 0.01)::DECIMAL(20,2) AS refund_effect,
           (rank() OVER (PARTITION BY month_start
                         ORDER BY abs(revenue_change) DESC, location_id))::INT AS impact_rank
    FROM figures"""

SUBTOTALS_SQL = f"""
    WITH {_STAR_CTES}
    SELECT grouping(month_start, borough, vendor_sk, payment_sk)::INT AS totalled_mask,
           month_start, borough, vendor_sk, payment_sk, count(*) AS trips,
           count(*) FILTER (is_billable) AS billable_trips,
           count(*) FILTER (dq_flag_count > 0) AS flagged_trips,
           {total_sql("total_amount")} AS net_revenue
    FROM facts GROUP BY CUBE (month_start, borough, vendor_sk, payment_sk) HAVING trips > 0"""

VISIBLE_TOTALS_SQL = f"""
    WITH {_STAR_CTES}
    SELECT user_name, count(trip_id) AS visible_trips,
           count(DISTINCT location_id) AS visible_zones, {total_sql("total_amount")} AS net_revenue
    FROM (SELECT DISTINCT * FROM borough_grants) LEFT JOIN facts USING (borough) GROUP BY 1"""

PERIOD_REPORT_SQL = f"""
    WITH {_STAR_CTES},
    periods(period, since) AS (
        VALUES ('day', DATE '2024-03-10'), ('month_to_date', DATE '2024-03-01'),
               ('rolling_28_days', DATE '2024-02-12'), ('all', NULL))
    SELECT user_name, period, location_id, count(trip_id) AS trips,
           {total_sql("total_amount")} AS net_revenue,
           (sum(total_amount) FILTER (is_billable))::DOUBLE
               / sum(trip_distance) FILTER (is_billable) AS revenue_per_mile,
           median(trip_distance::DOUBLE) FILTER (trip_distance <> 0) AS median_distance
    FROM (SELECT DISTINCT * FROM borough_grants, periods) wanted
    LEFT JOIN facts ON wanted.borough = facts.borough
                       AND (since IS NULL OR trip_date BETWEEN since AND DATE '2024-03-10')
    GROUP BY user_name, period, ROLLUP (location_id)
    HAVING count(trip_id) > 0 OR grouping(location_id) = 1"""

RESTATEMENTS_SQL = f"""
    WITH {_STAR_CTES},
    closings AS (
        SELECT DISTINCT source_file,
               try_strptime(regexp_extract(source_file, '^tripdata_(....-..)[.]parquet$', 1),
                            '%Y-%m') AS closes
        FROM raw_trips),
    late AS (
        SELECT first_file AS source_file, location_id, month_start, count(*) AS late_trips,
               {total_sql("if(total_amount > 0, total_amount, 0)")} AS late_charges,
               {total_sql("if(total_amount < 0, total_amount, 0)")} AS late_refunds
        FROM facts
        WHERE EXISTS (FROM closings WHERE source_file < first_file AND closes >= month_start)
        GROUP BY ALL)
    SELECT *, (reported_revenue + late_charges + late_refunds)::DECIMAL(20,2) AS restated_revenue
    FROM (SELECT late.*, {total_sql("total_amount")} AS reported_revenue
          FROM late LEFT JOIN facts
               ON first_file < late.source_file AND facts.location_id = late.location_id
                  AND facts.month_start = late.month_start
          GROUP BY ALL)"""

TYPICAL_DISTANCES_SQL = f"""
    WITH {_STAR_CTES}
    SELECT location_id, len(miles) AS trips, list_median(miles) AS median_distance,
           list_avg(miles[trips // 20 + 1 : trips - trips // 20]) AS trimmed_mean,
           list_avg(miles) AS plain_mean
    FROM (SELECT location_id, list(trip_distance::DOUBLE ORDER BY trip_distance) AS miles
          FROM facts WHERE 'ZERO_DISTANCE' NOT IN dq_flags GROUP BY 1)"""

BOROUGH_FLOWS_SQL = f"""
    WITH {_STAR_CTES}
    SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_borough, is_weekend) AS origin_share
    FROM (SELECT f.borough AS pickup_borough, z.borough AS dropoff_borough,
                 coalesce(isodow(trip_date) > 5, false) AS is_weekend, count(*) AS trips,
                 {total_sql("total_amount")} AS net_revenue,
                 median(trip_distance::DOUBLE) FILTER (trip_distance <> 0) AS median_distance
          FROM facts f JOIN zones z ON zone_sk = dropoff_zone_sk GROUP BY ALL)"""

DEMAND_GRID_SQL = f"""
    WITH {_RIDES_CTE}
    SELECT location_id, g.hour_ts, demand, lag(demand, 1) OVER in_time AS lag_1,
           lag(demand, 24) OVER in_time AS lag_24, lag(demand, 168) OVER in_time AS lag_168,
           is_weekend, is_us_holiday, precipitation_mm AS prior_precipitation_mm
    FROM (SELECT locationid::INT AS location_id, h.hour_ts, count(trip_id) AS demand
          FROM (SELECT locationid, unnest((SELECT list(hour_ts) FROM hours)) AS hour_ts
                FROM zone_lookup) h
          LEFT JOIN rides r ON pu_location_id = locationid AND r.hour_ts = h.hour_ts
          GROUP BY ALL) g
    JOIN ({CALENDAR_SQL}) ON date = g.hour_ts::DATE
    LEFT JOIN ({HOURLY_WEATHER_SQL}) w ON w.hour_ts = g.hour_ts - INTERVAL 1 HOUR
    WINDOW in_time AS (PARTITION BY location_id ORDER BY g.hour_ts)"""

WEATHER_BAND_DEMAND_SQL = f"""
    WITH {_RIDES_CTE},
    banded AS (
        SELECT hour_ts, coalesce(band_sk, -1) AS band_sk,
               unnest((SELECT list(DISTINCT pu_location_id) FROM rides)) AS pu_location_id
        FROM hours LEFT JOIN ({HOURLY_WEATHER_SQL}) USING (hour_ts)),
    rates AS (
        SELECT pu_location_id, band_sk, count(DISTINCT hour_ts) AS band_hours,
               count(trip_id) AS rides, count(trip_id) / band_hours AS rides_per_hour
        FROM banded LEFT JOIN rides USING (pu_location_id, hour_ts) GROUP BY 1, 2)
    SELECT r.*, r.rides_per_hour / nullif(dry.rides_per_hour, 0) AS lift
    FROM rates r LEFT JOIN (FROM rates WHERE band_sk = 1) dry USING (pu_location_id)"""

# All three holidays in the quarter fall on Mondays, leaving ten non-holiday Mondays as a baseline.
HOLIDAY_DEMAND_SQL = f"""
    WITH {_RIDES_CTE}
    SELECT pu_location_id, holiday_date,
           count(*) FILTER (partition_date = holiday_date) AS holiday_rides,
           count(*) FILTER (isodow(partition_date) = 1 AND partition_date NOT IN holidays) / 10
               AS usual_rides,
           holiday_rides / nullif(usual_rides, 0) AS lift
    FROM (SELECT *, ['2024-01-01', '2024-01-15', '2024-02-19']::DATE[] AS holidays,
                 unnest(holidays) AS holiday_date
          FROM rides)
    GROUP BY 1, 2"""

FLEET_DRIFT_SQL = f"""
    WITH RECURSIVE routes AS (
        SELECT pu_location_id AS origin, do_location_id AS destination, count(*) AS rides
        FROM ({CLEAN_TRIPS_SQL})
        WHERE origin IS NOT NULL AND destination IS NOT NULL AND 'NEGATIVE_TOTAL' NOT IN dq_flags
        GROUP BY ALL),
    places AS (
        SELECT location_id, coalesce(sum(rides), 0)::BIGINT AS pickups,
               pickups / (SELECT sum(rides) FROM routes) AS demand_share
        FROM (SELECT origin AS location_id FROM routes UNION SELECT destination FROM routes)
        LEFT JOIN routes ON origin = location_id GROUP BY 1),
    fleet(step, location_id, share) AS (
        SELECT 0, location_id, demand_share FROM places
        UNION ALL
        SELECT step + 1, coalesce(destination, location_id),
               sum(share * if(pickups = 0, 1, rides / pickups))
        FROM fleet JOIN places USING (location_id) LEFT JOIN routes ON origin = location_id
        WHERE step < 12 GROUP BY 1, 2)
    SELECT places.*, coalesce(share, 0) AS fleet_share,
           fleet_share / nullif(demand_share, 0) AS oversupply
    FROM places LEFT JOIN (FROM fleet WHERE step = 12) USING (location_id)"""
