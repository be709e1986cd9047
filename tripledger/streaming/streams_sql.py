"""Batch DuckDB reference queries that define the streaming jobs' expected output in tests."""

from tripledger.fleet.fleet_sql import (
    NORMALIZED_EVENTS_SQL,
    VALID_REPORTS_SQL,
    earliest_events_sql,
    reports_sql,
    runs_sql,
)
from tripledger.plans.gold_sql import ZONE_HISTORY_SQL
from tripledger.plans.silver_sql import IS_VALID_SQL, TYPED_TRIPS_SQL, total_sql

_IS_TIMELY = "received_at BETWEEN event_ts AND event_ts + INTERVAL 1 HOUR"

LIVE_QUALITY_SQL = f"""
    SELECT date_trunc('month', pickup_ts)::DATE AS pickup_month, vendor_id, count(*) AS rows_seen,
           count(*) FILTER ({IS_VALID_SQL} IS NOT TRUE) AS quarantined_rows,
           count(*) - count(passenger_count_raw) AS null_block_rows,
           null_block_rows / rows_seen AS null_block_rate
    FROM ({TYPED_TRIPS_SQL}) GROUP BY 1, 2"""

VALIDATED_EVENTS_SQL = f"""
    SELECT event_id, event_ts, request_id, vehicle_id, zone_id, event_type, amount,
           if(event_type IN ('requested', 'dispatched', 'picked_up', 'completed', 'cancelled'),
              if(event_ts > received_at, 'FUTURE_TIME', 'OK'), 'BAD_TYPE') AS status,
           epoch(received_at - event_ts) > 3600 AS is_late
    FROM ({NORMALIZED_EVENTS_SQL})"""

REQUEST_OUTCOMES_SQL = f"""
    SELECT request_id, asked.zone_id, asked.event_ts AS requested_ts, met.event_ts AS picked_up_ts,
           coalesce(ended.event_type, 'open') AS outcome, ended.event_ts AS outcome_ts,
           ended.vehicle_id, ended.amount, epoch(picked_up_ts - requested_ts) AS wait_seconds
    FROM ({earliest_events_sql("requested")}) asked
    FULL JOIN ({earliest_events_sql("picked_up")}) met USING (request_id)
    FULL JOIN ({earliest_events_sql("completed", "cancelled")}) ended USING (request_id)"""

ZONE_REVENUE_SQL = f"""
    SELECT coalesce(z.zone_sk, -1) AS zone_sk, date_trunc('hour', event_ts) AS hour_ts,
           if(z.zone_sk IS NULL, 'Unknown', z.borough) AS borough, count(*) AS rides,
           {total_sql("amount")} AS revenue
    FROM ({earliest_events_sql("completed")}) ASOF LEFT JOIN ({ZONE_HISTORY_SQL}) z
         ON zone_id = location_id AND event_ts::DATE >= valid_from
    GROUP BY ALL"""

SLIDING_RATES_SQL = f"""
    SELECT zone_id, window_start, count(*) AS outcomes,
           count(*) FILTER (event_type = 'cancelled') AS cancellations,
           cancellations / outcomes AS cancellation_rate,
           cancellations >= 5 AND 2 * cancellations >= outcomes AS is_spike
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts)
                        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
          FROM ({NORMALIZED_EVENTS_SQL})
          WHERE event_type IN ('completed', 'cancelled') AND zone_id IS NOT NULL AND {_IS_TIMELY})
    GROUP BY 1, 2"""

SPIKE_ALERTS_SQL = f"""
    SELECT zone_id, min(window_start) AS alert_start,
           max(window_start) + INTERVAL 1 HOUR AS alert_end, count(*) AS spike_windows,
           max(cancellation_rate) AS peak_rate, max(cancellations) AS peak_cancellations
    FROM (SELECT *, epoch(window_start) / 900
                        - rank() OVER (PARTITION BY zone_id ORDER BY window_start) AS run
          FROM ({SLIDING_RATES_SQL}) WHERE is_spike)
    GROUP BY zone_id, run"""

LATEST_STATES_SQL = f"""
    SELECT DISTINCT ON (vehicle_id) vehicle_id, vehicle_state, zone_id, event_ts AS last_seen,
           vehicle_state = 'idle' AND event_ts + INTERVAL 30 MINUTE >= max(event_ts) OVER ()
               AS is_idle_now
    FROM ({VALID_REPORTS_SQL}) ORDER BY vehicle_id, event_ts DESC"""

IDLE_SPELLS_SQL = f"""
    SELECT vehicle_id, min(event_ts) AS spell_start, max(event_ts) AS spell_end,
           count(*) AS reports, last(zone_id ORDER BY event_ts) AS zone_id
    FROM ({runs_sql(reports_sql(_IS_TIMELY), "vehicle_state")}) WHERE vehicle_state = 'idle'
    GROUP BY vehicle_id, run HAVING spell_end >= spell_start + INTERVAL 30 MINUTE"""
