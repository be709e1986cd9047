"""Independent DuckDB SQL reference queries used to test the fleet metrics."""

from tripledger.plans.silver_sql import total_sql

NORMALIZED_EVENTS_SQL = """
    SELECT DISTINCT * REPLACE (lower(trim(event_type, ' ')) AS event_type) FROM trip_events"""


def earliest_events_sql(*event_types: str) -> str:
    """Return SQL that selects each request's first event among the given types."""
    return f"""
    SELECT DISTINCT ON (request_id) * FROM ({NORMALIZED_EVENTS_SQL})
    WHERE event_type IN {list(event_types)} ORDER BY request_id, event_ts, event_id"""


def reports_sql(predicate: str) -> str:
    """Return SQL for known-state reports matching ``predicate``, one per vehicle and timestamp."""
    return f"""
    SELECT DISTINCT ON (vehicle_id, event_ts) *
    FROM (SELECT * REPLACE (lower(trim(vehicle_state, ' ')) AS vehicle_state) FROM vehicle_events)
    WHERE vehicle_state IN ('idle', 'dispatched', 'on_trip', 'offline') AND {predicate}
    ORDER BY vehicle_id, event_ts, event_id DESC"""


def runs_sql(reports_query: str, value_expr: str) -> str:
    """Return SQL that assigns a ``run`` number to each report (gaps and islands).

    A run is a vehicle's consecutive reports with the same value, at most 30 minutes apart.
    """
    window_clause = "WINDOW in_time AS (PARTITION BY vehicle_id ORDER BY event_ts)"
    return f"""
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER in_time AS run
    FROM (SELECT *, lead(event_ts) OVER in_time AS next_ts,
                 lag({value_expr}) OVER in_time IS NOT DISTINCT FROM {value_expr}
                     AND event_ts <= lag(event_ts) OVER in_time + INTERVAL 30 MINUTE AS goes_on
          FROM ({reports_query}) {window_clause})
    {window_clause}"""


VALID_REPORTS_SQL = reports_sql("event_ts <= received_at")

STATE_HISTORY_SQL = f"""
    SELECT vehicle_id, min(event_ts) AS valid_from,
           max(least(next_ts, event_ts + INTERVAL 30 MINUTE)) AS valid_to, vehicle_state, zone_id,
           count(*) AS reports
    FROM ({runs_sql(VALID_REPORTS_SQL, "concat(vehicle_state, zone_id)")})
    GROUP BY vehicle_id, run, vehicle_state, zone_id"""

STATES_AT_EVENTS_SQL = f"""
    SELECT event_id, e.vehicle_id, event_ts, coalesce(vehicle_state, 'unknown') AS vehicle_state,
           h.zone_id AS vehicle_zone_id, valid_from AS state_since
    FROM ({NORMALIZED_EVENTS_SQL}) e LEFT JOIN ({STATE_HISTORY_SQL}) h
         ON h.vehicle_id = e.vehicle_id AND valid_from <= event_ts AND event_ts < valid_to
    WHERE e.vehicle_id IS NOT NULL"""


def _split_intervals_sql(unit: str) -> str:
    step = f"INTERVAL 1 {unit}"
    return f"""
    SELECT *, epoch(least(valid_to, slot + {step}) - greatest(valid_from, slot)) / 3600 AS hours
    FROM (SELECT *, unnest(range(date_trunc('{unit}', valid_from), valid_to, {step})) AS slot
          FROM ({STATE_HISTORY_SQL}))"""


UTILISATION_SQL = f"""
    SELECT vehicle_id, work_date, coalesce(active, 0) AS active_hours,
           coalesce(idle, 0) AS idle_hours, coalesce(completed, 0) AS rides,
           coalesce(earned, 0)::DECIMAL(20,2) AS revenue, idle_hours / active AS idle_share,
           revenue / active AS revenue_per_hour
    FROM (SELECT vehicle_id, slot::DATE AS work_date, sum(hours) AS active,
                 sum(hours) FILTER (vehicle_state = 'idle') AS idle
          FROM ({_split_intervals_sql("day")}) WHERE vehicle_state <> 'offline' GROUP BY ALL)
    FULL JOIN (SELECT vehicle_id, event_ts::DATE AS work_date, count(*) AS completed,
                      {total_sql("amount")} AS earned
               FROM ({earliest_events_sql("completed", "cancelled")})
               WHERE event_type = 'completed' AND vehicle_id IS NOT NULL GROUP BY ALL)
         USING (vehicle_id, work_date)"""

IDLE_SUPPLY_SQL = f"""
    SELECT zone_id, hour_ts, coalesce(idle, 0) AS idle_hours,
           coalesce(vehicles, 0) AS idle_vehicles, coalesce(placed, 0) AS requests,
           idle_hours / placed AS idle_hours_per_request
    FROM (SELECT zone_id, slot AS hour_ts, sum(hours) AS idle,
                 count(DISTINCT vehicle_id) AS vehicles
          FROM ({_split_intervals_sql("hour")}) WHERE vehicle_state = 'idle' GROUP BY ALL)
    FULL JOIN (SELECT zone_id, date_trunc('hour', event_ts) AS hour_ts, count(*) AS placed
               FROM ({earliest_events_sql("requested")}) GROUP BY ALL)
         USING (zone_id, hour_ts)
    WHERE zone_id IS NOT NULL"""

CANCELLATION_RATES_SQL = f"""
    WITH endings AS (
        SELECT zone_id, event_ts::DATE AS event_date, event_type = 'cancelled' AS is_cancelled,
               if(json_valid(details), details, NULL) AS document,
               if(json_type(document, '$.reason') = 'VARCHAR', lower(document ->> '$.reason'),
                  'unknown') AS reason
        FROM ({earliest_events_sql("completed", "cancelled")}))
    SELECT zone_id, event_date, count(*) AS outcomes,
           count(*) FILTER (is_cancelled) AS cancellations,
           cancellations / outcomes AS cancellation_rate,
           first(reason ORDER BY alike DESC, reason) FILTER (is_cancelled) AS top_reason
    FROM (SELECT *, count(*) OVER (PARTITION BY zone_id, event_date, is_cancelled, reason) AS alike
          FROM endings)
    GROUP BY 1, 2"""
