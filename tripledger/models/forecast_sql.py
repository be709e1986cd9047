"""Independent DuckDB reference query for the seasonal-naive forecast metrics, used in tests."""

from tripledger.reports.reports_sql import DEMAND_GRID_SQL

NAIVE_SCORES_SQL = f"""
    SELECT location_id, sum(demand)::BIGINT AS actual_total,
           count(*) FILTER (demand > 0) AS scored_hours,
           avg(abs(demand - lag_168) / demand) FILTER (demand > 0) AS mape,
           avg(abs(demand - lag_168)) AS mae
    FROM ({DEMAND_GRID_SQL}) WHERE hour_ts >= TIMESTAMP '2024-03-18' GROUP BY 1"""
