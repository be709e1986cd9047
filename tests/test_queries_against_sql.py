"""Tests for all SQL-expressible queries against DuckDB, on edge-case and realistic datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tripledger.fleet import fleet_sql
from tripledger.fleet import queries as fleet
from tripledger.models import forecast_sql
from tripledger.models import queries as models
from tripledger.plans import audits_sql, gold_sql, silver_sql
from tripledger.plans import queries as plans
from tripledger.profiling import profiles_sql
from tripledger.profiling import queries as profiles
from tripledger.reports import queries as reports
from tripledger.reports import reports_sql
from tripledger.streaming import queries as streams
from tripledger.streaming import streams_sql

EXPECTED_SQL = {
    plans.bronze_typed: silver_sql.TYPED_TRIPS_SQL,
    plans.scan_schema_drift: silver_sql.WIDENED_BRONZE_TOTALS_SQL,
    plans.load_incremental: silver_sql.LOAD_LOG_SQL,
    plans.silver_build: silver_sql.CLEAN_TRIPS_SQL,
    plans.silver_quarantine: silver_sql.QUARANTINED_TRIPS_SQL,
    plans.silver_invariants: silver_sql.PASSED_SILVER_CHECKS_SQL,
    plans.row_disposition: silver_sql.ROW_DISPOSITION_SQL,
    plans.rule_hit_counts: silver_sql.RULE_HITS_SQL,
    plans.check_values_preserved: silver_sql.TYPING_LOSSES_SQL,
    plans.dq_results: silver_sql.FLAG_COUNTS_SQL,
    plans.dq_results_history: silver_sql.FLAG_HISTORY_SQL,
    plans.flag_trend: silver_sql.FLAG_TREND_SQL,
    plans.merge_by_key: silver_sql.MERGED_TRIPS_SQL,
    plans.write_partitioned: silver_sql.PARTITION_TOTALS_SQL,
    plans.quarantine_replay: silver_sql.RELEASED_TRIPS_SQL,
    plans.silver_weather_hourly: silver_sql.HOURLY_WEATHER_SQL,
    plans.enrich_weather: silver_sql.TRIP_WEATHER_SQL,
    plans.dim_zone_merge: gold_sql.ZONE_HISTORY_SQL,
    plans.dim_date: gold_sql.CALENDAR_USAGE_SQL,
    plans.dim_codes: gold_sql.CODE_USAGE_SQL,
    plans.gold_build: gold_sql.FACTS_SQL,
    plans.gold_invariants: gold_sql.PASSED_GOLD_CHECKS_SQL,
    plans.gold_incremental: gold_sql.FACTS_BY_DELIVERY_SQL,
    plans.fact_rekey: gold_sql.REKEYED_FACTS_SQL,
    plans.evaluate_rules: audits_sql.RULE_RESULTS_SQL,
    plans.rule_limit_impact: silver_sql.LIMIT_IMPACT_SQL,
    plans.charge_reconciliation: silver_sql.TRIP_CHARGES_SQL,
    plans.duplicate_count: audits_sql.DUPLICATE_TRIPS_SQL,
    plans.flag_combinations: audits_sql.FLAG_COMBINATIONS_SQL,
    plans.dim_zone_rejects: audits_sql.REJECTED_ZONES_SQL,
    plans.dim_zone_changes: audits_sql.ZONE_CHANGES_SQL,
    plans.unknown_member_usage: audits_sql.UNRESOLVED_VALUES_SQL,
    profiles.profile_columns: profiles_sql.COLUMN_NULLS_SQL,
    profiles.profile_range: profiles_sql.COLUMN_RANGES_SQL,
    profiles.profile_findings: profiles_sql.RULE_VIOLATIONS_SQL,
    profiles.profile_months: profiles_sql.PICKUP_MONTHS_SQL,
    profiles.profile_file_periods: profiles_sql.FILE_PERIODS_SQL,
    profiles.profile_null_patterns: profiles_sql.NULL_PATTERNS_SQL,
    profiles.profile_orphans: profiles_sql.ORPHAN_ZONES_SQL,
    profiles.profile_vendor_activity: profiles_sql.VENDOR_ACTIVITY_SQL,
    profiles.profile_key_collisions: profiles_sql.KEY_COLLISIONS_SQL,
    profiles.profile_refund_pairs: profiles_sql.REFUND_PAIRS_SQL,
    profiles.profile_segment_rates: profiles_sql.VENDOR_RATES_SQL,
    profiles.profile_zone_means: profiles_sql.NULL_BLOCK_BY_ZONE_SQL,
    profiles.profile_top_rates: profiles_sql.ZONES_BY_RATE_SQL,
    profiles.profile_rate_trend: profiles_sql.RATE_TREND_SQL,
    profiles.null_block_extrapolation: profiles_sql.PROJECTED_RATES_SQL,
    profiles.profile_percentiles: profiles_sql.DISTANCE_PERCENTILES_SQL,
    profiles.profile_outlier_share: profiles_sql.OUTLIER_SHARES_SQL,
    profiles.profile_capped_mean: profiles_sql.CAPPED_MEANS_SQL,
    profiles.distance_recovery: profiles_sql.IMPUTED_DISTANCES_SQL,
    reports.revenue_by_zone_month: reports_sql.ZONE_MONTH_REVENUE_SQL,
    reports.revenue_per_mile: reports_sql.REVENUE_PER_MILE_SQL,
    reports.month_to_date: reports_sql.MONTH_TO_DATE_SQL,
    reports.rolling_28_days: reports_sql.TRAILING_28_DAYS_SQL,
    reports.year_over_year: reports_sql.YEAR_OVER_YEAR_SQL,
    reports.revenue_change_drivers: reports_sql.CHANGE_EFFECTS_SQL,
    reports.star_subtotals: reports_sql.SUBTOTALS_SQL,
    reports.scope_by_borough: reports_sql.VISIBLE_TOTALS_SQL,
    reports.manager_report: reports_sql.PERIOD_REPORT_SQL,
    reports.revenue_restatements: reports_sql.RESTATEMENTS_SQL,
    reports.robust_distance: reports_sql.TYPICAL_DISTANCES_SQL,
    reports.borough_flows: reports_sql.BOROUGH_FLOWS_SQL,
    reports.fleet_drift: reports_sql.FLEET_DRIFT_SQL,
    reports.demand_hourly_grid: reports_sql.DEMAND_GRID_SQL,
    reports.weather_band_demand: reports_sql.WEATHER_BAND_DEMAND_SQL,
    reports.holiday_demand: reports_sql.HOLIDAY_DEMAND_SQL,
    fleet.vehicle_state_history: fleet_sql.STATE_HISTORY_SQL,
    fleet.event_state_as_of: fleet_sql.STATES_AT_EVENTS_SQL,
    fleet.vehicle_utilisation: fleet_sql.UTILISATION_SQL,
    fleet.idle_supply_by_zone: fleet_sql.IDLE_SUPPLY_SQL,
    fleet.cancellation_rate_by_zone: fleet_sql.CANCELLATION_RATES_SQL,
    streams.stream_dq_monitor: streams_sql.LIVE_QUALITY_SQL,
    streams.stream_event_ingest: streams_sql.VALIDATED_EVENTS_SQL,
    streams.stream_request_outcomes: streams_sql.REQUEST_OUTCOMES_SQL,
    streams.stream_zone_revenue: streams_sql.ZONE_REVENUE_SQL,
    streams.stream_cancellation_rate: streams_sql.SLIDING_RATES_SQL,
    streams.stream_cancellation_alerts: streams_sql.SPIKE_ALERTS_SQL,
    streams.stream_idle_vehicles: streams_sql.LATEST_STATES_SQL,
    streams.stream_idle_spells: streams_sql.IDLE_SPELLS_SQL,
    streams.stream_silver: silver_sql.CLEAN_TRIPS_SQL,
    models.seasonal_naive_mape: forecast_sql.NAIVE_SCORES_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, sample_dir):
    """Submit the selected comparisons to a thread pool, since each leaves most cores idle."""
    data_dirs = {"awkward": awkward_dir, "sample": sample_dir}

    def compare(query, tables):
        assert_matches_sql(
            query(spark, data_dirs[tables]), EXPECTED_SQL[query], data_dirs[tables]
        )

    selected = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {item.name: pool.submit(compare, **item.callspec.params) for item in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, comparisons, query, tables):
    comparisons[request.node.name].result()
