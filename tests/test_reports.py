"""Test the reports that have no SQL equivalent against hand-calculated values."""

from decimal import Decimal

import numpy as np
import pytest

from tests.builders import (
    at,
    parse_date,
    make_source_df,
    make_vehicle_event,
    make_trip,
    write_tables,
    zone,
)
from tests.compare import assert_matches_sql, assert_same_rows, connect, collect_rows
from tripledger.plans.layers import Layers
from tripledger.plans.silver_sql import CLEAN_TRIPS_SQL
from tripledger.reports import access, queries, revenue
from tripledger.reports.profit import CostRates
from tripledger.reports.reports_sql import ZONE_MONTH_REVENUE_SQL


def test_profit_costs_include_trips_and_empty_time_but_exclude_refunds(spark, tmp_path):
    base_trip = {
        "minutes": 30,
        "trip_distance": 10.0,
        "fare_amount": 80.0,
        "total_amount": 100.0,
    }
    trips = [
        make_trip(**base_trip),
        make_trip(**base_trip | {"payment_type": 2}),
        make_trip(**base_trip | {"fare_amount": 8.0, "total_amount": -10.0}),
    ]
    vehicle_events = [
        make_vehicle_event(1, 0),
        make_vehicle_event(2, 20, "on_trip"),
        make_vehicle_event(3, 30, "offline"),
    ]
    tables = {
        "raw_trips": trips,
        "zone_lookup": [zone(1)],
        "vehicle_events": vehicle_events,
    }
    rates = CostRates(Decimal("0.50"), Decimal("20"), Decimal("0.03"))
    profit_df = queries.zone_month_profit(
        spark, write_tables(tmp_path, **tables), rates=rates
    )

    (row,) = profit_df.collect()
    assert (row.net_revenue, row.pass_through, row.fare_revenue) == (190, 38, 152)
    assert (row.distance_cost, row.occupied_cost, row.empty_cost) == (10, 20, 40)
    assert (row.card_fees, row.total_cost, row.profit) == (3, 73, 79)
    assert row.margin == pytest.approx(79 / 152)


def test_profit_reconciles_with_net_revenue(spark, data_dir):
    profit_df = queries.zone_month_profit(spark, data_dir)
    revenue_expr = "(profit + total_cost + pass_through)::decimal(20,2) AS net_revenue"
    expected_sql = (
        f"SELECT location_id, month_start, net_revenue FROM ({ZONE_MONTH_REVENUE_SQL})"
    )
    actual_df = profit_df.selectExpr("location_id", "month_start", revenue_expr)
    assert_matches_sql(actual_df, expected_sql, data_dir)


def test_actual_profit_uses_latest_complete_rates_effective_each_day(spark, tmp_path):
    def make_rate(rate_id, valid_from, per_mile, per_hour=Decimal(60)):
        rates = {"cost_per_mile": Decimal(per_mile), "card_fee_rate": Decimal(0)}
        return dict(
            rates,
            rate_id=rate_id,
            valid_from=parse_date(valid_from),
            cost_per_hour=per_hour,
        )

    corrected = make_rate(3, "2024-02-01", 2)
    incomplete = make_rate(4, "2024-02-15", 9, per_hour=None)
    unit_costs = [
        make_rate(1, "2024-02-01", 9),
        corrected,
        incomplete,
        make_rate(2, "2024-02-20", 3, Decimal(120)),
    ]
    trips = [
        make_trip(f"2024-{date}", trip_distance=10.0)
        for date in ("01-31", "02-19", "02-20")
    ]
    idle_over_midnight = [
        make_vehicle_event(1, 110),
        make_vehicle_event(2, 135, "offline"),
    ]
    tables = {
        "raw_trips": trips,
        "unit_costs": unit_costs,
        "cab_telemetry": idle_over_midnight,
    }
    input_dir = write_tables(tmp_path, zone_lookup=[zone(1)], **tables)

    metric_columns = [
        "trips",
        "unpriced_trips",
        "distance_cost",
        "occupied_cost",
        "empty_cost",
    ]
    actual_df = queries.zone_month_actual_profit(spark, input_dir).select(
        *metric_columns
    )
    assert_same_rows(actual_df, [(1, 1, 0, 0, 0), (2, 0, 50, 45, 20), (0, 0, 0, 0, 30)])


def test_actual_profit_reconciles_with_net_revenue(spark, sample_dir):
    profit_df = queries.zone_month_actual_profit(spark, sample_dir).filter("trips > 0")
    revenue_expr = "(profit + total_cost + pass_through)::decimal(20,2) AS net_revenue"
    expected_sql = (
        f"SELECT location_id, month_start, net_revenue FROM ({ZONE_MONTH_REVENUE_SQL})"
    )
    actual_df = profit_df.selectExpr("location_id", "month_start", revenue_expr)
    assert_matches_sql(actual_df, expected_sql, sample_dir)


def test_narrative_reports_main_cause_and_top_zones(spark, tmp_path):
    trips = [
        make_trip("2024-01-10 10:00", total_amount=1550.0),
        make_trip("2024-02-07 10:00", total_amount=1550.0),
        make_trip("2024-02-08 10:00", total_amount=1550.0),
        make_trip("2024-02-08 10:30", total_amount=1550.0),
        make_trip("2024-03-07 10:00", total_amount=-100.0, pulocationid=2),
    ]
    weather = [
        {"hour_ts": at(hour), "precipitation_mm": mm, "received_at": at("2024-03-01")}
        for hour, mm in [("2024-02-07 10:00", 0.0), ("2024-02-08 10:00", 3.0)]
    ]
    lookup = [zone(1), zone(2, zone=None)]
    input_dir = write_tables(
        tmp_path, raw_trips=trips, zone_lookup=lookup, weather_hourly=weather
    )
    february, march = (
        queries.revenue_narrative(spark, input_dir).orderBy("month_start").collect()
    )

    assert february.narrative == (
        "Net revenue rose by $3,100 (200.0%) to $4,650 in February 2024. "
        "The main reason was more paid trips. "
        "Paid trips went from 1 to 3, which added $3,100. "
        "Having 29 days against January's 31 by itself cost about $100. "
        "Rain brought in an estimated $1,550 more than in January. "
        "The top gain was $3,100 in Zone 1."
    )
    assert march.narrative.startswith(
        "Net revenue fell by $4,750 (102.2%) to -$100 in March"
    )
    assert "Larger refunds cost $100." in march.narrative
    assert (march.main_cause, march.top_loss, march.top_gain) == (
        "fewer paid trips",
        -4650,
        None,
    )


def test_narrative_effects_sum_to_revenue_change(spark, data_dir):
    months = queries.revenue_narrative(spark, data_dir).collect()
    assert len(months) == 2
    for month in months:
        total_effect = month.volume_effect + month.price_effect + month.refund_effect
        assert (
            total_effect == month.revenue_change == month.revenue - month.prior_revenue
        )
        assert "null" not in month.narrative


def test_shortest_paths_sum_lower_median_distances_of_valid_routes(spark, tmp_path):
    routes = {
        (1, 2): [1.0, 3.0, 0.0, 150.0],
        (2, 3): [2.25],
        (1, 3): [9.0],
        (3, 3): [0.5],
        (None, 1): [0.5],
        (3, 4): [100.0],
    }
    trips = [
        make_trip(pulocationid=origin, dolocationid=destination, trip_distance=miles)
        for (origin, destination), distances in routes.items()
        for miles in distances
    ]
    paths_df = queries.zone_path_distances(
        spark, write_tables(tmp_path, raw_trips=trips)
    )
    assert sorted(collect_rows(paths_df)) == [
        (1, 2, 1, 1, 1),
        (1, 3, 3.25, 2, 9),
        (1, 4, 103.25, 3, None),
        (2, 3, 2.25, 1, 2.25),
        (2, 4, 102.25, 2, None),
        (3, 4, 100, 1, 100),
    ]


def test_shortest_paths_match_floyd_warshall(spark, data_dir):
    edges = connect(data_dir).sql(f"""
        SELECT pu_location_id, do_location_id,
               list((trip_distance * 100)::INT ORDER BY trip_distance)[(count(*) + 1) // 2]
        FROM ({CLEAN_TRIPS_SQL})
        WHERE pu_location_id <> do_location_id AND trip_distance BETWEEN 0.01 AND 100
        GROUP BY 1, 2""")
    edge_weights = {
        (origin, destination): distance
        for origin, destination, distance in edges.fetchall()
    }
    zone_ids = sorted({zone_id for pair in edge_weights for zone_id in pair})
    # NumPy orders complex numbers by real part, then imaginary: here by distance, then edge count.
    costs = np.array(
        [
            [complex(edge_weights.get((a, b), np.inf), 1) for b in zone_ids]
            for a in zone_ids
        ]
    )
    for via in range(len(zone_ids)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])

    expected = [
        (
            zone_ids[a],
            zone_ids[b],
            cost.real,
            cost.imag,
            edge_weights.get((zone_ids[a], zone_ids[b])),
        )
        for (a, b), cost in np.ndenumerate(costs)
        if a != b and np.isfinite(cost)
    ]
    paths_df = queries.zone_path_distances(spark, data_dir).selectExpr(
        "from_location_id",
        "to_location_id",
        "path_miles * 100",
        "legs",
        "direct_miles * 100",
    )
    assert_same_rows(paths_df, expected)


def test_row_level_security_applies_zone_borough_changes(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        raw_trips=[make_trip("2024-01-31"), make_trip("2024-02-01")],
        zone_lookup=[zone(1)],
        zone_snapshots=[zone(1, "2024-02-01", borough="South")],
    )
    grants_df = make_source_df(
        spark, "borough_grants", [{"user_name": "ann", "borough": "South"}] * 2
    )
    star = Layers(spark, input_dir).star
    visible_df = revenue.compute_zone_month_revenue(
        access.apply_row_level_security(star, grants_df, "ann")
    )
    assert_same_rows(visible_df.selectExpr("month(month_start)", "trips"), [(2, 1)])
    assert access.apply_row_level_security(star, grants_df, "Ann").facts.isEmpty()
