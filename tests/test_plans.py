"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tests.compare import assert_same_rows
from tripledger.fleet import queries as fleet
from tripledger.operators.lookup import broadcast_if_small
from tripledger.operators.numbering import number_rows
from tripledger.plans.layers import Layers
from tripledger.plans.star import with_zone_keys
from tripledger.plans.telemetry import rule_count_changes
from tripledger.plans.trips import clean_trips
from tripledger.profiling import queries as profiles
from tripledger.reports import queries as reports


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        reports.revenue_by_zone_month,
        reports.borough_flows,
        reports.rolling_28_days,
        reports.demand_hourly_grid,
        reports.weather_band_demand,
        profiles.profile_percentiles,
        fleet.event_state_as_of,
        fleet.cancellation_rate_by_zone,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search(
        "EvalPython|InPandas|NestedLoop|Cartesian|SinglePartition", plan
    )


def test_number_rows_shuffles_once_and_avoids_single_partition(spark, plan_of):
    plan = plan_of(number_rows(spark.range(50_000), ["id"], "number"))
    assert plan.count(") Exchange") == 1 and "SinglePartition" not in plan


def test_silver_shuffles_once_after_map_side_deduplication(spark, sample_dir, plan_of):
    plan = plan_of(Layers(spark, sample_dir).silver)
    assert plan.count("hashpartitioning") == 1
    assert (
        plan.index("partial_min") < plan.index("hashpartitioning") < plan.index("md5")
    )


def test_trips_are_rebalanced_by_date_before_hashing(spark, sample_dir, plan_of):
    plan = plan_of(clean_trips(Layers(spark, sample_dir).raw_trips, by_date=True))
    assert plan.index("REBALANCE") < plan.index("md5")


def test_rule_count_changes_scans_twice_regardless_of_file_count(
    spark, sample_dir, plan_of
):
    plan = plan_of(rule_count_changes(Layers(spark, sample_dir).raw_trips))
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (2, 3)


def test_report_prunes_unused_columns_and_expressions(spark, sample_dir, plan_of):
    plan = plan_of(reports.revenue_by_zone_month(spark, sample_dir))
    assert not re.search("md5|SortAggregate|tip_amount|passenger_count", plan)


def test_oversized_dimension_falls_back_to_shuffle_join(
    spark, sample_dir, plan_of, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    layers = Layers(spark, sample_dir)
    broadcast_df = with_zone_keys(layers.silver, broadcast_if_small(layers.zones))
    shuffle_df = with_zone_keys(
        layers.silver, broadcast_if_small(layers.zones, max_bytes=100)
    )

    assert "BroadcastHashJoin" in plan_of(broadcast_df) and "Broadcast" not in plan_of(
        shuffle_df
    )
    assert_same_rows(broadcast_df, shuffle_df)
