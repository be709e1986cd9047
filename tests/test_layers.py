"""Tests that reports return the same rows from published tables as from source data."""

import pytest

from tests.builders import make_source_df
from tests.compare import assert_same_rows
from tripledger import Warehouse
from tripledger.fleet import queries as fleet
from tripledger.plans import queries as plans
from tripledger.plans.bronze import LOAD_CONTROL, land_rows
from tripledger.reports import queries as reports
from tripledger.sources.readers import read_table


@pytest.fixture(scope="module")
def published_dir(spark, awkward_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("published")))
    unloaded_sources = [{"source_name": "trip_events", "is_enabled": True}]
    warehouse.publish(
        LOAD_CONTROL, make_source_df(spark, "load_control", unloaded_sources)
    )
    land_rows(warehouse, read_table(spark, awkward_dir, "raw_trips"), feed="raw_trips")
    for job in (
        plans.load_incremental,
        plans.gold_build,
        plans.silver_weather_hourly,
        fleet.vehicle_state_history,
    ):
        job(spark, awkward_dir, warehouse.root)
    return warehouse.root


@pytest.mark.parametrize(
    "query",
    [
        plans.row_disposition,
        plans.enrich_weather,
        plans.unknown_member_usage,
        plans.rule_limit_impact,
        reports.revenue_restatements,
        reports.borough_flows,
        reports.rolling_28_days,
        reports.revenue_narrative,
        fleet.vehicle_utilisation,
    ],
    ids=lambda query: query.__name__,
)
def test_published_and_source_tables_give_same_results(
    spark, awkward_dir, published_dir, query
):
    assert_same_rows(query(spark, published_dir), query(spark, awkward_dir))


def test_manager_report_filters_by_user_and_returns_zeros_without_access(
    spark, awkward_dir
):
    all_users = reports.manager_report(spark, awkward_dir)
    ann, no_access = (
        reports.manager_report(spark, awkward_dir, user_name=u) for u in ("ann", "cy")
    )
    assert_same_rows(ann, all_users.filter("user_name = 'ann'"))
    assert_same_rows(no_access.drop("period"), [("cy", None, 0, 0, None, None)] * 4)
