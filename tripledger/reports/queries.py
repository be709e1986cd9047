"""Entry points for running reports on a directory of source tables or a published warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripledger.fleet.history import get_state_history, build_state_history
from tripledger.plans.layers import BOTH_YEARS, Layers
from tripledger.reports import (
    access,
    demand,
    narrative,
    network,
    profit,
    restatements,
    revenue,
)
from tripledger.sources.warehouse import Warehouse

REPORT_DATE = date(2024, 3, 10)


def revenue_by_zone_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charges, refunds and net revenue by pickup zone and month."""
    return revenue.compute_zone_month_revenue(Layers(spark, data_dir).star)


def revenue_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per mile for billable trips by pickup borough and month."""
    return revenue.per_mile(Layers(spark, data_dir).star)


def month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-to-date revenue and trip counts by zone."""
    return revenue.compute_month_to_date(Layers(spark, data_dir).star)


def rolling_28_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and trip counts by zone over the trailing 28 calendar days."""
    return revenue.compute_trailing_totals(Layers(spark, data_dir).star, days=28)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's monthly revenue and trip count with the same month of the prior year."""
    return revenue.compute_year_over_year(Layers(spark, data_dir, BOTH_YEARS).silver)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed-month restatements caused by each file's late-arriving trips and refunds."""
    layers = Layers(spark, data_dir)
    return restatements.find_restatements(
        layers.silver, layers.star.dims, layers.deliveries
    )


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each zone's monthly revenue change into volume, price and refund effects."""
    return revenue.decompose_revenue_change(
        revenue.compute_monthly_totals(Layers(spark, data_dir).star)
    )


def revenue_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a plain-English explanation of each month's revenue change."""
    layers = Layers(spark, data_dir)
    return narrative.explain_revenue(layers.star, layers.silver, layers.weather)


def zone_month_profit(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rates: profit.CostRates = profit.ASSUMED_RATES,
) -> DataFrame:
    """Publish profit and loss by zone and month. Each daily run replaces the previous output."""
    layers = Layers(spark, data_dir)
    profit_df = profit.compute_profit_and_loss(
        layers.star, get_state_history(layers), rates
    )
    return Warehouse(spark, warehouse_dir).publish(profit.PROFIT_TABLE, profit_df)


def zone_month_actual_profit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish profit and loss by zone and month using dated rate sheets and measured empty time."""
    layers = Layers(spark, data_dir)
    history_df = build_state_history(layers.source("cab_telemetry"))
    profit_df = profit.compute_actual_profit_and_loss(
        layers.star, history_df, layers.source("unit_costs")
    )
    return Warehouse(spark, warehouse_dir).publish(
        profit.ACTUAL_PROFIT_TABLE, profit_df
    )


def star_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of trip counts and revenue by month, borough, vendor and payment type."""
    return revenue.compute_subtotals(Layers(spark, data_dir).star)


def scope_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, zone count and revenue visible under each user's borough grants."""
    layers = Layers(spark, data_dir)
    return access.compute_visible_totals(layers.star, layers.source("borough_grants"))


def manager_report(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    user_name: str | None = None,
) -> DataFrame:
    """Return per-period metrics for each manager, or one named user, in their granted boroughs."""
    layers = Layers(spark, data_dir)
    grants_df = layers.source("borough_grants")
    return access.build_period_report(layers.star, grants_df, report_date, user_name)


def robust_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier-resistant trip distance statistics by pickup zone."""
    return network.compute_typical_distances(Layers(spark, data_dir).star)


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and revenue between boroughs, split by weekday and weekend."""
    return network.compute_borough_flows(Layers(spark, data_dir).star)


def zone_path_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest-path distance over observed routes for each pair of connected zones."""
    return network.compute_shortest_path_distances(Layers(spark, data_dir).silver)


def fleet_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate which zones accumulate vehicles over a shift without repositioning."""
    return network.simulate_fleet_drift(Layers(spark, data_dir).silver)


def demand_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled hourly demand series for each zone, with forecasting features."""
    layers = Layers(spark, data_dir)
    return demand.build_demand_grid(
        layers.silver, layers.source("zone_lookup"), layers.weather
    )


def weather_band_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's hourly demand by precipitation band."""
    layers = Layers(spark, data_dir)
    return demand.compute_demand_by_weather_band(layers.silver, layers.weather)


def holiday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's holiday demand with non-holidays on the same day of the week."""
    return demand.compute_holiday_demand(Layers(spark, data_dir).silver)
