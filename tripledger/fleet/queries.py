"""Named queries that compute the fleet metrics from a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripledger.fleet import history, usage
from tripledger.plans.layers import Layers
from tripledger.sources.warehouse import Warehouse


def vehicle_state_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each vehicle's state and zone."""
    history_df = history.build_state_history(
        Layers(spark, data_dir).source("vehicle_events")
    )
    return Warehouse(spark, warehouse_dir).publish(history.STATE_HISTORY, history_df)


def event_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle's state and zone as of each trip event."""
    layers = Layers(spark, data_dir)
    return history.join_states_to_events(
        layers.source("trip_events"), history.get_state_history(layers)
    )


def vehicle_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per active hour and idle share for each vehicle and day."""
    layers = Layers(spark, data_dir)
    return usage.compute_utilisation(
        history.get_state_history(layers), layers.source("trip_events")
    )


def idle_supply_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare idle vehicle supply with ride requests for each zone and hour."""
    layers = Layers(spark, data_dir)
    return usage.compute_idle_supply(
        history.get_state_history(layers), layers.source("trip_events")
    )


def cancellation_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's daily cancellation rate and most common cancellation reason."""
    return usage.compute_cancellation_rates(
        Layers(spark, data_dir).source("trip_events")
    )


def approx_idle_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct idle vehicles per zone and day, with subtotals and a grand total."""
    return usage.estimate_idle_vehicles(
        Layers(spark, data_dir).source("vehicle_events")
    )
