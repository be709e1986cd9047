"""Trip distance statistics and vehicle flows between zones and boroughs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tripledger.functions.money import from_hundredths, total
from tripledger.functions.values import safe_divide, sentinel_to_null
from tripledger.operators import quantiles
from tripledger.operators.graph import random_walk_shares, shortest_paths
from tripledger.operators.profiling import with_share
from tripledger.plans.star import Star
from tripledger.plans.trips import HAS_SOUND_DISTANCE, IS_RIDE, ROUTE
from tripledger.sources.scratch import materialize

TRIM_DENOMINATOR = 20
RIDES_PER_SHIFT = 12


def compute_typical_distances(
    star: Star, trim_denominator: int = TRIM_DENOMINATOR
) -> DataFrame:
    """Compute the median, trimmed mean and mean of nonzero trip distances per pickup zone."""
    nonzero_trips = star.described().filter("trip_distance <> 0")
    by_zone = quantiles.ranked_values(
        nonzero_trips, ["location_id"], "trip_distance"
    ).groupBy("location_id")
    return by_zone.agg(
        quantiles.value_count().alias("trips"),
        quantiles.median().alias("median_distance"),
        quantiles.trimmed_mean(trim_denominator).alias("trimmed_mean"),
        quantiles.mean().alias("plain_mean"),
    )


def compute_borough_flows(star: Star) -> DataFrame:
    """Compute trips, revenue and median nonzero distance by borough pair and weekday/weekend."""
    group_cols = ["pickup_borough", "dropoff_borough", "is_weekend"]
    ranked_distances = quantiles.ranked_values(
        star.described(dropoff=True).withColumnRenamed("borough", "pickup_borough"),
        group_cols,
        sentinel_to_null("trip_distance", 0),
        trips=count("*"),
        revenue=F.sum("total_amount"),
    )
    flows = ranked_distances.groupBy(*group_cols).agg(
        F.sum("trips").alias("trips"),
        total("revenue").alias("net_revenue"),
        quantiles.median().alias("median_distance"),
    )
    return with_share(
        flows, "origin_share", "trips", within=["pickup_borough", "is_weekend"]
    )


def compute_shortest_path_distances(silver: DataFrame) -> DataFrame:
    """Compute shortest paths over observed routes, including zone pairs with no direct trips.

    Each route's edge weight is the lower median of its valid trip distances.
    """
    valid_trips = silver.filter(HAS_SOUND_DISTANCE).filter(
        "pu_location_id <> do_location_id"
    )
    routes = materialize(
        quantiles.ranked_values(valid_trips, ROUTE, "trip_distance")
        .groupBy(*ROUTE)
        .agg(quantiles.lower_median())
        .toDF("source", "target", "direct_miles")
    )
    paths = shortest_paths(
        routes.withColumn("length", expr("bigint(direct_miles * 100)"))
    )
    return paths.join(routes, ["source", "target"], "left").select(
        col("source").alias("from_location_id"),
        col("target").alias("to_location_id"),
        from_hundredths("length").alias("path_miles"),
        "legs",
        "direct_miles",
    )


def simulate_fleet_drift(
    silver: DataFrame, rides_per_shift: int = RIDES_PER_SHIFT
) -> DataFrame:
    """Estimate the fleet's distribution across zones after one shift using a random walk.

    Assumes vehicles start in proportion to demand and are never repositioned between rides.
    """
    routes = silver.filter(IS_RIDE).groupBy(*ROUTE).count().dropna()
    shares = random_walk_shares(
        routes.toDF("source", "target", "weight"), rides_per_shift
    )
    return shares.selectExpr(
        "node AS location_id",
        "outflow AS pickups",
        "start_share AS demand_share",
        "end_share AS fleet_share",
    ).withColumn("oversupply", safe_divide("fleet_share", "demand_share"))
