"""Hourly demand per zone, and the effects of weather and holidays on it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
)

from tripledger.config import DECLARED_PERIOD, HOLIDAYS, Period
from tripledger.functions.clock import hour_start
from tripledger.functions.values import safe_divide
from tripledger.operators.dimensions import calendar, hour_series, hours_in_period
from tripledger.operators.lookup import UNKNOWN_KEY
from tripledger.operators.reshape import aggregate_to_rows, union_by_name
from tripledger.plans.trips import IS_RIDE
from tripledger.plans.weather import PRECIPITATION_BANDS, DRY_BAND_KEY
from tripledger.session import get_task_slots

LAG_HOURS = (1, 24, 168)


def filter_rides(silver: DataFrame, period: Period) -> DataFrame:
    """Filter to passenger rides in the period with a non-null pickup zone."""
    period_trips = silver.filter(period.holds("partition_date"))
    return period_trips.filter(IS_RIDE).filter("pu_location_id IS NOT NULL")


def count_hourly_rides(silver: DataFrame, period: Period) -> DataFrame:
    """Return the ride ``count`` per pickup zone and ``hour_ts``, omitting hours with no rides."""
    hour = hour_start("pickup_ts").alias("hour_ts")
    return filter_rides(silver, period).groupBy("pu_location_id", hour).count()


def build_demand_series(
    silver: DataFrame, lookup: DataFrame, period: Period = DECLARED_PERIOD
) -> DataFrame:
    """Build a zero-filled hourly ``demand`` series with lag features for every lookup zone."""
    zones = lookup.selectExpr("int(locationid) AS location_id")
    ride_counts = count_hourly_rides(silver, period).toDF(
        "location_id", "hour_ts", "demand"
    )
    zone_hour_spine = zones.withColumn("hour_ts", explode(hours_in_period(period)))
    lag_window = Window.partitionBy("location_id").orderBy("hour_ts")
    # Every zone has the same row count, so repartition by zone once for the aggregation and window.
    return (
        union_by_name(
            [zone_hour_spine, ride_counts.join(zones, "location_id", "left_semi")]
        )
        .repartition(get_task_slots(silver.sparkSession), "location_id")
        .groupBy("location_id", "hour_ts")
        .agg(expr("coalesce(sum(demand), 0) AS demand"))
        .withColumns({f"lag_{n}": lag("demand", n).over(lag_window) for n in LAG_HOURS})
    )


def build_demand_grid(
    silver: DataFrame,
    lookup: DataFrame,
    weather: DataFrame,
    period: Period = DECLARED_PERIOD,
) -> DataFrame:
    """Enrich :func:`build_demand_series` with calendar flags and the prior hour's precipitation."""
    spark = silver.sparkSession
    lagged_weather = weather.selectExpr(
        "hour_ts + INTERVAL 1 HOUR AS hour_ts",
        "precipitation_mm AS prior_precipitation_mm",
    )
    hourly_features = (
        hour_series(spark, period)
        .join(
            broadcast(calendar(spark, period, HOLIDAYS)), expr("date(hour_ts) = date")
        )
        .select("hour_ts", "is_weekend", "is_us_holiday")
        .join(lagged_weather, "hour_ts", "left")
    )
    series = build_demand_series(silver, lookup, period)
    grid = series.join(broadcast(hourly_features), "hour_ts")
    return grid.select(
        *series.columns, "is_weekend", "is_us_holiday", "prior_precipitation_mm"
    )


def compute_demand_by_weather_band(
    silver: DataFrame, weather: DataFrame, period: Period = DECLARED_PERIOD
) -> DataFrame:
    """Compute rides per hour by zone and precipitation band, and the lift over dry hours."""
    hourly_bands = (
        hour_series(silver.sparkSession, period)
        .join(weather.select("hour_ts", "band_sk"), "hour_ts", "left")
        .fillna({"band_sk": UNKNOWN_KEY})
    )
    hours_per_band = hourly_bands.groupBy("band_sk").agg(count("*").alias("band_hours"))
    ride_counts = (
        count_hourly_rides(silver, period)
        .join(broadcast(hourly_bands), "hour_ts")
        .groupBy("pu_location_id", col("band_sk").alias("observed_band"))
        .agg(F.sum("count").alias("rides"))
    )
    band_keys = lit([UNKNOWN_KEY, *(band[0] for band in PRECIPITATION_BANDS)])
    dry_rate = expr(f"max(if(band_sk = {DRY_BAND_KEY}, rides_per_hour, NULL))")
    return (
        ride_counts.withColumn("band_sk", explode(band_keys))
        .join(broadcast(hours_per_band), "band_sk")
        .groupBy("pu_location_id", "band_sk", "band_hours")
        .agg(expr("sum(if(band_sk = observed_band, rides, 0)) AS rides"))
        .withColumn("rides_per_hour", safe_divide("rides", "band_hours"))
        .withColumn(
            "lift",
            safe_divide(
                "rides_per_hour", dry_rate.over(Window.partitionBy("pu_location_id"))
            ),
        )
    )


def compute_holiday_demand(
    silver: DataFrame,
    period: Period = DECLARED_PERIOD,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Compare each zone's rides on each holiday to its non-holiday mean for the same weekday."""

    def build_aggregations(holiday: date) -> dict[str, Column]:
        same_weekday = [
            day for day in period.dates() if day.weekday() == holiday.weekday()
        ]
        baseline_dates = [day for day in same_weekday if day not in holidays]
        day = col("partition_date")
        return {
            "holiday_rides": count_if(day == holiday),
            "usual_rides": safe_divide(
                count_if(day.isin(baseline_dates)), lit(len(baseline_dates))
            ),
        }

    aggregations = {
        holiday: build_aggregations(holiday)
        for holiday in holidays
        if holiday in period.dates()
    }
    if not aggregations:
        raise ValueError(f"no holiday falls between {period.start} and {period.end}")
    zone_demand = aggregate_to_rows(
        filter_rides(silver, period),
        "holiday_date",
        aggregations,
        by=["pu_location_id"],
    )
    return zone_demand.withColumn("lift", safe_divide("holiday_rides", "usual_rides"))
