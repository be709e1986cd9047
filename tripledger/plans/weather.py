"""Hourly weather: deduplicate readings, assign precipitation bands, and join to trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tripledger.functions.clock import hour_start
from tripledger.functions.values import nan_to_null
from tripledger.operators.dedup import keep_last
from tripledger.operators.dimensions import UNKNOWN_NAME, add_unknown_member
from tripledger.operators.lookup import UNKNOWN_KEY, broadcast_if_small
from tripledger.session import run_concurrently
from tripledger.sources.readers import create_inline_table
from tripledger.sources.warehouse import Warehouse

WEATHER_TABLE = "silver_weather_hourly"
DIM_WEATHER_BAND = "dim_weather_band"

# Hourly precipitation bands, as (key, name, inclusive min mm, exclusive max mm).
PRECIPITATION_BANDS = (
    (1, "Dry", 0.0, 0.1),
    (2, "Light", 0.1, 2.5),
    (3, "Moderate", 2.5, 7.6),
    (4, "Heavy", 7.6, None),
)
DRY_BAND_KEY = 1
UNKNOWN_BAND = {"band_sk": UNKNOWN_KEY, "band_name": UNKNOWN_NAME}


def build_band_dimension(spark: SparkSession) -> DataFrame:
    """Build the precipitation band dimension, including the unknown member."""
    schema = "band_sk int, band_name string, min_mm double, max_mm double"
    return add_unknown_member(
        create_inline_table(spark, PRECIPITATION_BANDS, schema),
        "band_sk",
        band_name=UNKNOWN_NAME,
    )


def clean_hourly_weather(readings: DataFrame) -> DataFrame:
    """Return the most recently received reading for each hour, with its precipitation band.

    The latest row is kept whole, including nulls. Negative precipitation indicates a gauge failure
    and is set to null.
    """
    normalized = readings.select(
        hour_start("hour_ts").alias("hour_ts"),
        nan_to_null("temperature_c").alias("temperature_c"),
        nan_to_null("precipitation_mm").alias("precipitation_mm"),
        "received_at",
    )
    latest = keep_last(
        normalized, ["hour_ts"], ["received_at", "precipitation_mm", "temperature_c"]
    )
    precipitation = col("precipitation_mm")
    band_conditions = [
        (key, name, precipitation >= min_mm)
        for key, name, min_mm, _ in reversed(PRECIPITATION_BANDS)
    ]
    return latest.select(
        "hour_ts",
        "temperature_c",
        when(precipitation >= 0, precipitation).alias("precipitation_mm"),
        coalesce(
            *(when(condition, key) for key, _, condition in band_conditions)
        ).alias("band_sk"),
        coalesce(
            *(when(condition, name) for _, name, condition in band_conditions)
        ).alias("band_name"),
        "received_at",
    ).fillna(UNKNOWN_BAND)


def build_weather(warehouse: Warehouse, readings: DataFrame) -> None:
    """Overwrite the hourly weather table and the band dimension."""
    with warehouse.release() as release:
        run_concurrently(
            release.spark,
            lambda: release.replace(WEATHER_TABLE, clean_hourly_weather(readings)),
            lambda: release.replace(
                DIM_WEATHER_BAND, build_band_dimension(release.spark)
            ),
        )


def with_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Add ``pickup_hour`` and left join the weather on it; unmatched trips get the unknown band."""
    hourly_weather = weather.drop("received_at").withColumnRenamed(
        "hour_ts", "pickup_hour"
    )
    trips_with_hour = trips.withColumn("pickup_hour", hour_start("pickup_ts"))
    return trips_with_hour.join(
        broadcast_if_small(hourly_weather), "pickup_hour", "left"
    ).fillna(UNKNOWN_BAND)
