"""Read access to the Bronze, Silver and Gold layers for reports and models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripledger.operators.reshape import union_by_name
from tripledger.plans.bronze import (
    BRONZE_TRIPS,
    BY_ARRIVAL_DATE,
    delivery_names,
    feed_table,
    read_trips,
)
from tripledger.plans.gold import FACTS, read_star
from tripledger.plans.silver import MERGED_FILES, SILVER, stored_policy
from tripledger.plans.star import Dimensions, Star, resolve_facts
from tripledger.plans.trips import clean_trips
from tripledger.plans.weather import WEATHER_TABLE, clean_hourly_weather
from tripledger.plans.zones import DIM_ZONE, build_zone_history
from tripledger.session import run_concurrently
from tripledger.sources.readers import read_table
from tripledger.sources.scratch import materialize
from tripledger.sources.warehouse import Warehouse

BOTH_YEARS = ("raw_trips", "raw_trips_2025")


class Layers:
    """Data layers backed by a directory of source tables, a published warehouse, or both.

    Published tables are read directly. Others are derived lazily from the source tables in the
    caller's query plan, so only the required columns are computed. ``trip_tables`` lists the
    source tables to fall back on until Bronze is published.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        trip_tables: Sequence[str] = ("raw_trips",),
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.trip_tables = trip_tables
        self.published = Warehouse(spark, data_dir)
        self.policy = stored_policy(self.published)

    def source(self, name: str) -> DataFrame:
        """Read a feed's Bronze table if it is published, otherwise its source table."""
        if feed_table(name) in self.published:
            return self.published.read(feed_table(name)).drop(BY_ARRIVAL_DATE)
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw_trips(self) -> DataFrame:
        """The raw, unmodified trip records."""
        if BRONZE_TRIPS in self.published:
            return read_trips(self.published)
        return union_by_name(map(self.source, self.trip_tables))

    @cached_property
    def deliveries(self) -> list[str]:
        """The sorted source file names of the Silver trips."""
        merged_files = self.published.get(MERGED_FILES)
        return delivery_names(self.raw_trips if merged_files is None else merged_files)

    @cached_property
    def silver(self) -> DataFrame:
        """The clean, deduplicated trips."""
        if SILVER in self.published:
            return self.published.read(SILVER)
        return clean_trips(self.raw_trips)

    @cached_property
    def weather(self) -> DataFrame:
        """The weather observations, one row per hour."""
        if WEATHER_TABLE in self.published:
            return self.published.read(WEATHER_TABLE)
        return materialize(clean_hourly_weather(self.source("weather_hourly")))

    @cached_property
    def zones(self) -> DataFrame:
        """The zone dimension with its full SCD Type 2 history."""
        if DIM_ZONE in self.published:
            return self.published.read(DIM_ZONE)
        return materialize(
            build_zone_history(
                self.source("zone_lookup"), self.source("zone_snapshots")
            )
        )

    @cached_property
    def star(self) -> Star:
        """The star schema. Only published facts have a ``trip_sk``."""
        if FACTS in self.published:
            return read_star(self.published)
        zones, trips = run_concurrently(
            self.spark, lambda: self.zones, lambda: self.silver
        )
        dims = Dimensions.around(zones)
        return Star(resolve_facts(trips, dims), dims)
