"""The star schema: four dimensions and a fact table with one row per Silver trip."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, lower, to_binary

from tripledger.config import CALENDAR_2024, Calendar
from tripledger.operators.dimensions import calendar
from tripledger.operators.lookup import (
    broadcast_if_small,
    lookup_as_of,
    lookup_dimension,
)
from tripledger.operators.numbering import number_rows
from tripledger.operators.rules import flags_to_columns
from tripledger.sources.readers import create_inline_table

# Static dimension members, as (surrogate key, source code, name).
VENDORS = (
    (-1, 0, "Unknown / not provided"),
    (1, 1, "Creative Mobile Technologies"),
    (2, 2, "Curb / VeriFone"),
    (3, 6, "Undocumented vendor code 6"),
)
PAYMENTS = (
    (-1, 0, "Unknown / not provided"),
    (1, 1, "Credit card"),
    (2, 2, "Cash"),
    (3, 3, "No charge"),
    (4, 4, "Dispute"),
    (5, 5, "Unknown"),
    (6, 6, "Voided trip"),
)

ZONE_ROLES = {"pickup_zone_sk": "pu_location_id", "dropoff_zone_sk": "do_location_id"}

# Maps each foreign key in the fact table to the Silver column used to look it up.
KEY_SOURCES = {
    "date_sk": "partition_date",
    **ZONE_ROLES,
    "vendor_sk": "vendor_id",
    "payment_sk": "payment_type",
}
DIMENSION_KEYS = tuple(KEY_SOURCES)

# Flags exposed as boolean columns so reports can filter without searching an array.
FLAG_COLUMNS = {
    "is_null_block": ["NULL_BLOCK"],
    "is_zero_distance": ["ZERO_DISTANCE"],
    "is_negative_amount": ["NEGATIVE_FARE", "NEGATIVE_TOTAL"],
    "is_unknown_vendor": ["UNKNOWN_VENDOR"],
}

FACT_COLUMNS = (
    "trip_sk",
    "trip_id",
    *DIMENSION_KEYS,
    "passenger_count",
    "trip_distance",
    "trip_duration_min",
    "fare_amount",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "is_billable",
    *FLAG_COLUMNS,
    "dq_flag_count",
)


def date_dimension(
    spark: SparkSession, calendar_config: Calendar = CALENDAR_2024
) -> DataFrame:
    """Build the date dimension with every calendar day, so running and rolling totals have no gaps."""
    return calendar(spark, calendar_config.period, calendar_config.holidays)


def vendor_dimension(spark: SparkSession) -> DataFrame:
    """Build the meter vendor dimension."""
    return create_inline_table(
        spark, VENDORS, "vendor_sk int, vendor_id int, vendor_name string"
    )


def payment_dimension(spark: SparkSession) -> DataFrame:
    """Build the payment type dimension."""
    return create_inline_table(
        spark, PAYMENTS, "payment_sk int, payment_type int, payment_name string"
    )


@dataclass(frozen=True)
class Dimensions:
    """The four dimensions. Date, vendor and payment are generated, so their size is fixed."""

    date: DataFrame
    vendor: DataFrame
    payment: DataFrame
    zone: DataFrame

    @classmethod
    def around(cls, zone: DataFrame) -> Dimensions:
        """Create an instance from a zone dimension, generating the other three."""
        spark = zone.sparkSession
        return cls(
            date_dimension(spark),
            vendor_dimension(spark),
            payment_dimension(spark),
            zone,
        )

    @cached_property
    def zone_to_join(self) -> DataFrame:
        """The zone dimension, with a broadcast hint only if it is small enough, since it can grow."""
        return broadcast_if_small(self.zone)


@dataclass(frozen=True)
class Star:
    """The fact table and its dimensions."""

    facts: DataFrame
    dims: Dimensions

    def described(self, *, dropoff: bool = False) -> DataFrame:
        """Join the fact table to the dimension attributes used in reports.

        Adds ``trip_date``, ``month_start``, ``is_weekend``, and the pickup zone version's
        ``location_id`` and ``borough``. If ``dropoff`` is true, also adds ``dropoff_borough``.
        """
        zones = self.dims.zone_to_join
        dates = self.dims.date.selectExpr(
            "date_sk",
            "date AS trip_date",
            "trunc(date, 'month') AS month_start",
            "is_weekend",
        )
        pickup_zones = zones.selectExpr(
            "zone_sk AS pickup_zone_sk", "location_id", "borough"
        )
        facts = self.facts.join(broadcast(dates), "date_sk", "left")
        facts = facts.join(pickup_zones, "pickup_zone_sk", "left")
        if dropoff:
            dropoff_zones = zones.selectExpr(
                "zone_sk AS dropoff_zone_sk", "borough AS dropoff_borough"
            )
            facts = facts.join(dropoff_zones, "dropoff_zone_sk", "left")
        return facts

    def current_zones(self) -> DataFrame:
        """Return the current ``borough`` and ``zone`` name for each ``location_id``."""
        return self.dims.zone_to_join.filter("is_current").select(
            "location_id", "borough", "zone"
        )


def with_date_key(trips: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``date_sk``; pickup dates outside the calendar map to the unknown member."""
    return lookup_dimension(
        trips, broadcast(dates), "partition_date", "date", "date_sk"
    )


def with_code_keys(
    trips: DataFrame, vendors: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add ``vendor_sk`` and ``payment_sk``; null and unmatched codes map to the unknown member."""
    for dimension, natural_key, surrogate_key in (
        (vendors, "vendor_id", "vendor_sk"),
        (payments, "payment_type", "payment_sk"),
    ):
        trips = lookup_dimension(
            trips, broadcast(dimension), natural_key, natural_key, surrogate_key
        )
    return trips


def with_zone_keys(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff zone keys using a point-in-time lookup on the pickup date."""
    return lookup_as_of(
        trips, zones, ZONE_ROLES, "location_id", "zone_sk", at="partition_date"
    )


def resolve_facts(trips: DataFrame, dims: Dimensions) -> DataFrame:
    """Add every fact column except ``trip_sk`` to Silver trips."""
    keyed = with_code_keys(with_date_key(trips, dims.date), dims.vendor, dims.payment)
    flagged = flags_to_columns(
        with_zone_keys(keyed, dims.zone_to_join), "dq_flags", FLAG_COLUMNS
    )
    return flagged.withColumn("dq_flag_count", expr("bigint(size(dq_flags))"))


def number_trips(
    trips: DataFrame, after: int = 0, rows: int | None = None
) -> DataFrame:
    """Assign consecutive ``trip_sk`` surrogate keys, ordered by pickup time and then ``trip_id``."""
    # The 16-byte binary hash sorts the same as its 32 hex digits and is half the size to shuffle.
    packed = trips.withColumn("trip_id", to_binary("trip_id", lit("hex")))
    numbered = number_rows(packed, ["pickup_ts", "trip_id"], "trip_sk", after, rows)
    return numbered.withColumn("trip_id", lower(F.hex("trip_id")))
