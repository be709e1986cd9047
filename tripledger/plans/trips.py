"""Trip business key, schema contract, data quality rules and deduplication logic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tripledger.config import CORRUPT_DISTANCE_MILES, DEFAULT_POLICY, SilverPolicy
from tripledger.functions.clock import duration_minutes, event_date
from tripledger.functions.hashing import content_hash
from tripledger.functions.money import to_amount
from tripledger.functions.values import any_of, decode_boolean, sentinel_to_null, to_int
from tripledger.operators.contract import Field, apply_contract
from tripledger.operators.dedup import keep_first, count_by_key
from tripledger.operators.key_filter import split_duplicate_candidates
from tripledger.operators.reshape import union_by_name
from tripledger.operators.rules import (
    Rule,
    flag_array,
    is_quarantined,
    route_clean,
    route_quarantine,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The raw columns that identify a trip, in hashing order. The signed amounts and payment type are
# included so that a refund is never treated as a duplicate of the original charge.
BUSINESS_KEY = (
    PICKUP,
    DROPOFF,
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "payment_type",
    "vendorid",
)


def _clean_passenger_count(count: str) -> Column:
    """Cast the passenger count to int, mapping 0 to null because it means "not entered"."""
    return to_int(sentinel_to_null(count, 0))


TRIP_CONTRACT = (
    Field("trip_id", BUSINESS_KEY, content_hash),
    Field("vendor_id", ["vendorid"], to_int),
    Field("pickup_ts", [PICKUP]),
    Field("dropoff_ts", [DROPOFF]),
    Field("partition_date", [PICKUP], event_date),
    Field("passenger_count_raw", ["passenger_count"]),
    Field("passenger_count", ["passenger_count"], _clean_passenger_count),
    Field("trip_distance", ["trip_distance"], to_amount),
    Field("ratecode_id", ["ratecodeid"], to_int),
    Field("store_and_fwd", ["store_and_fwd_flag"], decode_boolean),
    Field("pu_location_id", ["pulocationid"], to_int),
    Field("do_location_id", ["dolocationid"], to_int),
    Field("payment_type", ["payment_type"], to_int),
    Field("fare_amount", ["fare_amount"], to_amount),
    Field("total_amount", ["total_amount"], to_amount),
    Field("congestion_surcharge", ["congestion_surcharge"], to_amount),
    Field("airport_fee", ["airport_fee"], to_amount),
    Field("trip_duration_min", [PICKUP, DROPOFF], duration_minutes),
)

# Fields derived from the business key are identical across duplicates; the others may differ.
_KEY_FIELDS = [
    field for field in TRIP_CONTRACT if set(field.sources) <= set(BUSINESS_KEY)
]
_DETAIL_FIELDS = [field for field in TRIP_CONTRACT if field not in _KEY_FIELDS]

# Key fields that distinguish nearly all trips and are much cheaper to compute than the hash.
BLOCKING_KEY = (
    "pickup_ts",
    "dropoff_ts",
    "pu_location_id",
    "do_location_id",
    "total_amount",
)

# Deduplication keeps the first record in ascending order, with nulls last to prefer populated fields.
SURVIVOR_ORDER = (
    "passenger_count_raw",
    "ratecode_id",
    "store_and_fwd",
    "congestion_surcharge",
    "airport_fee",
)

SILVER_COLUMNS = (
    *(field.name for field in TRIP_CONTRACT if field.name != "passenger_count_raw"),
    "is_billable",
    "dq_flags",
)

# The source file where a trip first appeared, and the one that supplied its current values.
LINEAGE_COLUMNS = ("first_file", "changed_file")

QUARANTINE_COLUMNS = (
    "trip_id",
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "partition_date",
    "trip_distance",
    "trip_duration_min",
    "fare_amount",
    "total_amount",
    "pu_location_id",
    "do_location_id",
    "quarantine_flags",
)

# Excludes reversals (negative totals), which count as transactions but not as rides.
IS_RIDE = "(total_amount < 0) IS NOT TRUE"
HAS_SOUND_DISTANCE = (
    f"(trip_distance > 0 AND trip_distance <= {CORRUPT_DISTANCE_MILES})"
)
ROUTE = ("pu_location_id", "do_location_id")


def quarantine_rules(policy: SilverPolicy = DEFAULT_POLICY) -> list[Rule]:
    """Return the rules that reject physically impossible trips. They read only typed key fields."""
    return [
        Rule("IMPOSSIBLE_DURATION", "dropoff_ts <= pickup_ts"),
        Rule("EXCESSIVE_DURATION", f"trip_duration_min > {policy.max_minutes}"),
        Rule("IMPOSSIBLE_DISTANCE", f"trip_distance > {policy.max_miles}"),
    ]


def warning_rules(policy: SilverPolicy = DEFAULT_POLICY) -> list[Rule]:
    """Return the rules that flag trips without rejecting them. Passenger rules use the raw count."""
    return [
        Rule("NULL_BLOCK", "passenger_count_raw IS NULL"),
        Rule("NEGATIVE_FARE", "fare_amount < 0"),
        Rule("NEGATIVE_TOTAL", "total_amount < 0"),
        Rule("ZERO_DISTANCE", "trip_distance = 0"),
        Rule("ZERO_PASSENGERS", "passenger_count_raw = 0"),
        Rule("UNKNOWN_VENDOR", ~col("vendor_id").isin(*policy.documented_vendors)),
        Rule(
            "OUT_OF_PERIOD",
            ~any_of(period.holds("partition_date") for period in policy.periods),
        ),
    ]


def typed_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply the schema contract to every raw row, without deduplicating."""
    return apply_contract(raw, TRIP_CONTRACT, keep)


def typed_keys(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select only the typed fields derived from the business key, for rows grouped by that key."""
    return apply_contract(raw, _KEY_FIELDS, keep)


def raw_blocking_key() -> list[Column]:
    """Return the ``BLOCKING_KEY`` expressions for raw rows, cast to their stored types."""
    fields = {field.name: field for field in _KEY_FIELDS}
    return [fields[name].column for name in BLOCKING_KEY]


def select_submissions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the raw business key and the typed fields that may differ between duplicates."""
    return apply_contract(raw, _DETAIL_FIELDS, keep=[*BUSINESS_KEY, *keep])


def filter_and_flag_trips(submissions: DataFrame, policy: SilverPolicy) -> DataFrame:
    """Cast and hash the key fields, drop rows that fail the quarantine rules, and add flags."""
    trips = typed_keys(submissions, keep=submissions.drop(*BUSINESS_KEY).columns)
    flag_columns = {
        "is_billable": expr("total_amount > 0 AND trip_distance > 0"),
        "dq_flags": flag_array(warning_rules(policy)),
    }
    return route_clean(trips, quarantine_rules(policy)).withColumns(flag_columns)


def repartition_by_date(*dfs: DataFrame) -> DataFrame:
    """Union the inputs and rebalance them into well-sized partitions with few pickup dates each."""
    return (
        union_by_name(dfs)
        .withColumn("day", event_date(PICKUP))
        .hint("rebalance", "day")
    )


def clean_trips(
    raw: DataFrame, policy: SilverPolicy = DEFAULT_POLICY, *, by_date: bool = False
) -> DataFrame:
    """Deduplicate and flag valid trips, returning the Silver columns plus those needed for merges.

    Rows are deduplicated on the raw key before the shuffle, and key fields are cast and hashed
    afterwards. The hash is therefore never shuffled, and is only computed by queries that read it.
    ``by_date`` clusters trips by pickup date for writing, also before hashing. It eagerly finds
    duplicate candidates so that trips without duplicates are shuffled only once.
    """
    submissions = select_submissions(raw, keep=["source_file"])
    first_file = F.min("source_file")
    if by_date:
        unique_rows, submissions = split_duplicate_candidates(submissions, BUSINESS_KEY)
    deduplicated = keep_first(
        submissions, BUSINESS_KEY, SURVIVOR_ORDER, first_file=first_file
    )
    if by_date:
        deduplicated = repartition_by_date(
            deduplicated, unique_rows.withColumn("first_file", col("source_file"))
        )
    trips = filter_and_flag_trips(deduplicated, policy).withColumnRenamed(
        "source_file", "changed_file"
    )
    return trips.selectExpr(*SILVER_COLUMNS, *LINEAGE_COLUMNS, "passenger_count_raw")


def quarantined_trips(
    raw: DataFrame, policy: SilverPolicy = DEFAULT_POLICY, keep: Sequence[str] = ()
) -> DataFrame:
    """Return rows that are invalid or cannot be validated, with reasons. Duplicates are retained."""
    rejected = route_quarantine(typed_keys(raw, keep), quarantine_rules(policy))
    return rejected.selectExpr(*QUARANTINE_COLUMNS, *keep)


def submitted_trips(raw: DataFrame, policy: SilverPolicy = DEFAULT_POLICY) -> DataFrame:
    """Return each distinct trip's key fields, row count (``copies``) and ``is_quarantined`` flag."""
    trips = typed_keys(count_by_key(raw, BUSINESS_KEY), keep=["copies"])
    return trips.withColumn("is_quarantined", is_quarantined(quarantine_rules(policy)))
