"""Source data profiles: rule violations, months, files, null patterns, vendors, keys and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    count_distinct,
    expr,
    lit,
    regexp_extract,
    size,
    struct,
    when,
)

from tripledger.config import DECLARED_PERIOD, DEFAULT_POLICY, Period, SilverPolicy
from tripledger.functions.clock import event_date, month_index, month_start
from tripledger.functions.money import total
from tripledger.functions.values import nan_to_null
from tripledger.operators import profiling
from tripledger.operators.checks import mark_orphans
from tripledger.operators.lookup import broadcast_if_small
from tripledger.operators.rules import Rule
from tripledger.plans.trips import (
    BUSINESS_KEY,
    PICKUP,
    warning_rules,
    quarantine_rules,
    typed_trips,
)
from tripledger.sources.schemas import TRIP_FILE_SCHEMA

# Optional fields that one submission channel omits together.
NULL_BLOCK_COLUMNS = (
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "congestion_surcharge",
    "airport_fee",
)

# Candidate business keys for a trip, from fewest to most columns.
_BASE_TRIP_KEY = BUSINESS_KEY[:6]
CANDIDATE_KEYS = (
    _BASE_TRIP_KEY,
    (*_BASE_TRIP_KEY, "vendorid"),
    BUSINESS_KEY,
    tuple(TRIP_FILE_SCHEMA),
)

# Columns used to match a reversal to its charge; fare and payment type may differ.
REFUND_MATCH_COLUMNS = (
    "pickup_ts",
    "dropoff_ts",
    "pu_location_id",
    "do_location_id",
    "trip_distance",
    "vendor_id",
)

FILE_MONTH_PATTERN = r"\Atripdata_(\d{4}-\d{2})\.parquet\z"


def count_rule_violations(
    raw: DataFrame, lookup: DataFrame, policy: SilverPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count each Silver rule's violations on unrounded values, with its keep/quarantine verdict."""
    measure_cols = ("trip_distance", "fare_amount", "total_amount")
    unrounded = struct(*(nan_to_null(name).alias(name) for name in measure_cols))
    trips = typed_trips(raw.withColumn("exact", unrounded), keep=["exact"]).drop(
        *measure_cols
    )
    zones = broadcast_if_small(lookup.select("locationid"))
    trips = mark_orphans(
        trips.select("*", "exact.*"), "pu_location_id", zones, "locationid"
    )

    rejection_rules = quarantine_rules(policy)
    rules = [
        *warning_rules(policy),
        *rejection_rules,
        Rule("ORPHAN_PICKUP_ZONE", "orphan_pu_location_id"),
    ]
    is_quarantine_rule = col("finding").isin([rule.name for rule in rejection_rules])
    verdict = when(is_quarantine_rule, "quarantine").otherwise("keep")
    return profiling.rule_shares(trips, rules, "finding").withColumn("verdict", verdict)


def profile_pickup_months(
    raw: DataFrame, period: Period = DECLARED_PERIOD
) -> DataFrame:
    """Count rows and active days per pickup month to expose out-of-period records."""
    daily_counts = raw.groupBy(event_date(PICKUP).alias("day")).count()
    monthly_counts = daily_counts.groupBy(month_start("day").alias("pickup_month")).agg(
        F.sum("count").alias("row_count"), count("day").alias("active_days")
    )
    return profiling.with_share(monthly_counts, "share").selectExpr(
        "pickup_month",
        "row_count",
        "share",
        "active_days",
        f"{period.holds('pickup_month')} IS TRUE AS in_period",
    )


def file_periods(
    raw: DataFrame, file_month_pattern: str = FILE_MONTH_PATTERN
) -> DataFrame:
    """Count rows per file and pickup month, with the offset from the month in the file name."""
    counts = raw.groupBy(
        "source_file", month_start(PICKUP).alias("pickup_month")
    ).count()
    file_month = regexp_extract("source_file", file_month_pattern, 1).try_cast("date")
    month_offset = month_index("pickup_month") - month_index(file_month)
    flagged_counts = counts.select(
        "source_file",
        "pickup_month",
        file_month.alias("file_month"),
        month_offset.alias("months_off"),
        (month_offset != 0).alias("is_misfiled"),
        col("count").alias("row_count"),
    )
    return profiling.with_share(flagged_counts, "file_share", within=["source_file"])


def null_patterns(raw: DataFrame) -> DataFrame:
    """Count rows for each combination of null source columns.

    This distinguishes fields omitted by one submission channel from randomly missing values.
    """
    patterns = profiling.with_share(
        profiling.null_patterns(raw.select(*TRIP_FILE_SCHEMA)), "share"
    )
    populated_block_cols = array_except(lit(list(NULL_BLOCK_COLUMNS)), "null_columns")
    return patterns.select(
        array_join("null_columns", ",").alias("null_columns"),
        size("null_columns").alias("null_count"),
        "row_count",
        "share",
        (size(populated_block_cols) == 0).alias("has_null_block"),
    )


def unpivot_zone_roles(raw: DataFrame) -> DataFrame:
    """Unpivot each trip into a pickup and a dropoff row, with ``zone_role`` and ``location_id``."""
    stack_expr = "stack(2, 'pickup', pulocationid, 'dropoff', dolocationid) AS (zone_role, location_id)"
    return raw.selectExpr("*", stack_expr)


def find_orphan_zones(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Find zone IDs, including null, referenced by trips but missing from the lookup table."""
    by_zone = unpivot_zone_roles(raw).groupBy("zone_role", "location_id")
    return by_zone.agg(
        count("*").alias("row_count"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    ).join(lookup, expr("location_id = locationid"), "left_anti")


def vendor_activity(raw: DataFrame, policy: SilverPolicy = DEFAULT_POLICY) -> DataFrame:
    """Summarize monthly activity per vendor code to help classify undocumented codes.

    A new vendor grows across days and zones, a test harness is limited to a few of them, and
    a miscoded value keeps a small, steady share.
    """
    by_month_vendor = typed_trips(raw).groupBy(
        month_start("pickup_ts").alias("pickup_month"), "vendor_id"
    )
    activity = by_month_vendor.agg(
        count("*").alias("row_count"),
        count_distinct("partition_date").alias("active_days"),
        count_distinct("pu_location_id").alias("pickup_zones"),
        total("total_amount").alias("total_amount"),
    )
    is_documented = col("vendor_id").isin(*policy.documented_vendors)
    flagged_activity = activity.withColumn("is_documented", is_documented)
    return profiling.with_share(
        flagged_activity, "month_share", within=["pickup_month"]
    )


def count_key_collisions(raw: DataFrame) -> DataFrame:
    """Count duplicate rows under each candidate key; keys are labelled by their column count."""
    return profiling.key_collisions(
        raw, {len(key): key for key in CANDIDATE_KEYS}, "key_columns"
    )


def match_refund_pairs(raw: DataFrame) -> DataFrame:
    """Match reversals to charges by trip and absolute amount, and count unmatched reversals."""
    return profiling.offsetting_pairs(
        typed_trips(raw), REFUND_MATCH_COLUMNS, "total_amount"
    )
