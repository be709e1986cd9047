"""Audit reports for the data steward on deduplicated, flagged, changed and unresolved records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, count, expr, lag, struct

from tripledger.config import DEFAULT_POLICY, SilverPolicy
from tripledger.functions.money import as_total, total
from tripledger.operators.dedup import group_by_key
from tripledger.operators.lookup import UNKNOWN_KEY
from tripledger.operators.profiling import with_share
from tripledger.operators.rules import route_clean
from tripledger.plans.star import KEY_SOURCES, Dimensions, Star, resolve_facts
from tripledger.plans.trips import BUSINESS_KEY, quarantine_rules, typed_keys
from tripledger.plans.zones import ZONE_SCD2_SPEC
from tripledger.sources.schemas import TRIP_FILE_SCHEMA


def find_duplicate_trips(
    raw_df: DataFrame, policy: SilverPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return valid trips that had duplicates, with the row count and amount deduplication removed.

    ``is_exact`` is false where the duplicates differ, meaning that deduplication lost information.
    """
    payload = struct(*(name for name in TRIP_FILE_SCHEMA if name not in BUSINESS_KEY))
    metrics = {
        "collapsed_rows": count("*") - 1,
        "is_exact": F.min(payload) == F.max(payload),
        "first_file": F.min("source_file"),
        "last_file": F.max("source_file"),
    }
    keys_df = group_by_key(
        raw_df, BUSINESS_KEY, *(agg.alias(name) for name, agg in metrics.items())
    )
    duplicates_df = typed_keys(keys_df.filter("collapsed_rows > 0"), keep=list(metrics))
    amount = as_total("total_amount * collapsed_rows").alias("collapsed_amount")
    valid_df = route_clean(duplicates_df, quarantine_rules(policy))
    return valid_df.select("trip_id", "pickup_ts", *metrics, amount)


def flag_combinations(silver_df: DataFrame) -> DataFrame:
    """Aggregate trips by comma-separated flag set. Unlike per-flag counts, these are additive."""
    combinations_df = silver_df.groupBy(array_join("dq_flags", ",").alias("flags")).agg(
        count("*").alias("trips"), total("total_amount").alias("total_amount")
    )
    return with_share(combinations_df, "share", measure="trips")


def zone_changes(star: Star) -> DataFrame:
    """Return one row per zone version and attribute that changed from the previous version."""
    window = Window.partitionBy("location_id").orderBy("valid_from")
    stack_args = ", ".join(
        f"'{name}', before.{name}, {name}" for name in ZONE_SCD2_SPEC.tracked
    )
    changes_df = (
        star.dims.zone.withColumn(
            "before", lag(struct(*ZONE_SCD2_SPEC.tracked)).over(window)
        )
        .filter("before IS NOT NULL")
        .selectExpr(
            "zone_sk",
            "location_id",
            "valid_from",
            f"stack({len(ZONE_SCD2_SPEC.tracked)}, {stack_args}) AS (attribute, old_value, new_value)",
        )
        .filter("coalesce(old_value, '') <> coalesce(new_value, '')")
    )
    facts_by_version = star.facts.groupBy(F.col("pickup_zone_sk").alias("zone_sk"))
    pickups_df = facts_by_version.agg(count("*").alias("pickups"))
    return changes_df.join(pickups_df, "zone_sk", "left").fillna({"pickups": 0})


def rejected_zone_rows(rejected_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Return each rejected zone row with its zone's ``pickups`` on or after its effective date.

    Those trips may have the wrong zone attributes, so the count shows which rows to fix first.
    """
    daily_counts_df = silver_df.groupBy("pu_location_id", "partition_date").count()
    join_condition = expr(
        "pu_location_id = location_id AND partition_date >= effective_date"
    )
    grouped = rejected_df.join(daily_counts_df, join_condition, "left").groupBy(
        *rejected_df.columns
    )
    return grouped.agg(expr("coalesce(sum(count), 0) AS pickups"))


def unresolved_values(silver_df: DataFrame, dims: Dimensions) -> DataFrame:
    """Return the source values that resolve to the unknown member, for each fact foreign key.

    The invariant checks allow that member, so this report is where new codes or missing zones show.
    """
    stack_args = ", ".join(
        f"'{key}', bigint({key}), string({col})" for key, col in KEY_SOURCES.items()
    )
    unpivot_expr = (
        f"stack({len(KEY_SOURCES)}, {stack_args}) AS (fact_key, member, source_value)"
    )
    return (
        resolve_facts(silver_df, dims)
        .selectExpr("total_amount", unpivot_expr)
        .filter(F.col("member") == UNKNOWN_KEY)
        .groupBy("fact_key", "source_value")
        .agg(count("*").alias("trips"), total("total_amount").alias("total_amount"))
    )
