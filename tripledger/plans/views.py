"""Analyst views of typed raw trips and their rule results, plus threshold what-if analysis."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tripledger.config import DEFAULT_POLICY, SilverPolicy
from tripledger.functions.money import total
from tripledger.operators.dedup import count_by_key
from tripledger.operators.reshape import aggregate_to_rows
from tripledger.operators.rules import evaluate_rules, is_quarantined
from tripledger.plans.trips import warning_rules, quarantine_rules, typed_trips

TYPED_VIEW = "bronze_typed"
FLAGGED_VIEW = "bronze_flagged"


def flagged_trips(raw: DataFrame, policy: SilverPolicy = DEFAULT_POLICY) -> DataFrame:
    """Cast raw rows and evaluate every rule; a result is null where the rule's input is missing."""
    return evaluate_rules(
        typed_trips(raw), [*quarantine_rules(policy), *warning_rules(policy)]
    )


def register_trip_views(
    raw: DataFrame, policy: SilverPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Register both temp views and return the flagged trips. Neither view is materialized."""
    flagged = flagged_trips(raw, policy)
    typed_trips(raw).createOrReplaceTempView(TYPED_VIEW)
    flagged.createOrReplaceTempView(FLAGGED_VIEW)
    return flagged


def compute_threshold_impact(
    flagged: DataFrame,
    minute_thresholds: Sequence[int],
    mile_thresholds: Sequence[int],
    policy: SilverPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the impact on Silver of each duration and distance threshold pair in a single pass."""
    input_cols = [
        "pickup_ts",
        "dropoff_ts",
        "trip_duration_min",
        "trip_distance",
        "total_amount",
    ]
    is_currently_valid = ~is_quarantined(quarantine_rules(policy))

    def build_impact_metrics(max_minutes: int, max_miles: int) -> dict[str, Column]:
        candidate_policy = replace(policy, max_minutes=max_minutes, max_miles=max_miles)
        is_valid = ~is_quarantined(quarantine_rules(candidate_policy))
        trip_delta = is_valid.cast("int") - is_currently_valid.cast("int")
        return {
            "max_minutes": lit(max_minutes),
            "max_miles": lit(max_miles),
            "quarantined_rows": coalesce(F.sum(when(~is_valid, col("copies"))), lit(0)),
            "clean_trips": count_if(is_valid),
            "trips_lost": count_if(trip_delta < 0),
            "trips_gained": count_if(trip_delta > 0),
            "revenue_change": total(trip_delta * col("total_amount")),
        }

    metrics = {
        i: build_impact_metrics(*pair)
        for i, pair in enumerate(product(minute_thresholds, mile_thresholds))
    }
    trips = count_by_key(flagged, ["trip_id", *input_cols])
    return aggregate_to_rows(trips, "number", metrics).drop("number")
