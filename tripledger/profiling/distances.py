"""Profile the effect of distance outliers on averages, and impute corrupt distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    least,
    lit,
    percentile_approx,
    when,
)

from tripledger.config import CORRUPT_DISTANCE_MILES
from tripledger.functions.values import finite_or_null, nan_to_null, safe_divide
from tripledger.operators import quantiles
from tripledger.operators.profiling import hit_rates
from tripledger.plans.trips import HAS_SOUND_DISTANCE, ROUTE, submitted_trips
from tripledger.profiling.null_block import IN_NULL_BLOCK
from tripledger.sources.scratch import materialize

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

_COHORT = f"if({IN_NULL_BLOCK}, 'null_block', 'normal') AS cohort"


def compute_exact_percentiles(raw: DataFrame) -> DataFrame:
    """Compute exact distance percentiles and summary stats for the null-block and normal cohorts."""
    ranked = quantiles.ranked_values(_select_finite_distances(raw), ["cohort"], "miles")
    return ranked.groupBy("cohort").agg(
        quantiles.value_count().alias("row_count"),
        *(
            quantiles.percentile(fraction).alias(name)
            for name, fraction in PERCENTILES.items()
        ),
        F.max("value").alias("max_distance"),
        quantiles.mean().alias("mean_distance"),
    )


def compute_approx_percentiles(
    raw: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimate distance percentiles by pickup zone and cohort using bounded-size sketches."""
    estimates = percentile_approx("miles", list(PERCENTILES.values()), accuracy)
    groups = _select_finite_distances(raw).groupBy("location_id", "cohort")
    return groups.agg(
        count("*").alias("row_count"),
        F.max("miles").alias("max_distance"),
        *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
    )


def compute_outlier_shares(
    raw: DataFrame, threshold: float = CORRUPT_DISTANCE_MILES
) -> DataFrame:
    """Compute each cohort's share of distances above ``threshold`` and its ratio to the normal cohort's."""
    rates = hit_rates(
        raw, [_COHORT], "outlier", nan_to_null("trip_distance") > threshold
    )
    cohorts = materialize(rates.withColumnRenamed("outlier_rate", "outlier_share"))
    normal_share = (
        cohorts.filter("cohort = 'normal'").agg(F.max("outlier_share")).scalar()
    )
    return cohorts.withColumn(
        "times_normal", safe_divide("outlier_share", normal_share)
    )


def compute_capped_means(
    raw: DataFrame, cap: float = CORRUPT_DISTANCE_MILES
) -> DataFrame:
    """Compute each cohort's mean distance: raw, clipped to ``cap``, and excluding outliers."""
    miles = col("miles")
    cohorts = _select_finite_distances(raw).groupBy("cohort")
    return cohorts.agg(
        count("*").alias("row_count"),
        avg(miles).alias("raw_mean"),
        avg(least(miles, lit(cap))).alias("clipped_mean"),
        avg(when(miles <= cap, miles)).alias("filtered_mean"),
    ).withColumn("inflation", safe_divide("raw_mean", "clipped_mean"))


def impute_corrupt_distances(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Impute each corrupt trip distance with the median of the valid distances on the same route."""
    is_corrupt = col("trip_distance") > CORRUPT_DISTANCE_MILES
    # Filter on the raw value first so predicate pushdown can skip nearly every row group.
    corrupt_trips = submitted_trips(raw.filter(is_corrupt)).filter(is_corrupt)
    route_medians = (
        quantiles.ranked_values(
            silver.filter(HAS_SOUND_DISTANCE), ROUTE, "trip_distance"
        )
        .groupBy(*ROUTE)
        .agg(
            quantiles.value_count().alias("peers"),
            quantiles.median().alias("recovered_distance"),
        )
    )
    return corrupt_trips.join(route_medians, list(ROUTE), "left").selectExpr(
        "trip_id",
        *ROUTE,
        "trip_distance AS recorded_distance",
        "coalesce(peers, 0) AS peer_trips",
        "recovered_distance",
        "peers IS NOT NULL AS is_recoverable",
    )


def _select_finite_distances(raw: DataFrame) -> DataFrame:
    finite_rows = raw.filter(isnotnull(finite_or_null("trip_distance")))
    return finite_rows.selectExpr(
        "pulocationid AS location_id", _COHORT, "trip_distance AS miles"
    )
