"""Impute missing or invalid trip distances from fare, time and zone features.

A regression on log fare and log duration models the fare schedule. Per-route residuals, such as
those caused by flat airport fares, are added back as a route-level correction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.config import CORRUPT_DISTANCE_MILES, DEFAULT_POLICY, SilverPolicy
from tripledger.models.training import IS_HELD_OUT, fit_least_squares
from tripledger.operators.lookup import broadcast_if_small
from tripledger.plans.trips import HAS_SOUND_DISTANCE, ROUTE, submitted_trips
from tripledger.sources.scratch import materialize
from tripledger.sources.warehouse import Warehouse

ESTIMATES = "distance_estimates"
HOLDOUT_ERROR = "distance_model_error"

MIN_DISTANCE_MILES = 0.01
_RIDGE = 1e-4

# Pseudo-count that shrinks each route's correction towards zero.
PRIOR_TRIPS = 5

# Clip fares and durations to plausible ranges so outliers can't distort the fit.
_FARE = "ln(least(greatest(double(fare_amount), 3), 300) / 15)"
_MINUTES = "ln(least(trip_duration_min + 1, 180) / 15)"
_HOUR_ANGLE = "hour(pickup_ts) * pi() / 12"
_INPUTS = {
    "fare": _FARE,
    "fare_squared": f"pow({_FARE}, 2)",
    "fare_cubed": f"pow({_FARE}, 3)",
    "minutes": _MINUTES,
    "minutes_squared": f"pow({_MINUTES}, 2)",
    "fare_by_minutes": f"{_FARE} * {_MINUTES}",
    "clock_sine": f"sin({_HOUR_ANGLE})",
    "clock_cosine": f"cos({_HOUR_ANGLE})",
    "weekend": "double(weekday(date(pickup_ts)) >= 5)",
}


@dataclass(frozen=True)
class DistanceModel:
    """A fitted distance regression and a residual ``correction`` for each training route."""

    curve: PipelineModel
    routes: DataFrame

    @classmethod
    def train(cls, trips: DataFrame) -> DistanceModel:
        """Fit on trips with a valid distance. Empty input gives a model that predicts one mile."""
        train_df = _with_inputs(trips).withColumn("label", F.expr("ln(trip_distance)"))
        regression = fit_least_squares(train_df, list(_INPUTS), _RIDGE)
        correction = (
            f"sum(label - prediction) / (count(*) + {PRIOR_TRIPS}) AS correction"
        )
        route_corrections = (
            regression.transform(train_df).groupBy(*ROUTE).agg(F.expr(correction))
        )
        return cls(regression, broadcast_if_small(materialize(route_corrections)))

    def estimate(self, trips: DataFrame) -> DataFrame:
        """Add ``estimated_distance`` without using the trip's recorded distance."""
        miles = "round(exp(prediction + coalesce(correction, 0)), 3)"
        clipped = (
            f"least(greatest({miles}, {MIN_DISTANCE_MILES}), {CORRUPT_DISTANCE_MILES})"
        )
        scored = self.curve.transform(_with_inputs(trips)).join(
            self.routes, list(ROUTE), "left"
        )
        return scored.selectExpr(*trips.columns, f"{clipped} AS estimated_distance")


def estimate_distances(
    warehouse: Warehouse, raw_trips: DataFrame, policy: SilverPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate distances for paid trips that need imputation or are in the holdout set.

    Writes the estimates and the holdout relative error, and returns the stored estimates.
    Takes raw trips because the worst distances are filtered out before Silver.
    """
    role = f"if({HAS_SOUND_DISTANCE}, if({IS_HELD_OUT}, 'holdout', 'train'), 'repair') AS trip_role"
    paid_trips = submitted_trips(raw_trips).filter(
        f"dropoff_ts > pickup_ts AND trip_duration_min <= {policy.max_minutes} AND fare_amount > 0"
    )
    columns = [*ROUTE, "pickup_ts", "trip_duration_min", "fare_amount", "trip_distance"]
    with warehouse.release() as release:
        trips = release.stage(paid_trips.selectExpr("trip_id", role, *columns))
        model = DistanceModel.train(trips.filter("trip_role = 'train'"))
        estimates = model.estimate(trips.filter("trip_role <> 'train'")).selectExpr(
            "trip_id",
            "trip_role",
            "trip_distance AS recorded_distance",
            "estimated_distance",
        )
        release.replace(ESTIMATES, estimates)
        release.replace(HOLDOUT_ERROR, _holdout_error(release.read(ESTIMATES)))
    return warehouse.read(ESTIMATES)


def _with_inputs(trips: DataFrame) -> DataFrame:
    return trips.withColumns({name: F.expr(expr) for name, expr in _INPUTS.items()})


def _holdout_error(estimates: DataFrame) -> DataFrame:
    relative_error = "abs(estimated_distance - recorded_distance) / recorded_distance"
    return estimates.filter("trip_role = 'holdout'").selectExpr(
        "count(*) AS holdout_trips",
        f"approx_percentile({relative_error}, 0.5) AS median_relative_error",
        f"approx_percentile({relative_error}, 0.9) AS p90_relative_error",
    )
