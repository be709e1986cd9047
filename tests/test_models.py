"""Tests for model accuracy on holdout data and for target leakage."""

import os
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from tests.builders import make_source_df, make_trip
from tests.compare import assert_same_rows, collect_rows
from tripledger.functions.clock import timestamp_ntz_literal
from tripledger.models import distance, forecast, null_block, queries
from tripledger.models.demand_features import demand_features
from tripledger.models.queries import FORECAST_HOUR, LAST_FOUR_WEEKS, LAST_TWO_WEEKS
from tripledger.operators.reshape import update_where
from tripledger.plans.layers import Layers
from tripledger.plans.trips import clean_trips
from tripledger.reports.queries import demand_hourly_grid
from tripledger.sources.scratch import materialize


@pytest.fixture(scope="module")
def grid(spark, sample_dir):
    return materialize(demand_hourly_grid(spark, sample_dir))


@pytest.fixture(scope="module")
def features(grid):
    return demand_features(grid)


def compute_error_metrics(forecasts, column):
    """Return the MSE over all hours and the MAPE over hours with nonzero demand."""
    abs_error = (forecasts.actual - forecasts[column]).abs()
    return (abs_error**2).mean(), (abs_error / forecasts.actual)[
        forecasts.actual > 0
    ].mean()


def test_forecast_beats_seasonal_naive_baseline_on_holdout(warehouse, features):
    forecasts = forecast.evaluate_holdout(
        warehouse, features, LAST_TWO_WEEKS
    ).toPandas()
    (mse, mape), (naive_mse, naive_mape) = compute_error_metrics(
        forecasts, "forecast"
    ), compute_error_metrics(forecasts, "naive")

    assert len(forecasts) == forecasts.location_id.nunique() * 336
    assert (forecasts.forecast >= 0).all() and mse < naive_mse and mape < naive_mape
    scored_count = (forecasts.actual > 0).sum()
    reported = warehouse.read(forecast.HOLDOUT_SCORES)
    assert_same_rows(reported, [(scored_count, naive_mape, mape, naive_mse, mse)])


def test_forecast_is_robust_to_demand_outliers(warehouse, grid):
    outlier_filter = (
        "location_id = 1 AND (hour_ts = '2024-01-01' OR hour_ts = '2024-02-07')"
    )
    features = demand_features(update_where(grid, outlier_filter, {"demand": 20_000}))
    forecast.evaluate_holdout(warehouse, features, LAST_TWO_WEEKS)
    (scores,) = warehouse.read(forecast.HOLDOUT_SCORES).collect()
    assert scores.model_mse < scores.naive_mse and scores.model_mape < scores.naive_mape


def test_stored_backtest_forecasts_reproduce_fold_scores(warehouse, features):
    folds = (
        forecast.backtest(warehouse, features, LAST_FOUR_WEEKS)
        .orderBy("fold_start")
        .collect()
    )
    stored = warehouse.read(forecast.BACKTEST_FORECASTS).toPandas()
    rows_per_week = stored.location_id.nunique() * 168

    assert [fold.train_rows for fold in folds] == [
        rows_per_week * n for n in (9, 10, 11, 12)
    ]
    for fold in folds:
        _, mape = compute_error_metrics(
            stored[stored.fold_start == fold.fold_start], "forecast"
        )
        assert fold.beats_naive and fold.model_mape == pytest.approx(mape)


def test_served_forecast_uses_only_data_before_forecast_hour(warehouse, grid, features):
    with pytest.raises(LookupError):
        forecast.serve_hour(warehouse, features, FORECAST_HOUR)
    forecast.publish_model(warehouse, features, before=FORECAST_HOUR)
    for hour in (FORECAST_HOUR, FORECAST_HOUR + timedelta(hours=1), FORECAST_HOUR):
        served = forecast.serve_hour(warehouse, features, hour)
    assert warehouse.read(forecast.SERVED_FORECASTS).count() == 2 * served.count() > 0
    with pytest.raises(ValueError, match="already learned"):
        forecast.serve_hour(warehouse, features, FORECAST_HOUR - timedelta(hours=1))

    hour_ts = col("hour_ts")
    cutoff = timestamp_ntz_literal(FORECAST_HOUR)
    perturbed = demand_features(update_where(grid, hour_ts >= cutoff, {"demand": 9}))
    model = forecast.train(perturbed, FORECAST_HOUR)
    recomputed = forecast.predict(
        model, perturbed.where(hour_ts == cutoff), ["last_hour_demand", "naive"]
    )
    assert_same_rows(served, recomputed)


def test_served_forecast_error_is_at_most_25_percent_above_baseline(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    actual = demand_hourly_grid(spark, data_dir).select(
        "location_id", "hour_ts", "demand"
    )
    served = queries.forecast_next_hour(spark, data_dir).join(
        actual, ["location_id", "hour_ts"]
    )
    error_exprs = (
        f"sum(pow({column} - demand, 2))" for column in ("forecast", "naive")
    )
    demand, error, naive_error = served.selectExpr("sum(demand)", *error_exprs).first()
    assert demand >= 200 and error <= 1.25 * naive_error


def test_null_block_model_meets_auc_and_calibration_thresholds(
    spark, warehouse, sample_dir
):
    trips = null_block.explain_null_block(
        warehouse, Layers(spark, sample_dir).silver
    ).toPandas()
    n_pos = trips.is_null_block.sum()
    n_neg = (~trips.is_null_block).sum()
    u_statistic = (
        trips.probability.rank()[trips.is_null_block].sum() - n_pos * (n_pos + 1) / 2
    )

    assert u_statistic / (n_pos * n_neg) >= 0.65
    assert trips.probability.mean() == pytest.approx(
        trips.is_null_block.mean(), abs=0.03
    )
    shares = dict(
        collect_rows(warehouse.read(null_block.CONTRIBUTIONS).select("input", "share"))
    )
    assert set(shares) == set(null_block.FEATURES_BY_INPUT)
    assert shares["pu_location_id"] > shares["do_location_id"]


def test_holdout_labels_do_not_leak_into_null_block_model(spark, warehouse):
    def predict_probabilities(holdout_passengers):
        rows = [
            make_trip("2024-01-02"),
            make_trip("2024-01-05", passenger_count=holdout_passengers),
        ]
        silver = clean_trips(make_source_df(spark, "raw_trips", rows))
        return null_block.explain_null_block(warehouse, silver).select(
            "trip_id", "probability"
        )

    assert_same_rows(predict_probabilities(1), predict_probabilities(None))


def test_distance_model_meets_error_threshold_on_holdout(spark, warehouse, sample_dir):
    estimates = distance.estimate_distances(
        warehouse, Layers(spark, sample_dir).raw_trips
    )
    holdout = estimates.where("trip_role = 'holdout'").toPandas()
    error = (
        holdout.estimated_distance / holdout.recorded_distance.astype(float) - 1
    ).abs()

    (reported,) = warehouse.read(distance.HOLDOUT_ERROR).collect()
    assert error.median() <= 0.2 and reported.holdout_trips == len(holdout)
    assert reported.median_relative_error == pytest.approx(error.median(), abs=0.001)


def test_recorded_distance_does_not_leak_into_estimate(spark, warehouse):
    train_rows = [
        make_trip("2024-01-02", fare_amount=3.0 * n, trip_distance=float(n))
        for n in range(1, 9)
    ]
    test_rows = [
        make_trip("2024-01-05", trip_distance=miles)
        for miles in (1.0, 90.0, 0.0, 500.0, None)
    ]
    estimates = distance.estimate_distances(
        warehouse, make_source_df(spark, "raw_trips", train_rows + test_rows)
    )
    role_counts = estimates.groupBy("trip_role").count()
    assert_same_rows(role_counts, [("holdout", 2), ("repair", 3)])
    assert estimates.select("estimated_distance").distinct().count() == 1


@pytest.mark.parametrize(
    "query, in_range",
    [
        (queries.forecast_next_hour, "forecast BETWEEN 0 AND 1e6"),
        (queries.null_block_model, "probability BETWEEN 0 AND 1"),
        (
            queries.distance_model,
            "estimated_distance > 0 AND estimated_distance <= 100",
        ),
    ],
)
def test_predictions_stay_in_range_on_edge_case_data(
    spark, awkward_dir, query, in_range
):
    assert set(collect_rows(query(spark, awkward_dir).selectExpr(in_range))) == {
        (True,)
    }
