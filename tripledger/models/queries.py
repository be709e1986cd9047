"""Entry points that train and score each model from a directory of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripledger.config import DECLARED_PERIOD, Period
from tripledger.models import distance, forecast, null_block
from tripledger.models.demand_features import demand_features
from tripledger.plans.layers import Layers
from tripledger.reports.demand import build_demand_grid, build_demand_series
from tripledger.sources.warehouse import Warehouse

LAST_TWO_WEEKS = Period(date(2024, 3, 18), date(2024, 4, 1))
LAST_FOUR_WEEKS = tuple(
    Period(date(2024, 3, monday), date(2024, 3, monday) + timedelta(weeks=1))
    for monday in (4, 11, 18, 25)
)
FORECAST_HOUR = datetime(2024, 3, 28, 18)


def seasonal_naive_mape(
    spark: SparkSession, data_dir: str, scored: Period = LAST_TWO_WEEKS
) -> DataFrame:
    """Compute per-zone error metrics for the weekly seasonal-naive baseline."""
    layers = Layers(spark, data_dir)
    series = build_demand_series(
        layers.silver, layers.source("zone_lookup"), _history_period(scored.end)
    )
    return forecast.naive_scores(series, scored)


def forecast_demand(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    holdout: Period = LAST_TWO_WEEKS,
) -> DataFrame:
    """Train the next-hour demand model and forecast each zone over the holdout period."""
    features = _build_features(spark, data_dir, holdout.end)
    return forecast.evaluate_holdout(Warehouse(spark, warehouse_dir), features, holdout)


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    folds: Sequence[Period] = LAST_FOUR_WEEKS,
) -> DataFrame:
    """Compare the demand model with the baseline in a walk-forward backtest."""
    features = _build_features(spark, data_dir, max(fold.end for fold in folds))
    return forecast.backtest(Warehouse(spark, warehouse_dir), features, folds)


def forecast_next_hour(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    hour: datetime = FORECAST_HOUR,
) -> DataFrame:
    """Train, save and reload a demand model, then publish its forecasts for ``hour``."""
    warehouse = Warehouse(spark, warehouse_dir)
    features = _build_features(spark, data_dir, hour.date() + timedelta(days=1))
    forecast.publish_model(warehouse, features, before=hour)
    return forecast.serve_hour(warehouse, features, hour)


def null_block_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each holdout trip is flagged NULL_BLOCK."""
    silver = Layers(spark, data_dir).silver
    return null_block.explain_null_block(Warehouse(spark, warehouse_dir), silver)


def distance_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Impute missing or invalid trip distances, and estimate holdout distances for evaluation."""
    raw_trips = Layers(spark, data_dir).raw_trips
    return distance.estimate_distances(Warehouse(spark, warehouse_dir), raw_trips)


def _history_period(end: date) -> Period:
    return Period(DECLARED_PERIOD.start, end)


def _build_features(spark: SparkSession, data_dir: str, end: date) -> DataFrame:
    layers = Layers(spark, data_dir)
    zone_lookup = layers.source("zone_lookup")
    return demand_features(
        build_demand_grid(
            layers.silver, zone_lookup, layers.weather, _history_period(end)
        )
    )
