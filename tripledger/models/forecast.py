"""One-hour-ahead demand forecasts per zone, evaluated against a weekly seasonal-naive baseline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit

from tripledger.config import Period
from tripledger.functions.clock import event_date, timestamp_ntz_literal
from tripledger.models.demand_features import INPUTS
from tripledger.models.training import fit_least_squares
from tripledger.operators.reshape import aggregate_to_rows, union_by_name
from tripledger.session import run_concurrently
from tripledger.sources.warehouse import Warehouse

HOLDOUT_FORECASTS = "demand_forecast_holdout"
HOLDOUT_SCORES = "demand_forecast_scores"
BACKTEST_FORECASTS = "demand_forecast_backtest"
SERVED_FORECASTS = "demand_forecast"

_MODEL_FOLDER = "forecast.model_folder"
_MODEL_TRAINING_CUTOFF = "forecast.model_learned_before"
_RIDGE = 1e-5
_MIN_VARIANCE = 0.05

# Floating-point sums depend on task completion order; rounding keeps forecasts reproducible.
_DECIMALS = 5


def train(features: DataFrame, before: datetime | date) -> PipelineModel:
    """Fit a weighted least squares model on the hours before the cutoff.

    The variance of a count grows with its mean, so each hour is weighted by the inverse baseline.
    """
    train_df = features.filter(
        (col("hour_ts") < timestamp_ntz_literal(before)) & isnotnull("naive")
    )
    weight_expr = f"1 / (baseline + {_MIN_VARIANCE})"
    return fit_least_squares(train_df, INPUTS, _RIDGE, weight_expr, intercept=False)


def predict(
    model: PipelineModel,
    features: DataFrame,
    beside: Sequence[str] = ("actual", "naive"),
) -> DataFrame:
    """Return a non-negative ``forecast`` per zone and hour, plus the columns in ``beside``."""
    forecast_expr = f"round(greatest(prediction, 0D), {_DECIMALS}) AS forecast"
    return model.transform(features).selectExpr(
        "location_id", "hour_ts", *beside, forecast_expr
    )


def naive_scores(series: DataFrame, period: Period) -> DataFrame:
    """Compute per-zone error metrics for the weekly seasonal-naive forecast over a period."""
    eval_df = series.filter(period.holds("hour_ts")).withColumnRenamed(
        "demand", "actual"
    )
    return eval_df.groupBy("location_id").agg(
        F.sum("actual").alias("actual_total"),
        _scored_hours(),
        _mape("lag_168").alias("mape"),
        expr("avg(abs(actual - lag_168)) AS mae"),
    )


def evaluate_holdout(
    warehouse: Warehouse, features: DataFrame, holdout: Period
) -> DataFrame:
    """Train on the hours before the holdout period, then store and return its forecasts.

    Also stores error metrics for the model and the naive baseline.
    """
    with warehouse.release() as release:
        release.replace(HOLDOUT_FORECASTS, _forecast_period(features, holdout))
        scores = release.read(HOLDOUT_FORECASTS).agg(
            *_comparison_metrics(),
            expr("avg(pow(actual - naive, 2)) AS naive_mse"),
            expr("avg(pow(actual - forecast, 2)) AS model_mse"),
        )
        release.replace(HOLDOUT_SCORES, scores)
    return warehouse.read(HOLDOUT_FORECASTS)


def backtest(
    warehouse: Warehouse, features: DataFrame, folds: Sequence[Period]
) -> DataFrame:
    """Retrain before each fold, store the forecasts, and compute per-fold metrics from them."""
    jobs = [partial(_forecast_period, features, fold) for fold in folds]
    forecasts = union_by_name(
        fold_df.withColumn("fold_start", lit(fold.start))
        for fold, fold_df in zip(
            folds, run_concurrently(warehouse.spark, *jobs), strict=True
        )
    )
    published_df = warehouse.publish(BACKTEST_FORECASTS, forecasts, "fold_start")
    train_counts = {
        fold.start: {
            "train_rows": count_if(col("hour_ts") < timestamp_ntz_literal(fold.start))
        }
        for fold in folds
    }
    return (
        aggregate_to_rows(features, "fold_start", train_counts)
        .join(
            published_df.groupBy("fold_start").agg(*_comparison_metrics()), "fold_start"
        )
        .withColumn("beats_naive", expr("(model_mape < naive_mape) IS TRUE"))
    )


def publish_model(
    warehouse: Warehouse, features: DataFrame, before: datetime
) -> PipelineModel:
    """Train on the hours before the cutoff, then save the model and register it for serving."""
    model = train(features, before)
    model_dir = f"_models/demand-{uuid4().hex}"
    with warehouse.release() as release:
        model.save(f"{release.root}/{model_dir}")
        release.marks |= {
            _MODEL_FOLDER: model_dir,
            _MODEL_TRAINING_CUTOFF: before.isoformat(),
        }
    return model


def serve_hour(warehouse: Warehouse, features: DataFrame, hour: datetime) -> DataFrame:
    """Forecast one hour with the published model, replacing any existing forecasts for it."""
    if _MODEL_FOLDER not in warehouse.marks:
        raise LookupError(f"there is no demand model in {warehouse.root}")
    if hour < datetime.fromisoformat(warehouse.marks[_MODEL_TRAINING_CUTOFF]):
        raise ValueError(f"the stored model has already learned from {hour}")
    model = PipelineModel.load(f"{warehouse.root}/{warehouse.marks[_MODEL_FOLDER]}")
    hour_filter = col("hour_ts") == timestamp_ntz_literal(hour)
    forecasts = predict(
        model, features.filter(hour_filter), beside=["last_hour_demand", "naive"]
    )
    with warehouse.release() as release:
        updates_df = forecasts.withColumn("day", event_date("hour_ts"))
        release.upsert(SERVED_FORECASTS, updates_df, ["hour_ts"], "day")
    return (
        warehouse.read(SERVED_FORECASTS, [hour.date()]).filter(hour_filter).drop("day")
    )


def _forecast_period(features: DataFrame, period: Period) -> DataFrame:
    return predict(
        train(features, period.start), features.filter(period.holds("hour_ts"))
    )


def _comparison_metrics() -> list[Column]:
    mape_cols = [
        _mape("naive").alias("naive_mape"),
        _mape("forecast").alias("model_mape"),
    ]
    return [_scored_hours(), *mape_cols]


def _scored_hours() -> Column:
    return expr("count_if(actual > 0) AS scored_hours")


def _mape(forecast_col: str) -> Column:
    """Build the MAPE aggregate, as a fraction. Hours with zero demand are excluded."""
    return expr(f"avg(try_divide(abs(actual - {forecast_col}), actual))")
