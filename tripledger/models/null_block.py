"""Measure how well zone, time and vendor predict the NULL_BLOCK pattern of missing fields."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, stddev_pop

from tripledger.config import DECLARED_PERIOD, Period
from tripledger.models.training import IS_HELD_OUT
from tripledger.operators.profiling import with_share
from tripledger.operators.reshape import union_by_name
from tripledger.session import run_concurrently
from tripledger.sources.readers import create_inline_table
from tripledger.sources.warehouse import Warehouse

PREDICTIONS = "null_block_predictions"
CONTRIBUTIONS = "null_block_contributions"

# Allowed Silver input columns and the features derived from each. The other columns are part of
# the null block or depend on it, so using them would cause target leakage.
FEATURES_BY_INPUT = {
    "vendor_id": ["vendor"],
    "pu_location_id": ["origin"],
    "do_location_id": ["destination"],
    "pickup_ts": ["hour", "weekday", "trend"],
    "trip_duration_min": ["duration_class"],
    "trip_distance": ["distance_class"],
}
_FEATURES = [feature for features in FEATURES_BY_INPUT.values() for feature in features]

# Feature hashing fixes the model size regardless of cardinality and handles unseen categories.
HASHED_FEATURES = 1 << 14

# L2 penalty that shrinks weakly supported coefficients towards zero.
PRIOR_PRECISION = 5.0


def explain_null_block(
    warehouse: Warehouse, silver: DataFrame, period: Period = DECLARED_PERIOD
) -> DataFrame:
    """Fit on the period's training days, then store and return the holdout probabilities.

    Also stores each input column's contribution on the holdout set.
    """
    with warehouse.release() as release:
        trips = release.stage(_build_examples(silver, period))
        model = train(trips.filter("NOT is_held_out"))
        holdout_df = trips.filter("is_held_out")
        predictions = model.transform(holdout_df).select(
            "trip_id",
            "is_null_block",
            vector_to_array("probability")[1].alias("probability"),
        )
        run_concurrently(
            release.spark,
            lambda: release.replace(PREDICTIONS, predictions),
            lambda: release.replace(
                CONTRIBUTIONS, compute_contributions(model, holdout_df)
            ),
        )
    return warehouse.read(PREDICTIONS)


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed features, grouping identical examples into weighted rows.

    Adds one featureless pseudo-example per class to keep the coefficients finite when the training
    set is empty or contains a single class.
    """
    weighted_df = examples.groupBy(
        *_FEATURES, expr("double(is_null_block) AS label")
    ).count()
    prior_df = create_inline_table(
        weighted_df.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count long"
    )
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / (examples.count() + 2),
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(
        union_by_name([weighted_df, prior_df])
    )


def compute_contributions(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Score each input by the standard deviation of the log-odds with all other inputs masked."""
    masked_df = examples.withColumn(
        "input", explode(lit(list(FEATURES_BY_INPUT)))
    ).selectExpr(
        "input",
        *(
            f"if(input = '{input_col}', {feature}, NULL) AS {feature}"
            for input_col, features in FEATURES_BY_INPUT.items()
            for feature in features
        ),
    )
    log_odds_stddev = stddev_pop(vector_to_array("rawPrediction")[1]).alias(
        "log_odds_spread"
    )
    contributions = model.transform(masked_df).groupBy("input").agg(log_odds_stddev)
    return with_share(contributions, "share", measure="log_odds_spread")


def _build_examples(silver: DataFrame, period: Period) -> DataFrame:
    return silver.filter(period.holds("partition_date")).selectExpr(
        "trip_id",
        "array_contains(dq_flags, 'NULL_BLOCK') AS is_null_block",
        f"{IS_HELD_OUT} AS is_held_out",
        "string(vendor_id) AS vendor",
        "string(pu_location_id) AS origin",
        "string(do_location_id) AS destination",
        "string(hour(pickup_ts)) AS hour",
        "string(weekday(partition_date)) AS weekday",
        f"datediff(partition_date, '{period.start}') / {period.days} * 4 - 2 AS trend",
        "string(floor(log2(1 + trip_duration_min))) AS duration_class",
        "string(ceil(log2(1 + greatest(trip_distance, 0)))) AS distance_class",
    )
