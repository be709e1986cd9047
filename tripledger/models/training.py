"""Shared model training utilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tripledger.sources.readers import create_inline_table

# Hold out whole days so a charge and its resubmission can't leak across the train/holdout split.
IS_HELD_OUT = "(day(partition_date) IN (5, 10, 15, 20, 25, 30))"


def fit_least_squares(
    examples: DataFrame,
    feature_cols: Sequence[str],
    reg_param: float,
    weight_expr: str = "1D",
    intercept: bool = True,
) -> PipelineModel:
    """Fit a ridge regression for ``label`` using the closed-form normal equation solver.

    ``weight_expr`` is a SQL expression. If ``examples`` is empty, the model predicts 0.
    """
    train_df = examples.selectExpr(*feature_cols, "label", f"{weight_expr} AS weight")
    if train_df.isEmpty():
        train_df = create_inline_table(
            train_df.sparkSession,
            [[*[0.0] * len(feature_cols), 0.0, 1.0]],
            train_df.schema,
        )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    regression = LinearRegression(
        weightCol="weight", fitIntercept=intercept, regParam=reg_param, solver="normal"
    )
    return Pipeline(stages=[assembler, regression]).fit(train_df)
