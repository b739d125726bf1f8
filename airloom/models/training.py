"""Shared training utilities for feature preparation, model persistence and evaluation.

Each training job is given a new output folder, where it writes the fitted ``model`` and a
``quality`` report comparing the model's test metrics with a baseline.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.errors import MissingInputError
from airloom.functions.air_quality import clip_aqi

# Defaults used to impute missing weather values.
TYPICAL_WEATHER = {
    "temp_c": 20.0,
    "humidity_pct": 50.0,
    "windspeed_kmh": 10.0,
    "precipitation_mm": 0.0,
}
# Just enough regularization to keep the normal equations solvable with collinear features.
_RIDGE_PENALTY = 1e-4


def build_weather_inputs() -> dict[str, Column]:
    """Return the weather columns with nulls replaced by defaults."""
    return {
        name: F.coalesce(name, F.lit(default))
        for name, default in TYPICAL_WEATHER.items()
    }


def to_log_aqi(aqi: Column) -> Column:
    """Clip AQI and convert it to a log scale, where weather effects are roughly additive."""
    return F.log1p(clip_aqi(aqi))


def from_log_aqi(log_aqi: Column) -> Column:
    """Invert :func:`to_log_aqi`, clipping the result to the AQI range."""
    return clip_aqi(F.expm1(log_aqi))


def build_assembler(
    input_columns: Iterable[str], output_column: str = "features"
) -> VectorAssembler:
    """Build the feature vector stage, which also saves the input column names with the model."""
    return VectorAssembler(inputCols=list(input_columns), outputCol=output_column)


def build_ridge_regression() -> LinearRegression:
    """Build a ridge regression estimator that fits in one distributed pass over the data."""
    return LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)


def fit_and_save(
    stages: Sequence[Estimator | Transformer], examples: DataFrame, folder: str
) -> PipelineModel:
    """Fit the pipeline, save it in ``folder`` and return the reloaded model."""
    if examples.isEmpty():
        raise MissingInputError("There are no training examples before the cutoff.")
    Pipeline(stages=list(stages)).fit(examples).save(f"{folder}/model")
    return load_model(folder)


def load_model(folder: str) -> PipelineModel:
    """Load the model that a training job saved in ``folder``."""
    return PipelineModel.load(f"{folder}/model")


def write_regression_metrics(
    predictions: DataFrame, baseline: Column, folder: str, by: Sequence[str] = ()
) -> None:
    """Write the mean absolute error of ``predicted_aqi`` and of a baseline prediction."""
    actual = F.col("actual_aqi")
    predictions.withColumn("baseline", baseline).groupBy(*by).agg(
        F.count(actual).alias("n_test"),
        F.avg(F.abs(F.col("predicted_aqi") - actual)).alias("model_mae"),
        F.avg(F.abs(F.col("baseline") - actual)).alias("baseline_mae"),
    ).write.json(f"{folder}/quality")


def write_classification_metrics(
    predictions: DataFrame,
    label_column: str,
    prediction_column: str,
    train_df: DataFrame,
    folder: str,
) -> None:
    """Write accuracy and macro-averaged recall for a classifier and a majority-class baseline."""
    majority_class = train_df.agg(F.mode(label_column, deterministic=True)).scalar()
    predicted_labels = {
        "model": F.col(prediction_column),
        "baseline": F.col("commonest"),
    }
    class_counts = (
        predictions.withColumn("commonest", majority_class)
        .groupBy(label_column)
        .agg(
            F.count("*").alias("n"),
            *[
                F.count_if(predicted == F.col(label_column)).alias(name)
                for name, predicted in predicted_labels.items()
            ],
        )
    )
    class_counts.agg(
        F.sum("n").alias("n_test"),
        *[
            (F.sum(name) / F.sum("n")).alias(f"{name}_accuracy")
            for name in predicted_labels
        ],
        *[
            F.avg(F.col(name) / F.col("n")).alias(f"{name}_mean_recall")
            for name in predicted_labels
        ],
    ).write.json(f"{folder}/quality")


def mean_subquery(df: DataFrame, column: str) -> Column:
    """Return the mean of a column as a scalar subquery."""
    return df.agg(F.avg(column)).scalar()
