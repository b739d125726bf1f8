"""Forecast a city's AQI for the next six hours from a 24-hour lookback window.

The model is a linear map from the input sequence to each horizon, which is a strong baseline
for such tasks (Zeng et al., "Are Transformers Effective for Time Series Forecasting?", 2023).
MLlib would need two passes over the examples for each horizon. Instead, each task accumulates the
normal equations for all six at once, and only a few thousand sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.errors import MissingInputError
from airloom.features.hourly import SEQUENCE_HOURS, city_hour_window, compute_hourly_aqi
from airloom.functions.air_quality import clip_aqi
from airloom.functions.clock import start_of_hour
from airloom.models import training
from airloom.operators.frames import create_literal_df
from airloom.schemas import DOUBLES, INT, record
from airloom.session import materialize

HORIZONS = (1, 2, 3, 4, 5, 6)

# Maps each horizon to its intercept followed by one weight per lag, starting at lag 0.
Model = dict[int, list[float]]

_STEP_COLUMNS = [f"step_{lag}" for lag in range(SEQUENCE_HOURS)]
_WEIGHTS_SCHEMA = record(horizon_hours=INT, weights=DOUBLES)


def prepare(readings: DataFrame) -> DataFrame:
    """Build the input sequence for each city and forecast origin, with labels where available.

    Missing hours in a sequence are imputed with the AQI at the origin.
    """
    sequence_window = city_hour_window().rangeBetween(1 - SEQUENCE_HOURS, max(HORIZONS))
    aqi_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour", "aqi")).over(sequence_window)
    )

    def aqi_at_offset(hours: int) -> Column:
        return F.try_element_at("by_hour", F.col("hour") + hours)

    lags = {
        name: clip_aqi(F.coalesce(aqi_at_offset(-lag), "aqi"))
        for lag, name in enumerate(_STEP_COLUMNS)
    }
    return (
        compute_hourly_aqi(readings)
        .withColumn("by_hour", aqi_by_hour)
        .withColumns(
            lags | {f"aqi_in_{hours}h": aqi_at_offset(hours) for hours in HORIZONS}
        )
        .drop("by_hour", "n_readings")
    )


def predict(model: Model, features_df: DataFrame) -> DataFrame:
    """Predict AQI at every horizon for each forecast origin."""
    horizons = [
        F.struct(
            F.lit(hours).alias("horizon_hours"),
            F.col(f"aqi_in_{hours}h").alias("actual_aqi"),
            F.lit(weights).alias("weights"),
        )
        for hours, weights in model.items()
    ]
    terms = [
        F.get("weights", i) * F.col(name)
        for i, name in enumerate(_STEP_COLUMNS, start=1)
    ]
    return (
        features_df.select("*", F.inline(F.array(*horizons)))
        .withColumn("forecast", sum(terms, F.get("weights", 0)))
        .select(
            "city",
            start_of_hour(F.col("hour")).alias("origin_hour"),
            "horizon_hours",
            "actual_aqi",
            clip_aqi(F.col("forecast")).alias("predicted_aqi"),
        )
    )


def train(readings: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on labels before ``cutoff`` and score labeled horizons of origins at or after it."""
    spark = readings.sparkSession
    origins = materialize(prepare(readings), "sequence-origins")

    def is_before_cutoff(hours_ahead: int) -> Column:
        return start_of_hour(F.col("hour") + hours_ahead) < F.lit(cutoff)

    labels = [
        F.when(is_before_cutoff(hours), clip_aqi(F.col(f"aqi_in_{hours}h"))).alias(
            f"label_{hours}h"
        )
        for hours in HORIZONS
    ]
    train_df = origins.filter(is_before_cutoff(0))
    model = _fit(train_df.select(F.lit(1.0).alias("constant"), *_STEP_COLUMNS, *labels))
    weight_rows = [
        {"horizon_hours": hours, "weights": weights} for hours, weights in model.items()
    ]
    create_literal_df(spark, weight_rows, _WEIGHTS_SCHEMA).write.parquet(
        f"{folder}/model"
    )

    forecasts = predict(load_model(spark, folder), origins.filter(~is_before_cutoff(0)))
    predictions = forecasts.filter(F.col("actual_aqi").isNotNull())
    training.write_regression_metrics(
        predictions,
        training.mean_subquery(train_df, "aqi"),
        folder,
        by=["horizon_hours"],
    )
    return predictions


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the model that :func:`train` saved in ``folder``."""
    return dict(spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{folder}/model").collect())


def _fit(examples: DataFrame) -> Model:
    """Fit least squares for each label (the last six columns), skipping rows where it is null."""
    n_features = 1 + SEQUENCE_HOURS
    n_horizons = len(HORIZONS)

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrices = np.zeros((n_horizons, n_features + 1, n_features + 1))
        for batch in batches:
            values = np.column_stack(
                [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            )
            for horizon_idx, labels in enumerate(values[:, n_features:].T):
                labeled_rows = np.column_stack([values[:, :n_features], labels])[
                    ~np.isnan(labels)
                ]
                gram_matrices[horizon_idx] += labeled_rows.T @ labeled_rows
        yield pa.record_batch(
            {"cell": np.arange(gram_matrices.size), "total": gram_matrices.ravel()}
        )

    partial_sums = examples.mapInArrow(compute_gram_matrices, "cell long, total double")
    totals = [
        total
        for _, total in sorted(partial_sums.groupBy("cell").sum("total").collect())
    ]
    if not any(totals):
        raise MissingInputError("There are no training examples before the cutoff.")
    return {
        hours: np.linalg.lstsq(
            gram[:n_features, :n_features], gram[:n_features, n_features], rcond=1e-12
        )[0].tolist()
        for hours, gram in zip(
            HORIZONS, np.reshape(totals, (n_horizons, n_features + 1, -1)), strict=True
        )
    }
