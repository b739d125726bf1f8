"""Forecast a city's next-hour AQI from calendar, weather, pollutant and lag features."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.features.calendar import cyclical_encoding_columns
from airloom.features.hourly import compute_hourly_aqi, value_at_hour_offset
from airloom.functions.air_quality import clip_aqi
from airloom.functions.clock import start_of_hour
from airloom.functions.numeric import null_to_zero
from airloom.models import training
from airloom.operators.frames import named
from airloom.session import materialize

LAG_HOURS = (1, 2, 3, 24)


def prepare(readings: DataFrame) -> DataFrame:
    """Build features for each city and hour, with the label where available."""
    return (
        compute_hourly_aqi(readings, "pm25_iaqi", *training.TYPICAL_WEATHER)
        .withColumn("index", clip_aqi(F.col("aqi")))
        .select(
            "city",
            start_of_hour(F.col("hour")).alias("hour_start"),
            start_of_hour(F.col("hour") + 1).alias("outcome_start"),
            F.col("aqi").alias("current_aqi"),
            value_at_hour_offset("aqi", 1).alias("actual_aqi"),
            *named(_build_input_columns()),
        )
    )


def predict(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Predict the next hour's AQI for each feature row."""
    predicted_aqi = clip_aqi(F.col("prediction")).alias("predicted_aqi")
    return model.transform(features_df).select(
        "city", "hour_start", "current_aqi", "actual_aqi", predicted_aqi
    )


def train(readings: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on rows whose label hour starts before ``cutoff`` and score rows at or after it."""
    examples = materialize(
        prepare(readings).dropna(subset=["actual_aqi"]), "next-hour-examples"
    )
    train_df = examples.filter(F.col("outcome_start") < F.lit(cutoff))
    model = training.fit_and_save(
        [
            training.build_assembler(_build_input_columns()),
            training.build_ridge_regression(),
        ],
        train_df.withColumn("label", clip_aqi(F.col("actual_aqi"))),
        folder,
    )
    predictions = predict(model, examples.filter(F.col("hour_start") >= F.lit(cutoff)))
    training.write_regression_metrics(
        predictions, training.mean_subquery(train_df, "actual_aqi"), folder
    )
    return predictions


def _build_input_columns() -> dict[str, Column]:
    lags = {
        f"index_{lag}h_ago": value_at_hour_offset("index", -lag) for lag in LAG_HOURS
    }
    return {
        "index": F.col("index"),
        "fine_dust": F.coalesce("pm25_iaqi", "index"),
        **{name: F.coalesce(lag, "index") for name, lag in lags.items()},
        "step_yesterday": null_to_zero(
            value_at_hour_offset("index", -23) - value_at_hour_offset("index", -24)
        ),
        **training.build_weather_inputs(),
        **cyclical_encoding_columns("hour", F.col("hour") % 24, 24),
    }
