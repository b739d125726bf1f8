"""Forecast a city's next-day AQI health category.

The categories are ordered AQI ranges, so the model predicts the next day's mean AQI and maps it
to a category. This also handles categories with few training examples.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airloom.functions.air_quality import category
from airloom.functions.clock import utc_date
from airloom.functions.numeric import null_to_zero, round_half_up
from airloom.models import training
from airloom.operators.frames import named
from airloom.session import materialize
from airloom.sources.tables import get_readings_with_aqi


def prepare(readings: DataFrame) -> DataFrame:
    """Build features for each city and UTC date, with the label where available."""
    next_day_aqi = F.max("mean_aqi").over(_day_range_window(1, 1)).alias("tomorrow")
    return (
        get_readings_with_aqi(readings)
        .groupBy("city", utc_date("ts").alias("dt"))
        .agg(
            round_half_up(F.avg("aqi"), 6).alias("mean_aqi"),
            F.max_by("aqi", "ts").alias("closing_aqi"),
            *[F.avg(name).alias(name) for name in training.TYPICAL_WEATHER],
        )
        .select("city", "dt", next_day_aqi, *named(_build_input_columns()))
        .withColumn("actual_category", category(F.col("tomorrow")))
    )


def predict(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Predict the next day's category for each feature row."""
    predicted_category = category(training.from_log_aqi(F.col("prediction"))).alias(
        "predicted_category"
    )
    return model.transform(features_df).select(
        "city", "dt", "actual_category", predicted_category
    )


def train(readings: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Train on days whose label date is before ``cutoff`` and score days on or after it."""
    examples = materialize(
        prepare(readings).dropna(subset=["tomorrow"]), "next-day-examples"
    )
    train_df = examples.filter(F.date_add("dt", 1) < F.lit(cutoff))
    model = training.fit_and_save(
        [
            training.build_assembler(_build_input_columns()),
            training.build_ridge_regression(),
        ],
        train_df.withColumn("label", training.to_log_aqi(F.col("tomorrow"))),
        folder,
    )
    predictions = predict(model, examples.filter(F.col("dt") >= F.lit(cutoff)))
    training.write_classification_metrics(
        predictions, "actual_category", "predicted_category", train_df, folder
    )
    return predictions


def _build_input_columns() -> dict[str, Column]:
    log_mean_aqi = training.to_log_aqi(F.col("mean_aqi"))
    log_closing_aqi = training.to_log_aqi(F.col("closing_aqi"))
    return {
        "level": log_mean_aqi,
        "closing": log_closing_aqi,
        "closing_change": null_to_zero(
            log_closing_aqi - F.max(log_closing_aqi).over(_day_range_window(-1, -1))
        ),
        "level_7d": F.avg(log_mean_aqi).over(_day_range_window(-6, 0)),
        "level_28d": F.avg(log_mean_aqi).over(_day_range_window(-27, 0)),
        **training.build_weather_inputs(),
    }


def _day_range_window(first: int, last: int) -> WindowSpec:
    return (
        Window.partitionBy("city").orderBy(F.unix_date("dt")).rangeBetween(first, last)
    )
