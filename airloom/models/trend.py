"""Classify the trend from current conditions, for runs in which the feed provides no forecast."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.features.hourly import city_hour_window
from airloom.features.targets import forecast_trend, forecast_at_position
from airloom.features.weather import Weather, measured_columns
from airloom.functions.clock import hour_number
from airloom.functions.numeric import null_to_zero
from airloom.models import training
from airloom.operators.frames import named
from airloom.operators.joins import salted_left_join
from airloom.session import materialize
from airloom.sources.tables import deduplicate_snapshots

# Lookback windows, as hour offsets, for the averages a snapshot's PM2.5 is compared with.
CONTEXT_HOURS = {"last_6h": (-6, -1), "last_day": (-24, -1), "day_before": (-48, -25)}
# Convergence tolerance. Spark also requires an iteration limit, which is effectively disabled.
TOLERANCE = 1e-6
_UNLIMITED_ITERATIONS = 2**31 - 1


def prepare(snapshots: DataFrame) -> DataFrame:
    """Build the features for each deduplicated snapshot, and its label if it has a forecast."""
    air = F.col("aqicn")
    weather = measured_columns(Weather())
    snapshot_versions = snapshots.select(
        "snapshot_id",
        "city",
        "fetched_at_utc",
        hour_number("fetched_at_utc").alias("hour"),
        training.to_log_aqi(air["pm25_iaqi"]).alias("dust"),
        forecast_trend(forecast_at_position(air, 1), air["pm25_iaqi"]).alias(
            "actual_direction"
        ),
        *[weather[name].alias(name) for name in training.TYPICAL_WEATHER],
    )
    deduplicated = deduplicate_snapshots(snapshot_versions)
    rolling_avgs = {
        name: F.avg("dust").over(city_hour_window().rangeBetween(*bounds))
        for name, bounds in CONTEXT_HOURS.items()
    }
    baselines = (
        deduplicated.groupBy("city", "hour")
        .agg(F.avg("dust").alias("dust"))
        .select("city", "hour", *named(rolling_avgs))
    )
    return salted_left_join(
        deduplicated, baselines, ["hour", "city"], "snapshot_id", snapshot_versions
    ).withColumns(_build_input_columns())


def predict(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Predict the trend direction for each prepared snapshot."""
    predicted_direction = (
        (F.col("prediction") - 1).cast("int").alias("predicted_direction")
    )
    return model.transform(features_df).select(
        "snapshot_id", "actual_direction", predicted_direction
    )


def train(snapshots: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on labelled snapshots before ``cutoff`` and predict those at or after it."""
    examples = materialize(
        prepare(snapshots).dropna(subset=["actual_direction"]), "trend-examples"
    )
    is_train = F.col("fetched_at_utc") < F.lit(cutoff)
    train_df = examples.filter(is_train)

    # Three rows, one per class. Without weights, the minority class would rarely be predicted.
    class_weights = train_df.groupBy("actual_direction").agg(
        (1 / F.count("*")).alias("weight")
    )
    weighted_df = train_df.join(F.broadcast(class_weights), "actual_direction")
    classifier = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=1e-3,
        tol=TOLERANCE,
        maxIter=_UNLIMITED_ITERATIONS,
    )
    model = training.fit_and_save(
        [training.build_assembler(_build_input_columns()), classifier],
        weighted_df.withColumn("label", F.col("actual_direction") + 1),
        folder,
    )
    predictions = predict(model, examples.filter(~is_train))
    training.write_classification_metrics(
        predictions, "actual_direction", "predicted_direction", train_df, folder
    )
    return predictions


def _build_input_columns() -> dict[str, Column]:
    log_pm25 = F.col("dust")
    return {
        "dust_level": null_to_zero(log_pm25),
        "dust_missing": log_pm25.isNull().cast("double"),
        **{
            f"above_{name}": null_to_zero(log_pm25 - F.col(name))
            for name in CONTEXT_HOURS
        },
        **training.build_weather_inputs(),
    }
