"""Estimate current AQI from city, time and weather when the air quality feed is unavailable."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.features.calendar import calendar_columns
from airloom.functions.numeric import null_to_zero
from airloom.models import training
from airloom.operators.frames import named
from airloom.operators.joins import salted_left_join
from airloom.session import materialize
from airloom.sources.tables import deduplicate_readings

_CYCLICAL_FEATURES = ("hour_sin", "hour_cos")
_CALENDAR_FEATURES = ("doy_cos", "is_weekend")
_CONDITION_FEATURES = (*training.TYPICAL_WEATHER, *_CALENDAR_FEATURES)
_INPUTS = (
    "city_level",
    "city_cycle",
    *[f"unusual_{name}" for name in _CONDITION_FEATURES],
)


def prepare(readings: DataFrame, folder: str) -> DataFrame:
    """Build features for each deduplicated reading using the city statistics in ``folder``."""
    return _with_input_columns(
        _select_conditions(readings), _read_cities(readings.sparkSession, folder)
    )


def predict(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Estimate the current AQI for each feature row."""
    predicted_aqi = training.from_log_aqi(F.col("prediction")).alias("predicted_aqi")
    return model.transform(features_df).select(
        "city", "ts", "actual_aqi", predicted_aqi
    )


def train(readings: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on readings before ``cutoff`` and score all readings at or after it.

    One-hot encoding would grow the model with the number of cities. Each city is instead encoded
    by summary statistics of its training rows, saved with the model as the ``cities`` table.
    """
    conditions_df = materialize(_select_conditions(readings), "nowcast-rows")
    is_test = F.col("ts") >= F.lit(cutoff)
    is_train = ~is_test & F.col("label").isNotNull()
    conditions_df.filter(is_train).groupBy("city").agg(
        F.avg("label").alias("usual_level"),
        *[F.avg(name).alias(f"usual_{name}") for name in _CONDITION_FEATURES],
        *[
            F.covar_pop("label", name).alias(f"swing_{name}")
            for name in _CYCLICAL_FEATURES
        ],
    ).write.parquet(f"{folder}/cities")

    features_df = _with_input_columns(
        conditions_df, _read_cities(readings.sparkSession, folder)
    )
    stages = [training.build_assembler(_INPUTS), training.build_ridge_regression()]
    model = training.fit_and_save(stages, features_df.filter(is_train), folder)
    predictions = predict(model, features_df.filter(is_test))
    baseline = training.mean_subquery(conditions_df.filter(is_train), "actual_aqi")
    training.write_regression_metrics(predictions, baseline, folder)
    return predictions


def _select_conditions(readings: DataFrame) -> DataFrame:
    calendar = calendar_columns("ts")
    return deduplicate_readings(readings).select(
        "city",
        "ts",
        F.col("aqi").alias("actual_aqi"),
        training.to_log_aqi(F.col("aqi")).alias("label"),
        *named(training.build_weather_inputs()),
        *[
            calendar[name].alias(name)
            for name in (*_CYCLICAL_FEATURES, *_CALENDAR_FEATURES)
        ],
    )


def _read_cities(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/cities")


def _with_input_columns(conditions_df: DataFrame, city_stats: DataFrame) -> DataFrame:
    """Add city encodings and deviations from city means. Unseen cities get the average level."""
    average_level = city_stats.agg(F.avg("usual_level")).first()[0]
    input_columns = {
        "city_level": F.coalesce("usual_level", F.lit(average_level)),
        "city_cycle": null_to_zero(
            sum(F.col(name) * F.col(f"swing_{name}") for name in _CYCLICAL_FEATURES)
        ),
    }
    for name in _CONDITION_FEATURES:
        input_columns[f"unusual_{name}"] = null_to_zero(
            F.col(name) - F.col(f"usual_{name}")
        )
    return salted_left_join(
        conditions_df, city_stats, ["city"], spread_by="ts"
    ).withColumns(input_columns)
