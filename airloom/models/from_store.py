"""Train on a feature view and forecast the next hour from the feature store's latest rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.air_quality import category, clip_aqi
from airloom.functions.clock import hour_number, start_of_hour
from airloom.functions.numeric import null_to_zero
from airloom.models import training
from airloom.operators.frames import named
from airloom.operators.joins import salted_left_join
from airloom.session import materialize
from airloom.storage.feature_store import FeatureStore, FeatureView
from airloom.storage.table import Table

# Imputed when a row has neither a current nor a historical AQI value.
_TYPICAL_AQI = 75.0
_AQI_COLUMNS = (
    "aqi",
    "pm25_iaqi",
    "aqi_lag_1h",
    "aqi_lag_3h",
    "aqi_lag_24h",
    "aqi_rolling_6h_mean",
    "aqi_rolling_24h_mean",
    "pm10_iaqi",
)
_INTERACTIONS = (
    "pollution_accumulation_idx",
    "ventilation_idx",
    "humidity_pm25_interaction",
)


def train(view: FeatureView, cutoff: datetime, folder: str) -> DataFrame:
    """Train on rows whose next hour starts before ``cutoff`` and score rows at or after it.

    The label is the city's first AQI in the next clock hour. Only the row's own stored
    features are used, and nulls are imputed from the same row or with constants.
    """
    features_df = view.examples().withColumn("next_hour", hour_number("timestamp") + 1)
    # Rows that were seeded or restored from measurements alone have no targets.
    label = F.coalesce("target_aqi_current", "aqi")
    labels_df = (
        features_df.filter(F.col("aqi").isNotNull())
        .groupBy("city", hour_number("timestamp").alias("next_hour"))
        .agg(F.min_by(label, "timestamp").alias("actual_aqi"))
    )
    output_columns = ["city", "timestamp", "aqi", "aqi_lag_24h", "actual_aqi"]
    examples = materialize(
        salted_left_join(
            features_df, labels_df, ["next_hour", "city"], spread_by="timestamp"
        )
        .filter(F.col("actual_aqi").isNotNull())
        .select(*output_columns, "next_hour", *named(_build_input_columns())),
        "view-examples",
    )
    train_df = examples.filter(start_of_hour(F.col("next_hour")) < F.lit(cutoff))
    model = training.fit_and_save(
        [
            training.build_assembler(_build_input_columns()),
            training.build_ridge_regression(),
        ],
        train_df.withColumn("label", clip_aqi(F.col("actual_aqi"))),
        folder,
    )
    test_df = examples.filter(F.col("timestamp") >= F.lit(cutoff))
    predictions = _predict_aqi(model, test_df).select(*output_columns, "predicted_aqi")
    training.write_regression_metrics(
        predictions, training.mean_subquery(train_df, "actual_aqi"), folder
    )
    return predictions


def forecast(store: FeatureStore, model_folder: str, path: str) -> Table:
    """Score each city's latest row, regardless of age, and upsert the forecasts at ``path``."""
    features_df = store.newest_rows().withColumns(_build_input_columns())
    forecasts = _predict_aqi(training.load_model(model_folder), features_df).select(
        "city",
        "timestamp",
        "aqi",
        "aqi_lag_1h",
        "aqi_rolling_24h_mean",
        start_of_hour(hour_number("timestamp") + 1).alias("forecast_hour"),
        "predicted_aqi",
        category(F.col("predicted_aqi")).alias("predicted_category"),
    )
    table = Table(
        store.spark, path, forecasts.schema, ["forecast_hour", "city"], "forecast_hour"
    )
    table.upsert(materialize(forecasts, "forecasts"))
    return table


def _predict_aqi(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    return model.transform(features_df).withColumn(
        "predicted_aqi", clip_aqi(F.col("prediction"))
    )


def _build_input_columns() -> dict[str, Column]:
    fallback_aqi = F.coalesce(*_AQI_COLUMNS, F.lit(_TYPICAL_AQI))
    aqi_features = {
        name: clip_aqi(F.coalesce(name, fallback_aqi)) for name in _AQI_COLUMNS
    }
    recent_aqi = F.array(
        aqi_features["aqi"], aqi_features["pm25_iaqi"], aqi_features["aqi_lag_1h"]
    )
    input_columns = {
        **aqi_features,
        # The median of three values is robust to a single outlier.
        "middle_index": F.get(F.sort_array(recent_aqi), 1),
        **{
            name: training.to_log_aqi(null_to_zero(F.col(name)))
            for name in _INTERACTIONS
        },
        **{name: null_to_zero(F.col(name)) for name in ("hour_sin", "hour_cos")},
        **training.build_weather_inputs(),
    }
    return {f"input_{name}": value for name, value in input_columns.items()}
