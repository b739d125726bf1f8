"""Forecast next-hour AQI from a single reading, allowing stateless stream scoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.features.calendar import cyclical_encoding_columns
from airloom.functions.air_quality import clip_aqi
from airloom.functions.clock import hour_number, hour_of_day, start_of_hour
from airloom.models import training
from airloom.operators.frames import named
from airloom.operators.joins import salted_left_join
from airloom.schemas import DOUBLE, LONG, STRING, TIMESTAMP, record
from airloom.session import cached
from airloom.sources.tables import clean_readings

READING_COLUMNS = (
    "reading_id",
    "city",
    "ts",
    "aqi",
    "pm25_iaqi",
    *training.TYPICAL_WEATHER,
)
FORECAST_SCHEMA = record(
    reading_id=LONG,
    city=STRING,
    ts=TIMESTAMP,
    forecast_hour=TIMESTAMP,
    predicted_aqi=DOUBLE,
)


@dataclass(frozen=True)
class ReadingForecaster:
    """A saved model that predicts a city's mean AQI in the next clock hour from one reading."""

    model: PipelineModel

    @classmethod
    def train(cls, readings: DataFrame, folder: str) -> ReadingForecaster:
        """Train on features and labels derived from ``readings`` and save the model."""
        aqi_readings = _select_readings_with_aqi(readings)
        labels_df = aqi_readings.groupBy("city", (F.col("hour") - 1).alias("hour")).agg(
            clip_aqi(F.avg("aqi")).alias("label")
        )
        input_columns = _build_input_columns()
        examples = (
            salted_left_join(
                aqi_readings, labels_df, ["hour", "city"], spread_by="reading_id"
            )
            .filter(F.col("label").isNotNull())
            .select("label", *named(input_columns))
        )
        with cached(examples):
            stages = [
                training.build_assembler(input_columns),
                training.build_ridge_regression(),
            ]
            return cls(training.fit_and_save(stages, examples, folder))

    @classmethod
    def load(cls, folder: str) -> ReadingForecaster:
        """Load the model that :meth:`train` saved in ``folder``."""
        return cls(training.load_model(folder))

    def forecast(self, readings: DataFrame) -> DataFrame:
        """Return one forecast per reading with a non-null AQI, for batch or streaming input."""
        return self.model.transform(
            _select_readings_with_aqi(readings).withColumns(_build_input_columns())
        ).select(
            "reading_id",
            "city",
            "ts",
            start_of_hour(F.col("hour") + 1).alias("forecast_hour"),
            clip_aqi(F.col("prediction")).alias("predicted_aqi"),
        )


def _select_readings_with_aqi(readings: DataFrame) -> DataFrame:
    aqi_readings = clean_readings(readings).filter(F.col("aqi").isNotNull())
    return aqi_readings.withColumn("hour", hour_number("ts"))


def _build_input_columns() -> dict[str, Column]:
    clipped_aqi = clip_aqi(F.col("aqi"))
    return {
        "index": clipped_aqi,
        "fine_dust": F.coalesce("pm25_iaqi", clipped_aqi),
        **training.build_weather_inputs(),
        **cyclical_encoding_columns("hour", hour_of_day("ts"), 24),
    }
