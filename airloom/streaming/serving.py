"""Streaming jobs that maintain serving tables for applications and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.air_quality import category_or_unknown
from airloom.functions.clock import hour_number, start_of_hour
from airloom.models.reading_forecast import (
    FORECAST_SCHEMA,
    READING_COLUMNS,
    ReadingForecaster,
)
from airloom.operators.ranking import latest
from airloom.schemas import (
    DOUBLE,
    INT,
    LONG,
    READINGS_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
    get_field_types,
)
from airloom.session import cached
from airloom.sources.tables import READING_VERSION, clean_readings
from airloom.streaming.job import StreamJob

_SERVED_READING_SCHEMA = record(**get_field_types(READINGS_SCHEMA), aqi_cat_ordinal=INT)
_GROUP_KEY_TYPES = {"hour_start": TIMESTAMP, "category": INT}
_GROUP_CITY_SCHEMA = record(**_GROUP_KEY_TYPES, city=STRING)
_GROUP_TOTALS_SCHEMA = record(
    **_GROUP_KEY_TYPES, n_readings=LONG, n_cities=LONG, sum_aqi=DOUBLE, max_aqi=DOUBLE
)


class OnlineStore(StreamJob):
    """Maintain the latest reading per city for online serving, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.newest = self.table("newest", _SERVED_READING_SCHEMA, ["city"])

    def process(self, batch_df: DataFrame, name: str) -> None:
        """Upsert each city's row when a newer reading or a revision of the current one arrives."""
        candidates_df = (
            clean_readings(batch_df)
            .withColumn("aqi_cat_ordinal", category_or_unknown(F.col("aqi")))
            .unionByName(self.newest.read())
        )
        self.newest.replace(
            latest(candidates_df, ["city"], ["ts", *READING_VERSION]), name
        )


class HourlyCategories(StreamJob):
    """Count readings and distinct cities per hour and health category, including late data."""

    reads = ("city", "ts", "aqi")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.totals = self.table("totals", _GROUP_TOTALS_SCHEMA, list(_GROUP_KEY_TYPES))
        self.counted = self.table(
            "counted", _GROUP_CITY_SCHEMA, _GROUP_CITY_SCHEMA.names, "hour_start"
        )

    def process(self, batch_df: DataFrame, name: str) -> None:
        """Merge the batch into the totals, counting each city once per hour and category."""
        readings_df = clean_readings(batch_df).withColumns(
            {
                "hour_start": start_of_hour(hour_number("ts")),
                "category": category_or_unknown(F.col("aqi")),
            }
        )
        city_totals_df = readings_df.groupBy(*_GROUP_CITY_SCHEMA.names).agg(
            F.count("*").alias("n_readings"),
            F.sum("aqi").alias("sum_aqi"),
            F.max("aqi").alias("max_aqi"),
        )
        seen_cities_df = self.counted.read(self.counted.dates_of(readings_df))
        increments_df = city_totals_df.join(
            seen_cities_df.withColumn("n_cities", F.lit(0)),
            _GROUP_CITY_SCHEMA.names,
            "left",
        ).fillna({"n_cities": 1})
        with cached(increments_df):
            self.totals.merge(increments_df, _merge_partial_aggregates, name)
            self.counted.append(increments_df.filter(F.col("n_cities") == 1), name)

    def dashboard(self) -> DataFrame:
        """Return the current counts and the mean and maximum AQI per hour and category."""
        mean_aqi = (F.col("sum_aqi") / F.col("n_readings")).alias("mean_aqi")
        return self.totals.read().select(
            *_GROUP_KEY_TYPES, "n_readings", "n_cities", mean_aqi, "max_aqi"
        )


class ForecastScoring(StreamJob):
    """Score each incoming reading with a saved model to forecast the next hour."""

    reads = READING_COLUMNS

    def __init__(self, spark: SparkSession, folder: str, model_path: str) -> None:
        super().__init__(spark, folder)
        self.forecaster = ReadingForecaster.load(model_path)
        self.forecasts = self.table("forecasts", FORECAST_SCHEMA, ["reading_id"])

    def process(self, batch_df: DataFrame, name: str) -> None:
        """Score the batch and append its forecasts."""
        self.forecasts.append(self.forecaster.forecast(batch_df), name)


def _merge_partial_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_GROUP_KEY_TYPES).agg(
        *[F.sum(name).alias(name) for name in ("n_readings", "n_cities", "sum_aqi")],
        F.max("max_aqi").alias("max_aqi"),
    )
