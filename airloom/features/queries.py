"""Feature queries over the input tables in ``data_dir``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.features import (
    air,
    calendar,
    clock_history,
    history,
    hourly,
    targets,
    weather,
)
from airloom.features.weather import Weather
from airloom.operators.frames import named
from airloom.sources import snapshot_files
from airloom.sources.tables import read_documents, read_table


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14 calendar features for each reading, in UTC."""
    return calendar.time_features(read_table(spark, data_dir, "readings"))


def local_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekday features and calendar flags for each reading in its city's time zone."""
    return calendar.local_time_features(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "cities")
    )


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each snapshot's weather, with fallback between observed and forecast values."""
    return _select_snapshot_features(
        spark, data_dir, weather.measured_columns(Weather())
    )


def absent_key_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract weather inputs from each valid snapshot file, with defaults for missing keys."""
    files = read_documents(spark, data_dir, "snapshot_files")
    snapshots = snapshot_files.accepted(snapshot_files.parse_snapshot_files(files))
    inputs = Weather(from_files=True)
    return snapshots.withColumns(weather.measured_columns(inputs)).select(
        "file_id",
        "temp_c",
        "humidity_pct",
        "windspeed_kmh",
        "pressure_hpa",
        "dew_point_c",
        "uv_index",
        "precipitation_mm",
        "rain_mm",
        *named(weather.interaction_inputs(inputs)),
    )


def thermal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heat index, wind chill and apparent temperature delta for each snapshot."""
    return _select_snapshot_features(
        spark, data_dir, weather.thermal_columns(Weather())
    )


def pollutant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each snapshot's pollutant values and health category."""
    return _select_snapshot_features(
        spark, data_dir, air.pollutant_columns(F.col("aqicn"))
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four pollutant-weather interaction features for each snapshot."""
    return _select_snapshot_features(
        spark, data_dir, air.interaction_columns(F.col("aqicn"), Weather())
    )


def diurnal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diurnal variation in temperature, wind and humidity for each snapshot."""
    columns = weather.diurnal_columns(Weather()) | weather.humidity_swing_columns(
        Weather()
    )
    return _select_snapshot_features(spark, data_dir, columns)


def forecast_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each snapshot's seven targets from its AQI and the feed's forecast."""
    return _select_snapshot_features(
        spark, data_dir, targets.target_columns(F.col("aqicn"))
    )


def date_matched_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each snapshot's forecast targets for its city's next two local dates."""
    return targets.date_matched_targets(
        read_table(spark, data_dir, "snapshots"), read_table(spark, data_dir, "cities")
    )


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's 48 latest readings, the state required by the next run."""
    return history.recent_history(read_table(spark, data_dir, "readings"))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-city AQI lags of 1, 3, 6 and 24 non-null values for each reading."""
    return history.lag_features(read_table(spark, data_dir, "readings"))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-city rolling mean, standard deviation and max of preceding AQI values."""
    return history.rolling_features(read_table(spark, data_dir, "readings"))


def change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AQI rates of change for each reading, excluding and including the current row."""
    return history.change_rates(read_table(spark, data_dir, "readings"))


def clock_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the AQI as of 1, 3, 6 and 24 hours before each reading."""
    return clock_history.clock_lag_features(read_table(spark, data_dir, "readings"))


def clock_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling AQI statistics over the 3, 6 and 24 hours before each reading."""
    return clock_history.clock_rolling_features(read_table(spark, data_dir, "readings"))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city and timestamp, return the latest earlier reading stored by that time."""
    return clock_history.point_in_time_features(read_table(spark, data_dir, "readings"))


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's AQI hourly, forward-filling up to 6 hours of each gap."""
    return hourly.hourly_series(read_table(spark, data_dir, "readings"))


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-city sliding windows of 24 consecutive hours, labelled with the next hour's AQI."""
    return hourly.sequence_windows(read_table(spark, data_dir, "readings"))


def _select_snapshot_features(
    spark: SparkSession, data_dir: str, columns: Mapping[str, Column]
) -> DataFrame:
    """Project snapshot features before deduplicating, so only the selected columns are shuffled."""
    snapshots = read_table(spark, data_dir, "snapshots")
    return snapshots.select("snapshot_id", *named(columns)).distinct()
