"""Ingestion queries over the input tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.plans import loading
from airloom.session import new_shared_path
from airloom.sources import feature_files, responses, snapshot_files, snapshot_lists
from airloom.sources.tables import read_documents, read_responses, read_table


def air_payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid air quality responses into typed records."""
    return responses.extract_air_records(
        read_documents(spark, data_dir, "air_responses")
    )


def weather_payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid weather responses into current, local-hour and first-day values."""
    return responses.extract_weather_records(
        read_documents(spark, data_dir, "weather_responses"),
        read_table(spark, data_dir, "cities"),
    ).drop("daily")


def response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid responses to separate tables and return the quarantined rows."""
    output_dir = new_shared_path(spark, "responses")
    quarantine = loading.load_responses(
        *read_responses(spark, data_dir), output_dir
    ).quarantine
    return quarantine.read().select(
        "run_id", "source", "city", "http_status", "reason", "message"
    )


def pair_sources_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest valid air quality and weather responses for each city and hour."""
    return responses.join_responses_by_hour(*read_responses(spark, data_dir))


def hourly_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weather forecast per city and hour, from the latest response covering it."""
    return responses.extract_hourly_forecasts(
        read_documents(spark, data_dir, "weather_responses")
    )


def daily_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each snapshot's daily weather arrays into one row per day."""
    return snapshot_lists.explode_daily_weather(
        read_table(spark, data_dir, "snapshots")
    )


def air_forecast_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each snapshot's three pollutant forecasts into one row per entry."""
    return snapshot_lists.explode_air_forecasts(
        read_table(spark, data_dir, "snapshots")
    )


def snapshot_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshot files into the typed or quarantine table and report each file's status."""
    files = read_documents(spark, data_dir, "snapshot_files")
    snapshot_table, quarantine = loading.load_snapshot_files(
        files, new_shared_path(spark, "snapshot-scan")
    )
    accepted = snapshot_table.read().select(
        "file_id",
        F.lit(snapshot_files.OK).alias("status"),
        "city",
        "fetched_at_utc",
        "latitude",
        "aqicn.station",
        "aqicn.aqi",
        "openmeteo.current_temp_c",
        F.array_size("aqicn.forecast_pm25").alias("forecast_days"),
        F.array_size("openmeteo.hourly_temps").alias("hourly_entries"),
    )
    rejected = quarantine.read().select("file_id", "status")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def schema_drift_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily files with differing schemas into one typed table, quarantining invalid lines."""
    files = feature_files.daily_files(read_documents(spark, data_dir, "feature_files"))
    return loading.load_daily_files(
        files, new_shared_path(spark, "daily-lines")
    ).accepted.read()
