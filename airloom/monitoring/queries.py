"""Monitoring queries over the input tables in ``data_dir``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airloom.monitoring import collection, distributions, files, runs, snapshots
from airloom.sources.feature_files import daily_files
from airloom.sources.tables import read_documents, read_table

RECENT_FROM = datetime(2025, 3, 9, tzinfo=UTC)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest conditions with per-city and total row counts."""
    return runs.run_summary(read_table(spark, data_dir, "snapshots"))


def run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, duration and upload status of every run in the collectors' logs."""
    return runs.run_results(read_table(spark, data_dir, "run_log"))


def stage_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate, failing collector count and top error per day and stage."""
    return runs.stage_failure_rates(read_table(spark, data_dir, "run_log"))


def store_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each collector's backup: file count, restorable rows and latest file."""
    return files.store_status(read_documents(spark, data_dir, "feature_files"))


def feature_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each daily and backup file by validation status."""
    return files.feature_file_audit(read_documents(spark, data_dir, "feature_files"))


def backup_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that differ between the daily files and their backups."""
    return files.backup_reconcile(read_documents(spark, data_dir, "feature_files"))


def store_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the store type of each column in the daily files and count failed conversions."""
    return files.store_type_inference(
        daily_files(read_documents(spark, data_dir, "feature_files"))
    )


def snapshot_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshot quality issues that would produce null or distorted features."""
    return snapshots.flag_quality_issues(read_table(spark, data_dir, "snapshots"))


def snapshot_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each key in the snapshot files is absent, null, zero or text."""
    return snapshots.profile_keys(read_documents(spark, data_dir, "snapshot_files"))


def station_city_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each city's reporting stations and flag those that appear to be located elsewhere."""
    return snapshots.station_city_mismatch(read_table(spark, data_dir, "snapshots"))


def source_weather_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare temperature, humidity and pressure between each city's two feeds."""
    return snapshots.source_weather_agreement(read_table(spark, data_dir, "snapshots"))


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's hourly readings, including cities that have stopped reporting."""
    return collection.collection_gaps(read_table(spark, data_dir, "readings"))


def lag_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the actual age, in hours, of each city's row-based lag features."""
    return collection.lag_staleness(read_table(spark, data_dir, "readings"))


def index_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's readings whose AQI or dominant pollutant contradicts the sub-indices."""
    return collection.index_consistency(read_table(spark, data_dir, "readings"))


def stuck_sensor_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks in which the air quality feed repeated the same values for a city."""
    return collection.stuck_sensor_spells(read_table(spark, data_dir, "readings"))


def approx_store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of cities, city-hours and keys per day, per month and overall."""
    return collection.approx_store_coverage(read_table(spark, data_dir, "readings"))


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range, mean, standard deviation and median of every measured feature."""
    return distributions.feature_statistics(read_table(spark, data_dir, "readings"))


def feature_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = RECENT_FROM
) -> DataFrame:
    """Measure drift in each city's model inputs between the periods before and since the cutoff."""
    return distributions.feature_drift(read_table(spark, data_dir, "readings"), cutoff)


def approx_aqi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's monthly median, 90th and 99th percentile AQI."""
    return distributions.approx_aqi_quantiles(read_table(spark, data_dir, "readings"))
