"""Queries that replay tables from ``data_dir`` through a streaming job and return its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.models.queries import READINGS_CUTOFF
from airloom.models.reading_forecast import ReadingForecaster
from airloom.operators.frames import create_empty_df
from airloom.schemas import READINGS_SCHEMA
from airloom.session import new_shared_path
from airloom.sources.tables import read_documents, read_responses, read_table
from airloom.streaming.arrivals import FirstArrivalDeduplication, LateQuarantine
from airloom.streaming.features import HistoryFeatures, SnapshotFeatures
from airloom.streaming.intake import SnapshotIngestion, SourcePairing
from airloom.streaming.replay import replay
from airloom.streaming.serving import ForecastScoring, HourlyCategories, OnlineStore


def stream_snapshot_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest snapshot files in arbitrary order, keeping one per city and timestamp."""
    job = SnapshotIngestion(spark, new_shared_path(spark, "snapshot-intake"))
    replay(job, read_documents(spark, data_dir, "snapshot_files"))
    return job.snapshots.read().select(
        "city",
        "fetched_at_utc",
        "file_id",
        "n_files",
        "aqicn.aqi",
        "aqicn.pm25_iaqi",
        "openmeteo.current_temp_c",
    )


def stream_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store features for out-of-order snapshots. The result matches a backfill."""
    job = SnapshotFeatures(
        spark,
        new_shared_path(spark, "live-lake"),
        create_empty_df(spark, READINGS_SCHEMA),
    )
    replay(job, read_table(spark, data_dir, "snapshots"))
    return job.lake.store.table.read()


def stream_pair_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair air and weather responses as they arrive, and return both paired and unpaired runs."""
    job = SourcePairing(spark, new_shared_path(spark, "source-pairing"))
    replay(
        job,
        *read_responses(spark, data_dir),
        in_order_of="fetched_at",
        combine=job.answers,
    )
    return job.runs()


def stream_first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by city and timestamp, keeping the first to arrive."""
    job = FirstArrivalDeduplication(spark, new_shared_path(spark, "first-arrivals"))
    replay(job, read_table(spark, data_dir, "readings"), in_order_of="stored_at")
    return job.readings.read().select("city", "ts", "reading_id", "stored_at", "aqi")


def stream_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history features incrementally, keeping each city's last 48 readings in state."""
    job = HistoryFeatures(spark, new_shared_path(spark, "history-features"))
    replay(job, read_table(spark, data_dir, "readings"), in_order_of="ts")
    return job.features.read().select(
        "reading_id",
        "aqi_lag_1h",
        "aqi_lag_24h",
        "aqi_rolling_6h_mean",
        "aqi_rolling_24h_max",
        "aqi_change_rate_6h",
    )


def stream_late_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine readings that arrive over three hours behind their city's latest event time."""
    job = LateQuarantine(spark, new_shared_path(spark, "late-quarantine"))
    replay(job, read_table(spark, data_dir, "readings"), in_order_of="stored_at")
    return job.quarantine.read().select(
        "reading_id", "city", "ts", "newest_ts", "minutes_behind"
    )


def stream_online_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest values per city for online serving."""
    job = OnlineStore(spark, new_shared_path(spark, "online-store"))
    replay(job, read_table(spark, data_dir, "readings"), in_order_of="stored_at")
    return job.newest.read().select(
        "city",
        "reading_id",
        "ts",
        "aqi",
        "aqi_cat_ordinal",
        "pm25_iaqi",
        "temp_c",
        "humidity_pct",
        "windspeed_kmh",
    )


def stream_hourly_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of readings and distinct cities per health category."""
    job = HourlyCategories(spark, new_shared_path(spark, "hourly-categories"))
    replay(job, read_table(spark, data_dir, "readings"), in_order_of="stored_at")
    return job.dashboard()


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on readings before the cutoff, then forecast the next hour for each remaining one."""
    readings_df = read_table(spark, data_dir, "readings")
    is_before_cutoff = F.col("ts") < F.lit(READINGS_CUTOFF)
    model_path = new_shared_path(spark, "reading-forecaster")
    ReadingForecaster.train(readings_df.filter(is_before_cutoff), model_path)
    job = ForecastScoring(spark, new_shared_path(spark, "forecast-scoring"), model_path)
    replay(job, readings_df.filter(~is_before_cutoff), in_order_of="ts")
    return job.forecasts.read()
