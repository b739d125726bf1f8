"""Batch jobs exposed as queries. Each runs on the tables in ``data_dir`` and reports its output.

Each query writes to a new directory under ``spark.checkpoint.dir``. To persist a lake across runs,
call the job functions with a :class:`~airloom.plans.lake.Lake`, or use the command line.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom import catalog
from airloom.features import history, labels
from airloom.features.rows import SOURCE_ID
from airloom.operators.frames import create_empty_df
from airloom.operators.ranking import first_row_per_key
from airloom.operators.slicing import assign_time_slice
from airloom.plans import (
    archive,
    computing,
    hourly,
    landing,
    repair,
    restoring,
    resuming,
    storing,
)
from airloom.plans.labelling import write_labels
from airloom.plans.lake import Lake
from airloom.plans.upkeep import compute_city_totals, trim_log
from airloom.schemas import READINGS_SCHEMA
from airloom.session import new_shared_path
from airloom.sources.feature_files import backup_files, daily_files
from airloom.sources.tables import read_documents, read_responses, read_table
from airloom.storage.feature_store import FeatureStore

HISTORY_LOADS = 3
# Default cutoff: the store's initial load contains the snapshots fetched before this timestamp.
FIRST_PUBLISHED_AT = datetime(2025, 3, 17, tzinfo=UTC)


def hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing, compute and store stages for all cities, and report each run's outcome."""
    lake = Lake.fresh(spark, "hourly-run")
    cities, readings, *responses = (
        read_table(spark, data_dir, name)
        for name in ("cities", "readings", "air_responses", "weather_responses")
    )
    hourly.run_hourly(lake, *read_responses(spark, data_dir), cities, readings)
    return hourly.get_run_outcomes(lake, *responses).select(
        "run_id",
        "city",
        "timestamp",
        "status",
        "aqi",
        "pm25_iaqi",
        "aqi_change_rate_1h",
        "target_trend_direction",
    )


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1 only: write each complete run as a JSON snapshot, and return the snapshots."""
    lake = Lake.fresh(spark, "landing")
    landing.land(
        lake, *read_responses(spark, data_dir), read_table(spark, data_dir, "cities")
    )
    return lake.snapshots.read().select(
        "run_id",
        "city",
        "fetched_at_utc",
        "latitude",
        "longitude",
        "aqicn.station",
        "aqicn.aqi",
        F.array_size("aqicn.forecast_pm25").alias("forecast_days"),
        "openmeteo.current_temp_c",
        "openmeteo.hourly_temp_c",
        "openmeteo.hourly_temps",
    )


def compute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 2 only: compute features from landed snapshot files and append to the history."""
    lake = Lake.fresh(spark, "computing")
    files = read_documents(spark, data_dir, "snapshot_files")
    computing.compute_files(lake, files, read_table(spark, data_dir, "readings"))
    return lake.history.read().select(
        "city",
        "timestamp",
        F.col(SOURCE_ID).alias("file_id"),
        "hour",
        "aqi",
        "temp_c",
        "aqi_lag_1h",
        "aqi_lag_24h",
        "aqi_rolling_24h_max",
        "aqi_change_rate_1h",
    )


def store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 3 only: upsert the daily files into a store seeded with the readings."""
    lake = Lake.fresh(spark, "storing")
    storing.seed_store(lake, read_table(spark, data_dir, "readings"))
    files = daily_files(read_documents(spark, data_dir, "feature_files"))
    return storing.store_files(lake, files).select(
        "city",
        "timestamp",
        "aqi",
        "pm25_iaqi",
        "temp_c",
        "uv_index",
        "dominant_poll",
        "action",
    )


def replay_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 2 on demand: compute the feature row for each city's latest snapshot."""
    lake = Lake.fresh(spark, "replay")
    computing.replay_latest(
        lake,
        read_table(spark, data_dir, "snapshots"),
        read_table(spark, data_dir, "readings"),
    )
    return lake.history.read().select(
        "city",
        "timestamp",
        "aqi",
        "pm25_iaqi",
        "temp_c",
        "hour",
        "hour_sin",
        "is_peak_hour",
        "season",
        "aqi_change_rate_1h",
        "pollution_accumulation_idx",
        "target_trend_direction",
    )


def store_latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 3 on demand: store the last valid line of each collector's latest daily file."""
    files = daily_files(read_table(spark, data_dir, "feature_files"))
    return storing.store_last_lines(Lake.fresh(spark, "last-lines"), files).select(
        "collector_id",
        "file_name",
        "timestamp",
        "city",
        "aqi",
        "pm25_iaqi",
        "temp_c",
        "feature_count",
    )


def resume_unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the runs that landed a snapshot but never stored it, and report each outcome."""
    log, files, readings = (
        read_table(spark, data_dir, name)
        for name in ("run_log", "snapshot_files", "readings")
    )
    return resuming.resume(Lake.fresh(spark, "resuming"), log, files, readings)


def feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature store from the snapshot archive, and return all 68 columns."""
    return _build_backfilled_lake(spark, data_dir).store.table.read()


def training_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the training view over a backfilled store, and return features with their labels."""
    examples = _build_backfilled_lake(spark, data_dir).store.view().examples()
    return examples.select(
        "city",
        "timestamp",
        "hour",
        "temp_c",
        "humidity_pct",
        "pm25_iaqi",
        "aqi_lag_1h",
        *catalog.LABEL_COLUMNS,
    )


def publish_feature_store(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_PUBLISHED_AT
) -> DataFrame:
    """Publish the store and view in two loads, reporting totals from a new session after each."""
    lake = Lake.fresh(spark, "published")
    snapshots = read_table(spark, data_dir, "snapshots")
    before_cutoff = snapshots.filter(F.col("fetched_at_utc") < F.lit(cutoff))
    first_load = first_row_per_key(
        before_cutoff, ["fetched_at_utc", "city"], ["snapshot_id"]
    )
    reports = []
    for load_no, load in enumerate(
        [first_load, snapshots.join(first_load, "snapshot_id", "anti")], 1
    ):
        computing.compute_from_snapshots(
            lake, load, create_empty_df(spark, READINGS_SCHEMA)
        )
        storing.store_computed(lake)
        lake.store.view()
        totals = compute_city_totals(
            FeatureStore.open(spark.newSession(), lake.store.path)
        )
        reports.append(totals.select(F.lit(load_no).alias("load_no"), "*"))
    return reduce(DataFrame.union, reports, create_empty_df(spark, reports[0].schema))


def restore_from_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history and store from the collectors' backups, and return the stored rows."""
    lake = Lake.fresh(spark, "restored")
    backups = backup_files(read_documents(spark, data_dir, "feature_files"))
    restoring.restore_from_files(lake, backups)
    return lake.store.table.read().select(
        "city",
        "timestamp",
        "aqi",
        "pm25_iaqi",
        "temp_c",
        "aqi_lag_1h",
        "aqi_lag_6h",
        "aqi_lag_24h",
    )


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each column of a backfilled store, including its count of populated rows."""
    columns = _build_backfilled_lake(spark, data_dir).store.describe()
    return columns.select(
        "column_name", "store_type", "role", "n_filled", "description"
    )


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the readings into a keyed table one load at a time, in arrival order."""
    table = archive.keyed_history(spark, new_shared_path(spark, "keyed-history"))
    readings = read_table(spark, data_dir, "readings")
    time_slice = assign_time_slice(readings, "stored_at", HISTORY_LOADS)
    for load_no in range(HISTORY_LOADS):
        archive.merge_readings(
            table, readings.filter(time_slice == load_no), f"arrivals-{load_no}"
        )
    return table.read().select(
        "city",
        "ts",
        "reading_id",
        "stored_at",
        "first_stored_at",
        "n_versions",
        "aqi",
        "pm25_iaqi",
        "temp_c",
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings in several loads, compact them, and summarize each date partition."""
    table = archive.appended_history(spark, new_shared_path(spark, "appended-history"))
    readings = read_table(spark, data_dir, "readings")
    time_slice = assign_time_slice(readings, "stored_at", HISTORY_LOADS)
    for load_no in range(HISTORY_LOADS):
        table.append(readings.filter(time_slice == load_no), f"arrivals-{load_no}")
    return archive.compact_history(table)


def daily_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings as daily CSV files with a backup, and return totals read from both."""
    readings = read_table(spark, data_dir, "readings")
    return archive.export_daily(readings, new_shared_path(spark, "daily-export"))


def late_row_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store lags for on-time readings, repair them for late arrivals, and return the changes."""
    readings = read_table(spark, data_dir, "readings")
    table = repair.get_lag_table(spark, new_shared_path(spark, "lags"))
    table.upsert(history.lag_features(readings.filter(~repair.is_late())))
    return repair.repair_lags(table, readings, readings.filter(repair.is_late()))


def next_hour_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next hour's observed AQI as the label for each reading."""
    readings = read_table(spark, data_dir, "readings")
    return write_labels(
        labels.next_hour_labels, readings, new_shared_path(spark, "hour-labels")
    ).read()


def next_day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next day's observed AQI, category and trend as labels for each reading."""
    readings = read_table(spark, data_dir, "readings")
    return write_labels(
        labels.next_day_labels, readings, new_shared_path(spark, "day-labels")
    ).read()


def run_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each collector's log to its latest 200 entries, and return the trimmed log."""
    return trim_log(
        read_table(spark, data_dir, "run_log"), new_shared_path(spark, "run-log")
    ).read()


def _build_backfilled_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.fresh(spark, "backfill")
    storing.backfill_store(lake, read_table(spark, data_dir, "snapshots"))
    return lake
