"""Lake maintenance: log retention, table compaction and status reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom import catalog
from airloom.plans.lake import Lake
from airloom.sources.run_log import MAX_RETAINED_ENTRIES, get_recent_entries
from airloom.storage.feature_store import FeatureStore
from airloom.storage.files import list_input_files
from airloom.storage.table import Table


def trim_log(
    log: DataFrame, path: str, max_entries: int = MAX_RETAINED_ENTRIES
) -> Table:
    """Overwrite the JSON table at ``path`` with each collector's latest entries from ``log``."""
    recent_entries = get_recent_entries(log, max_entries).select(
        "entry_id", "collector_id", "recency", "ts", "stage", "status", "detail"
    )
    table = Table(
        log.sparkSession, path, recent_entries.schema, ["entry_id"], file_format="json"
    )
    table.replace(recent_entries)
    return table


def compact_lake(lake: Lake) -> list[str]:
    """Compact the small files from hourly runs per date partition, and trim the lake's run log.

    The backup is not compacted because it relies on load order to distinguish row versions.
    No files are deleted. Returns the directories whose data files are no longer needed by
    new readers or pending stages.
    """
    for table in (lake.snapshots, lake.history, lake.daily_files):
        table.compact()
    lake.run_log.replace(get_recent_entries(lake.run_log.read()))
    lake.store.save_newest_rows()
    leaf_tables = [lake.failed_runs, lake.history_tails, lake.daily_files, lake.run_log]
    leaf_tables += [lake.store.table, lake.store.newest]
    return [
        *lake.snapshots.superseded_folders(lake.daily_files),
        *lake.history.superseded_folders(lake.daily_files, lake.store.table),
        *[folder for table in leaf_tables for folder in table.superseded_folders()],
    ]


def get_lake_status(lake: Lake) -> DataFrame:
    """Return one row with the feature store size, backup file count and latest backup date."""
    return lake.store.table.read().agg(
        F.count("*").alias("total_rows"),
        F.lit(len(catalog.FEATURE_SCHEMA)).alias("feature_count"),
        F.lit(list_input_files(lake.backup.read()).count()).alias("backup_files"),
        F.lit(str(max(lake.backup.dates(), default="none"))).alias("last_backup"),
    )


def compute_city_totals(store: FeatureStore) -> DataFrame:
    """Count store and training view rows per city, with control totals for comparing readers."""
    store_counts = (
        store.table.read().groupBy("city").agg(F.count("*").alias("store_rows"))
    )
    view_totals = (
        store.open_view()
        .read()
        .groupBy("city")
        .agg(
            F.count("*").alias("view_rows"),
            F.max("timestamp").alias("last_timestamp"),
            F.sum("target_aqi_current").alias("sum_target_aqi"),
            F.sum("aqi_lag_1h").alias("sum_lag_1h"),
        )
    )
    return store_counts.join(view_totals, "city", "full")


def get_latest_conditions(lake: Lake) -> DataFrame:
    """Return the latest stored conditions for each city, regardless of their age."""
    return lake.store.newest_rows().select(
        "city",
        "timestamp",
        "aqi",
        "aqi_cat_label",
        "pm25_iaqi",
        "temp_c",
        "aqi_change_rate_1h",
        "target_trend_direction",
    )
