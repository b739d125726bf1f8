"""Restore lost data from CSV backups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom import catalog
from airloom.features.rows import ORIGIN, SOURCE_ID, Origin
from airloom.functions.clock import utc_date
from airloom.operators.frames import create_empty_df
from airloom.operators.ranking import latest
from airloom.plans.computing import compute
from airloom.plans.lake import Lake
from airloom.plans.storing import store_computed, parse_and_quarantine_lines
from airloom.schemas import READINGS_SCHEMA
from airloom.storage.table import Dates


def restore_store(lake: Lake, dates: Dates = None) -> None:
    """Restore the feature store by upserting the lake's backup, optionally limited to ``dates``."""
    seed_rows = lake.seed_backup.read()
    if dates is not None:
        seed_rows = seed_rows.filter(utc_date(catalog.EVENT_TIME_COLUMN).isin(*dates))
    # The backup retains every version of a row, and its file paths sort in write order.
    versions = lake.backup.read(dates).withColumn("path", F.input_file_name())
    versions = versions.unionByName(seed_rows, allowMissingColumns=True)
    lake.store.upsert(latest(versions, catalog.KEY_COLUMNS, ["path"]))


def restore_from_files(lake: Lake, backups: DataFrame) -> None:
    """Rebuild the history and store using only the collectors' backups, without modifying them.

    Deduplicates by key, keeping the last line from the highest ``file_id``. Lag, rolling and change
    features are recomputed from the restored rows so they stay continuous into the next run.
    """
    latest_lines = latest(
        parse_and_quarantine_lines(lake, backups),
        catalog.KEY_COLUMNS,
        ["file_id", "line_no"],
    )
    rows = latest_lines.select(
        *catalog.FEATURE_SCHEMA.names,
        F.lit(Origin.BACKUP).alias(ORIGIN),
        F.col("file_id").alias(SOURCE_ID),
    )
    compute(lake, rows, create_empty_df(lake.spark, READINGS_SCHEMA))
    store_computed(lake)
