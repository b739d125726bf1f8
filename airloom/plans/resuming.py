"""Resume collector runs that landed a snapshot file but never stored it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.operators.joins import salted_left_join
from airloom.plans.computing import compute_from_scanned
from airloom.plans.lake import Lake
from airloom.plans.storing import store_computed
from airloom.session import materialize
from airloom.sources import run_log, snapshot_files

_FILE_KEY = ["collector_id", "file_name"]


def resume(
    lake: Lake, log: DataFrame, files: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute and store features for unfinished runs' snapshots, and log the resumed stages.

    Returns those runs with their ``file_id`` and an ``outcome``: ``stored``, ``missing`` (file not
    found) or ``unusable`` (invalid file). Files from completed runs are not parsed.
    """
    unfinished = materialize(run_log.unfinished_runs(log), "unfinished-runs")
    pending_ids = (
        files.groupBy(*_FILE_KEY)
        .agg(F.max("file_id").alias("file_id"))
        .join(unfinished.select(*_FILE_KEY).distinct(), _FILE_KEY)
    )
    pending_files = materialize(
        snapshot_files.parse_snapshot_files(
            files.join(pending_ids, ["file_id", *_FILE_KEY])
        ),
        "unstored-files",
    )
    compute_from_scanned(lake, pending_files, readings)
    store_computed(lake)

    outcome = F.when(F.col("status") == snapshot_files.OK, "stored").otherwise(
        "unusable"
    )
    outcomes = pending_files.select(*_FILE_KEY, "file_id", outcome.alias("outcome"))
    resumed = (
        salted_left_join(unfinished, outcomes, _FILE_KEY, spread_by="entry_id")
        .fillna({"outcome": "missing"})
        .select(*unfinished.columns, "file_id", "outcome")
    )
    lake.resume_log.append_new(_build_log_entries(resumed))
    return resumed


def _build_log_entries(resumed: DataFrame) -> DataFrame:
    """Build a success entry for each remaining stage of a run, or an error entry for the first."""
    is_stored = F.col("outcome") == "stored"
    last_stage = F.when(is_stored, run_log.STORE_STAGE).otherwise(F.col("resume_stage"))
    return resumed.select(
        F.col("entry_id").alias("run_entry_id"),
        "collector_id",
        F.current_timestamp().alias("ts"),
        F.explode(F.array_distinct(F.array("resume_stage", last_stage))).alias("stage"),
        F.when(is_stored, run_log.SUCCESS).otherwise(run_log.ERROR).alias("status"),
        F.concat_ws(": ", "outcome", "file_name").alias("detail"),
    )
