"""Sessionize collector log entries into pipeline runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.operators.frames import named
from airloom.operators.ordered import SkewAwareWindow, MergeableAggregate
from airloom.operators.ranking import newest

# Stage and status values as they appear in the log.
LANDING_STAGE = "stage1"
COMPUTE_STAGE = "stage2"
STORE_STAGE = "stage3"
SUCCESS = "success"
ERROR = "error"

MAX_RETAINED_ENTRIES = 200
ENTRY_ORDER = ("ts", "entry_id")


def is_stage_success(stage: str) -> Column:
    """Check whether a log entry reports that ``stage`` succeeded."""
    return (F.col("stage") == stage) & (F.col("status") == SUCCESS)


def runs(log: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per run: ``entry_id``, ``collector_id``, ``started_at`` and the aggregates.

    The log has no run ID. A run starts at a landing entry and includes all of that collector's
    entries before the next one. Entries before a collector's first landing entry are dropped.
    """
    window = SkewAwareWindow.sampled_from(log, ["collector_id"], ENTRY_ORDER)
    run_start = F.when(F.col("stage") == LANDING_STAGE, F.struct(*ENTRY_ORDER))
    return (
        window.running(
            log.dropDuplicates(["entry_id"]), run=MergeableAggregate.max(run_start)
        )
        .filter(F.col("run").isNotNull())
        .groupBy(F.col("run.entry_id").alias("run_id"), "collector_id", "run")
        .agg(*named(aggregates))
        .select(
            F.col("run_id").alias("entry_id"),
            "collector_id",
            F.col("run.ts").alias("started_at"),
            *aggregates,
        )
    )


def unfinished_runs(log: DataFrame) -> DataFrame:
    """Return the runs that landed a file but never stored it, with the stage to resume from."""
    file_name = F.substring_index(F.translate("detail", "\\", "/"), "/", -1)
    progress = runs(
        log.withColumn("file_name", F.when(is_stage_success(LANDING_STAGE), file_name)),
        file_name=F.max("file_name"),
        computed=F.bool_or(is_stage_success(COMPUTE_STAGE)),
        stored=F.bool_or(is_stage_success(STORE_STAGE)),
    )
    return progress.filter(F.col("file_name").isNotNull() & ~F.col("stored")).select(
        "entry_id",
        "collector_id",
        F.col("started_at").alias("landed_at"),
        F.when(F.col("computed"), STORE_STAGE)
        .otherwise(COMPUTE_STAGE)
        .alias("resume_stage"),
        "file_name",
    )


def get_recent_entries(log: DataFrame, limit: int = MAX_RETAINED_ENTRIES) -> DataFrame:
    """Return each collector's latest ``limit`` entries; ``recency`` is 1 for the most recent."""
    return newest(
        log.dropDuplicates(["entry_id"]), ["collector_id"], ENTRY_ORDER, limit
    )
