"""Outcomes, failure rates and summaries of collector runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom import schemas
from airloom.features import history
from airloom.features.rows import compute_snapshot_features
from airloom.functions import json_values as js
from airloom.functions.clock import MICROS_PER_SECOND, utc_date
from airloom.operators.frames import with_columns_evaluated_once
from airloom.operators.ordered import SkewAwareWindow
from airloom.operators.ranking import newest
from airloom.sources import run_log
from airloom.sources.tables import deduplicate_snapshots

_UPLOAD_DETAIL_SCHEMA = schemas.record(
    store_upload=schemas.BOOLEAN, feature_count=schemas.INT
)


def run_results(log_df: DataFrame) -> DataFrame:
    """Return one row per run with its last stage, outcome, duration and upload status."""
    is_store_success = run_log.is_stage_success(run_log.STORE_STAGE)
    ts_micros = F.unix_micros("ts")
    runs = run_log.runs(
        log_df.withColumn("detail", F.when(is_store_success, F.col("detail"))),
        last_stage=F.max(F.struct(*run_log.ENTRY_ORDER, "stage"))["stage"],
        failed=F.bool_or(F.col("status") == run_log.ERROR),
        seconds=(F.max(ts_micros) - F.min(ts_micros)) / MICROS_PER_SECOND,
        receipt=F.min(
            F.when(is_store_success, F.struct(*run_log.ENTRY_ORDER, "detail"))
        )["detail"],
    )
    outcome = (
        F.when(F.col("failed"), "failed")
        .when(F.col("receipt").isNotNull(), "complete")
        .otherwise("stopped")
    )
    return with_columns_evaluated_once(
        runs, document=js.parse("receipt", _UPLOAD_DETAIL_SCHEMA)
    ).select(
        "entry_id",
        "collector_id",
        "started_at",
        "last_stage",
        outcome.alias("outcome"),
        "seconds",
        "document.*",
    )


def stage_failure_rates(log_df: DataFrame) -> DataFrame:
    """Compute the error rate, failing collector count and top error per day and stage."""
    is_error = F.col("status") == run_log.ERROR
    entries = log_df.select(
        "entry_id",
        utc_date("ts").alias("dt"),
        "stage",
        F.when(is_error, F.col("collector_id")).alias("failing_collector"),
        F.when(is_error, F.substring_index("detail", "\n", 1)).alias("message"),
    ).distinct()
    totals = entries.groupBy("dt", "stage").agg(
        F.count("*").alias("n_entries"),
        F.count("message").alias("n_errors"),
        F.count_distinct("failing_collector").alias("n_failing_collectors"),
    )
    top_errors = (
        entries.groupBy("dt", "stage", "message")
        .agg(F.count("message").alias("n"))
        .groupBy("dt", "stage")
        .agg(
            F.min(F.struct(-F.col("n"), "message"))["message"].alias("top_message"),
            F.max("n").alias("top_count"),
        )
    )
    return totals.join(top_errors, ["dt", "stage"]).select(
        "dt",
        "stage",
        "n_entries",
        "n_errors",
        (F.col("n_errors") / F.col("n_entries")).alias("error_rate"),
        "n_failing_collectors",
        "top_message",
        "top_count",
    )


def run_summary(snapshots: DataFrame) -> DataFrame:
    """Build the end-of-run summary: each city's latest conditions with row counts."""
    features_df = compute_snapshot_features(
        deduplicate_snapshots(snapshots), "snapshot_id"
    )
    # This keeps at most 49 rows per city, so the window below has no hot keys.
    recent_df = newest(features_df, ["city"], ["timestamp"], history.HISTORY_ROWS + 1)
    latest_conditions = (
        history.with_history(recent_df, SkewAwareWindow(["city"], ["timestamp"]))
        .filter(F.col("recency") == 1)
        .withColumns(history.change_columns())
    )
    city_counts = snapshots.groupBy("city").agg(
        F.count_distinct("fetched_at_utc").alias("city_rows")
    )
    return latest_conditions.join(city_counts, "city").select(
        "city",
        "timestamp",
        "aqi",
        "aqi_cat_label",
        "pm25_iaqi",
        "temp_c",
        "aqi_change_rate_1h",
        "target_trend_direction",
        "city_rows",
        city_counts.agg(F.sum("city_rows")).scalar().alias("total_rows"),
    )
