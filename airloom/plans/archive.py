"""Archive readings in a keyed or compacted table, and export them as daily CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.clock import utc_date
from airloom.functions.numeric import nan_to_null
from airloom.operators.ranking import latest
from airloom.schemas import LONG, READINGS_SCHEMA, TIMESTAMP, record, get_field_types
from airloom.session import run_concurrently, materialize
from airloom.sources.tables import READING_KEY, READING_VERSION, clean_readings
from airloom.storage.table import Table

VERSIONED_READING_SCHEMA = record(
    **get_field_types(READINGS_SCHEMA), first_stored_at=TIMESTAMP, n_versions=LONG
)


def keyed_history(spark: SparkSession, path: str) -> Table:
    """Return the table holding the latest version of each reading, partitioned by UTC date."""
    return Table(spark, path, VERSIONED_READING_SCHEMA, READING_KEY, dated_by="ts")


def merge_readings(table: Table, readings: DataFrame, load_name: str) -> None:
    """Merge one load of readings, rewriting only the affected date partitions.

    The most recently stored version is kept in full, regardless of load order. A load whose name
    has already been merged is skipped, so its versions are not counted twice.
    """
    versions = clean_readings(readings).withColumns(
        {"first_stored_at": F.col("stored_at"), "n_versions": F.lit(1)}
    )
    table.merge(versions, _keep_latest_version, load_name)


def appended_history(spark: SparkSession, path: str) -> Table:
    """Return the table that incoming readings are appended to, partitioned by UTC date."""
    return Table(spark, path, READINGS_SCHEMA, dated_by="ts")


def compact_history(table: Table) -> DataFrame:
    """Compact each date partition, keeping the most recently stored row for each reading.

    Partitions with no appends since the last compaction are skipped. Returns per-date row and
    file counts before and after compaction, with summary statistics of the compacted data.
    """
    day = utc_date("ts").alias("dt")

    def get_partition_stats(suffix: str, *extra_aggregates: Column) -> DataFrame:
        return (
            table.read()
            .withColumn("file", F.input_file_name())
            .groupBy(day)
            .agg(
                F.count("*").alias(f"rows_{suffix}"),
                *extra_aggregates,
                F.count_distinct("file").alias(f"files_{suffix}"),
            )
        )

    before_df = materialize(get_partition_stats("before"), "history-sizes")
    table.compact(lambda versions: latest(versions, READING_KEY, READING_VERSION))
    after_df = get_partition_stats(
        "after",
        F.count_distinct("city").alias("n_cities"),
        F.count(nan_to_null("aqi")).alias("n_aqi"),
        F.sum(nan_to_null("aqi")).alias("sum_aqi"),
    )
    return before_df.join(after_df, "dt").select(
        "dt", "rows_before", *after_df.columns[1:-1], "files_before", "files_after"
    )


def export_daily(readings: DataFrame, output_dir: str) -> DataFrame:
    """Export readings as daily CSV files with a backup, then read back and summarize each date.

    Re-exporting a date overwrites its partition.
    """
    daily_table, backup_table = (
        Table(
            readings.sparkSession,
            f"{output_dir}/{name}",
            READINGS_SCHEMA,
            dated_by="ts",
            file_format="csv",
        )
        for name in ("daily", "backup")
    )
    cleaned_df = clean_readings(readings)
    run_concurrently(
        cleaned_df.sparkSession,
        lambda: daily_table.replace(cleaned_df),
        lambda: backup_table.replace(cleaned_df),
    )

    day = utc_date("ts").alias("dt")
    summary_df = (
        daily_table.read()
        .groupBy(day)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("city").alias("n_cities"),
            F.count("aqi").alias("n_aqi"),
            F.sum("aqi").alias("sum_aqi"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    backup_counts_df = (
        backup_table.read().groupBy(day).agg(F.count("*").alias("n_backup_rows"))
    )
    return (
        summary_df.join(backup_counts_df, "dt", "full")
        .fillna(0, ["n_rows", "n_backup_rows"])
        .select("dt", "n_rows", "n_backup_rows", *summary_df.columns[2:])
    )


def _keep_latest_version(versions: DataFrame) -> DataFrame:
    value_columns = [
        name
        for name in READINGS_SCHEMA.names
        if name not in (*READING_KEY, *READING_VERSION)
    ]
    return (
        versions.groupBy(*READING_KEY)
        .agg(
            F.max(F.struct(*READING_VERSION, *value_columns)).alias("winner"),
            F.min("first_stored_at").alias("first_stored_at"),
            F.sum("n_versions").alias("n_versions"),
        )
        .select(*READING_KEY, "winner.*", "first_stored_at", "n_versions")
    )
