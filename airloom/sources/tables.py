"""Readers and deduplication rules for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.errors import MissingInputError
from airloom.operators.frames import create_empty_df
from airloom.operators.ranking import latest
from airloom.schemas import INPUT_TABLE_SCHEMAS, READINGS_SCHEMA
from airloom.storage.files import exists, measure

# Each key starts with a timestamp because Spark sorts fastest on a high-cardinality first column.
READING_KEY = ("ts", "city")
READING_VERSION = ("stored_at", "reading_id")
READING_ORDER = ("ts", "reading_id")
SNAPSHOT_KEY = ("fetched_at_utc", "city")

_SPLIT_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the readings table, or return an empty DataFrame if it is missing (new installation)."""
    if not exists(spark, data_dir):
        raise MissingInputError(f"There is no folder {data_dir}.")
    if exists(spark, f"{data_dir}/readings.parquet"):
        return read_table(spark, data_dir, "readings")
    return create_empty_df(spark, READINGS_SCHEMA)


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw JSON or CSV documents, partitioned for parallel parsing."""
    return repartition_for_parsing(
        read_table(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def repartition_for_parsing(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if its source at ``path`` has too few input splits to use every core.

    Text compresses well, so a few small files can hold too much parsing work for one core each.
    A table that already has enough splits is processed without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    file_count, total_bytes = measure(df.sparkSession, path)
    return (
        df.repartition(parallelism)
        if max(file_count, total_bytes / _SPLIT_BYTES) < parallelism
        else df
    )


def read_responses(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the air quality and weather API responses."""
    return (
        read_documents(spark, data_dir, "air_responses"),
        read_documents(spark, data_dir, "weather_responses"),
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Replace NaN with null so missing values have a single representation."""
    return readings.replace(
        float("nan"),
        None,
        [name for name, dtype in readings.dtypes if dtype == "double"],
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the most recently stored reading for each city and timestamp."""
    return latest(clean_readings(readings), READING_KEY, READING_VERSION)


def get_readings_with_aqi(readings: DataFrame) -> DataFrame:
    """Return deduplicated readings with a non-null AQI, with no fallback to superseded versions."""
    return deduplicate_readings(readings).filter(F.col("aqi").isNotNull())


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the snapshot with the highest ID for each city and timestamp."""
    return latest(snapshots, SNAPSHOT_KEY, ["snapshot_id"])
