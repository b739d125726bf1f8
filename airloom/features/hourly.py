"""Resample each city's readings to an hourly time series.

Readings are aggregated by hour first, with partial aggregation before the shuffle. This bounds
each city's window partition at 8,784 rows per year, regardless of polling frequency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airloom.functions.clock import hour_number, start_of_hour
from airloom.sources.tables import get_readings_with_aqi

MAX_GAP_HOURS = 6
SEQUENCE_HOURS = 24


def compute_hourly_means(readings: DataFrame, *columns: str) -> DataFrame:
    """Compute ``n_readings`` and the mean of ``columns`` per city and epoch ``hour``."""
    return readings.groupBy("city", hour_number("ts").alias("hour")).agg(
        F.count("*").alias("n_readings"), *[F.avg(name).alias(name) for name in columns]
    )


def compute_hourly_aqi(readings: DataFrame, *columns: str) -> DataFrame:
    """Average ``aqi`` and ``columns`` by hour over deduplicated readings with a non-null AQI."""
    return compute_hourly_means(get_readings_with_aqi(readings), "aqi", *columns)


def city_hour_window() -> WindowSpec:
    """Return a window partitioned by city and ordered by hour."""
    return Window.partitionBy("city").orderBy("hour")


def value_at_hour_offset(value: Column | str, hours: int) -> Column:
    """Return the city's value exactly ``hours`` later (earlier if negative), or null if missing."""
    return F.max(value).over(city_hour_window().rangeBetween(hours, hours))


def hourly_series(
    readings: DataFrame, max_fill_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Resample the AQI hourly, forward-filling up to ``max_fill_hours`` of each gap."""
    gap = F.lead("hour").over(city_hour_window()) - F.col("hour") - 1
    fill_hours = F.least(F.coalesce(gap, F.lit(0)), F.lit(max_fill_hours)).cast("int")
    age = F.col("age_hours")
    return (
        compute_hourly_aqi(readings)
        .withColumn("bridged", fill_hours)
        .withColumn("age_hours", F.explode(F.sequence(F.lit(0), "bridged")))
        .select(
            "city",
            start_of_hour(F.col("hour") + age).alias("hour_start"),
            "aqi",
            age,
            F.when(age == 0, F.col("n_readings")).otherwise(0).alias("n_readings"),
        )
    )


def sequence_windows(readings: DataFrame, length: int = SEQUENCE_HOURS) -> DataFrame:
    """Build sliding windows of ``length`` consecutive hours, labelled with the next hour's AQI."""
    window = city_hour_window().rangeBetween(1 - length, 0)
    # collect_list drops nulls, so use structs to keep hours with a null wind speed aligned.
    steps = F.collect_list(F.struct("aqi", "windspeed_kmh")).over(window)
    return (
        compute_hourly_aqi(readings, "windspeed_kmh")
        .withColumns({"steps": steps, "label_aqi": value_at_hour_offset("aqi", 1)})
        .filter((F.array_size("steps") == length) & F.col("label_aqi").isNotNull())
        .select(
            "city",
            start_of_hour(F.col("hour")).alias("end_hour"),
            F.col("steps.aqi").alias("aqi_seq"),
            F.col("steps.windspeed_kmh").alias("wind_seq"),
            "label_aqi",
        )
    )
