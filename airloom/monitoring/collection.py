"""Completeness, freshness and consistency checks for readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.features import history
from airloom.features.hourly import city_hour_window
from airloom.functions.clock import (
    MICROS_PER_HOUR,
    hour_number,
    start_of_hour,
    utc_date,
)
from airloom.operators.ordered import SkewAwareWindow
from airloom.schemas import SUB_INDICES
from airloom.sources.tables import (
    clean_readings,
    deduplicate_readings,
    get_readings_with_aqi,
)

MIN_STREAK_READINGS = 6
# Feeds round the AQI and its sub-indices separately.
AQI_TOLERANCE = 1
# 2^14 HyperLogLog buckets give a standard error of about 0.8 percent.
_SKETCH_BITS = 14


def collection_gaps(readings: DataFrame) -> DataFrame:
    """Find the ranges of consecutive clock hours in which a city has no readings.

    A city that has stopped reporting has an ``ongoing`` gap through the latest hour of any city.
    """
    city_hours = readings.select("city", hour_number("ts").alias("hour")).distinct()
    end_of_data = readings.agg(hour_number(F.max("ts")) + 1).scalar()
    resumes_at = F.lead("hour").over(city_hour_window())
    candidate_gaps = city_hours.select(
        "city", (F.col("hour") + 1).alias("start"), resumes_at.alias("resumes_at")
    ).withColumn("end", F.coalesce("resumes_at", end_of_data))
    start, end = F.col("start"), F.col("end")
    return candidate_gaps.filter(end > start).select(
        "city",
        start_of_hour(start).alias("gap_start"),
        start_of_hour(end).alias("gap_end"),
        (end - start).alias("missed_hours"),
        F.col("resumes_at").isNull().alias("ongoing"),
    )


def lag_staleness(readings: DataFrame) -> DataFrame:
    """Measure the actual age of the values in each city's lag features.

    Lags are row-based, so missed runs increase the age and extra collectors reduce it. A value is
    on time if its age is within half an hour of the ``lag_hours`` in the feature's name.
    """
    ts_micros, age = F.unix_micros("ts"), F.col("age")
    timestamped = clean_readings(readings).withColumn(
        "indexed_at", F.when(F.isnotnull("aqi"), ts_micros)
    )
    ages = F.array(
        *[ts_micros - lag_micros for lag_micros in history.lag_columns().values()]
    )
    age_by_lag = F.explode(F.map_from_arrays(F.lit(list(history.LAGS)), ages))
    age_error = F.abs(age - F.col("lag_hours") * MICROS_PER_HOUR)
    return (
        history.with_history(timestamped, of="indexed_at")
        .select("city", age_by_lag.alias("lag_hours", "age"))
        .filter(age.isNotNull())
        .groupBy("city", "lag_hours")
        .agg(
            F.count("*").alias("n_rows"),
            (F.avg(age) / MICROS_PER_HOUR).alias("mean_age_hours"),
            (F.max(age) / MICROS_PER_HOUR).alias("max_age_hours"),
            F.avg((age_error <= MICROS_PER_HOUR // 2).cast("int")).alias(
                "on_time_share"
            ),
        )
    )


def index_consistency(readings: DataFrame) -> DataFrame:
    """Count each city's readings whose AQI is inconsistent with the highest sub-index.

    The AQI is *understated* below that sub-index and *unexplained* above it. It is
    *misattributed* if the reported dominant pollutant does not have the highest sub-index.
    """
    max_sub_index = F.greatest(*SUB_INDICES)
    aqi = F.col("aqi")
    dominant_name = F.concat(F.lower("dominant_poll"), F.lit("_iaqi"))
    dominant_sub_index = F.coalesce(
        *[F.when(dominant_name == name, F.col(name)) for name in SUB_INDICES]
    )
    return (
        get_readings_with_aqi(readings)
        .filter(max_sub_index.isNotNull())
        .groupBy("city")
        .agg(
            F.count("*").alias("n_checked"),
            F.count_if(aqi < max_sub_index - AQI_TOLERANCE).alias("n_understated"),
            F.count_if(aqi > max_sub_index + AQI_TOLERANCE).alias("n_unexplained"),
            F.count_if(dominant_sub_index < max_sub_index - AQI_TOLERANCE).alias(
                "n_misattributed"
            ),
        )
    )


def stuck_sensor_spells(
    readings: DataFrame, min_readings: int = MIN_STREAK_READINGS
) -> DataFrame:
    """Find streaks in which a city's feed repeated the same AQI, PM2.5 and PM10 values."""
    window = SkewAwareWindow.sampled_from(readings, ["city"], ["ts"])
    reports = deduplicate_readings(readings).select(
        "city", "ts", F.struct("aqi", "pm25_iaqi", "pm10_iaqi").alias("report")
    )
    streaks = window.streaks(reports, "report", min_readings).select(
        "city",
        F.col("first").alias("first_ts"),
        F.col("last").alias("last_ts"),
        F.col("length").alias("n_readings"),
        "report.aqi",
    )
    return streaks.filter(F.col("aqi").isNotNull())


def approx_store_coverage(readings: DataFrame) -> DataFrame:
    """Estimate distinct counts of cities, city-hours and keys per day, per month and overall.

    HyperLogLog sketches are built once per day and merged for the longer periods.
    """
    hash_columns = {
        "approx_cities": F.xxhash64("city"),
        "approx_city_hours": F.xxhash64("city", hour_number("ts")),
        "approx_keys": F.xxhash64("city", "ts"),
    }
    daily_sketches = readings.groupBy(utc_date("ts").alias("dt")).agg(
        F.count("*").alias("n_rows"),
        *[
            F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in hash_columns.items()
        ],
    )
    day = F.col("dt").cast("string")
    periods = F.array(day, F.substring_index(day, "-", 2), F.lit("all"))
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hash_columns
            ],
        )
    )
