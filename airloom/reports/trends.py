"""City air quality trends by date and time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airloom.features.calendar import flag_columns, season, with_local_time
from airloom.features.hourly import city_hour_window, value_at_hour_offset
from airloom.functions.air_quality import UNHEALTHY_MIN_AQI, category
from airloom.functions.clock import hour_number, hour_of_day, start_of_hour, utc_date
from airloom.functions.numeric import round_half_up
from airloom.operators.ranking import top_n_per_key
from airloom.sources.tables import get_readings_with_aqi

ALL_VALUES = -1
MIN_EPISODE_HOURS = 3
MIN_RANKED_HOURS = 12
RANKED_CITIES = 10
TRANSITION_HOURS = (1, 6, 24)


def daily_city_trends(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate AQI by city and local date, with a 7-day rolling mean and day-over-day change."""
    pollutant = F.lower(F.nullif("dominant_poll", F.lit(""))).alias("pollutant")
    by_pollutant = (
        with_local_time(get_readings_with_aqi(readings), cities)
        .groupBy("city", "local_date", pollutant)
        .agg(
            F.count("*").alias("n"),
            F.sum("aqi").alias("total"),
            F.min("aqi").alias("min_aqi"),
            F.max("aqi").alias("max_aqi"),
        )
    )
    pollutant_sort_key = F.when(
        F.col("pollutant").isNotNull(), F.struct(-F.col("n"), "pollutant")
    )
    daily_stats = by_pollutant.groupBy("city", "local_date").agg(
        F.sum("n").alias("n_readings"),
        (F.sum("total") / F.sum("n")).alias("mean_aqi"),
        F.min("min_aqi").alias("min_aqi"),
        F.max("max_aqi").alias("max_aqi"),
        F.min(pollutant_sort_key)["pollutant"].alias("main_pollutant"),
    )
    date_window = Window.partitionBy("city").orderBy(F.unix_date("local_date"))
    previous_day_mean = F.max("mean_aqi").over(date_window.rangeBetween(-1, -1))
    return daily_stats.withColumns(
        {
            "mean_aqi_7d": F.avg("mean_aqi").over(date_window.rangeBetween(-6, 0)),
            "day_change": F.col("mean_aqi") - previous_day_mean,
        }
    )


def aqi_time_profile(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Build an AQI cube by season, weekend flag and local hour. Rolled-up dimensions are -1."""
    local_date = F.col("local_date")
    dimensions = ["season", "is_weekend", "local_hour"]
    # Pre-aggregate so the cube processes at most 192 rows per city instead of every reading.
    pre_aggregated = (
        with_local_time(get_readings_with_aqi(readings), cities)
        .withColumns(
            {
                "season": season(local_date),
                **flag_columns(local_date, F.col("local_hour")),
            }
        )
        .groupBy("city", *dimensions)
        .agg(
            F.count("*").alias("n"),
            F.sum("aqi").alias("total"),
            F.count_if(F.col("aqi") >= UNHEALTHY_MIN_AQI).alias("unhealthy"),
        )
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            F.sum("n").alias("n_readings"),
            F.count_distinct("city").alias("n_cities"),
            (F.sum("total") / F.sum("n")).alias("mean_aqi"),
            (F.sum("unhealthy") / F.sum("n")).alias("unhealthy_share"),
        )
        .fillna(ALL_VALUES, dimensions)
    )


def pollution_episodes(
    readings: DataFrame, min_hours: int = MIN_EPISODE_HOURS
) -> DataFrame:
    """Find each city's episodes of consecutive hours in which AQI reached an unhealthy level."""
    unhealthy_hours = (
        get_readings_with_aqi(readings)
        .groupBy(hour_number("ts").alias("hour"), "city")
        .agg(
            F.count("*").alias("n"),
            F.sum("aqi").alias("total"),
            F.min(F.struct(-F.col("aqi"), "ts", "aqi")).alias("peak"),
        )
        .filter(F.col("peak.aqi") >= UNHEALTHY_MIN_AQI)
    )
    # Gaps and islands: hour minus row number is constant across consecutive unhealthy hours.
    episode_id = F.col("hour") - F.row_number().over(city_hour_window())
    return (
        unhealthy_hours.withColumn("episode", episode_id)
        .groupBy("city", "episode")
        .agg(
            start_of_hour(F.min("hour")).alias("start_hour"),
            start_of_hour(F.max("hour")).alias("last_hour"),
            F.count("*").alias("n_hours"),
            F.min("peak")["aqi"].alias("peak_aqi"),
            F.min("peak")["ts"].alias("peak_ts"),
            (F.sum("total") / F.sum("n")).alias("mean_aqi"),
        )
        .filter(F.col("n_hours") >= min_hours)
        .drop("episode")
    )


def category_transitions(readings: DataFrame) -> DataFrame:
    """Compute AQI category transition frequencies at horizons of 1, 6 and 24 hours."""
    hourly_categories = (
        get_readings_with_aqi(readings)
        .groupBy("city", hour_number("ts").alias("hour"))
        .agg(category(F.max_by("aqi", "ts")).alias("from_category"))
    )
    outcomes = [
        F.struct(
            F.lit(horizon).alias("horizon_hours"),
            value_at_hour_offset("from_category", horizon).alias("to_category"),
        )
        for horizon in TRANSITION_HOURS
    ]
    from_category_window = Window.partitionBy("horizon_hours", "from_category")
    return (
        hourly_categories.withColumn("outcomes", F.array(*outcomes))
        .select("from_category", F.inline("outcomes"))
        .filter(F.col("to_category").isNotNull())
        .groupBy("horizon_hours", "from_category", "to_category")
        .agg(F.count("*").alias("n_pairs"))
        .withColumn(
            "share", F.col("n_pairs") / F.sum("n_pairs").over(from_category_window)
        )
    )


def worst_cities_daily(readings: DataFrame, top_n: int = RANKED_CITIES) -> DataFrame:
    """Rank the most polluted cities per UTC date, among those with at least 12 hours of data."""
    hour_bit = F.call_function("shiftleft", F.lit(1), hour_of_day("ts"))
    daily_stats = (
        get_readings_with_aqi(readings)
        .groupBy(utc_date("ts").alias("dt"), "city")
        .agg(
            round_half_up(F.avg("aqi"), 2).alias("mean_aqi"),
            F.bit_count(F.bit_or(hour_bit)).alias("n_hours"),
        )
        .filter(F.col("n_hours") >= MIN_RANKED_HOURS)
    )
    ranked = top_n_per_key(
        daily_stats, ["dt"], [F.desc("mean_aqi"), F.asc("city")], top_n, "place"
    )
    return ranked.select("dt", "place", "city", "mean_aqi", "n_hours")
