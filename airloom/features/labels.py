"""Ground-truth labels from the AQI observed in the next hour and on the next day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.functions.air_quality import category, trend_direction
from airloom.functions.clock import hour_number, utc_date
from airloom.functions.numeric import round_half_up
from airloom.operators.joins import salted_left_join
from airloom.sources.tables import deduplicate_readings


def next_hour_labels(readings: DataFrame) -> DataFrame:
    """Label each reading with its city's first non-null AQI in the next clock hour."""
    with_hour = readings.withColumn("hour", hour_number("ts"))
    deduped = deduplicate_readings(with_hour)
    labels = (
        deduped.filter(F.col("aqi").isNotNull())
        .groupBy("city", (F.col("hour") - 1).alias("hour"))
        .agg(F.min("ts").alias("label_ts"), F.min_by("aqi", "ts").alias("next_aqi"))
    )
    labelled = salted_left_join(
        deduped, labels, ["hour", "city"], spread_by="ts", sample_from=with_hour
    )
    next_category = category(F.col("next_aqi")).alias("next_category")
    return labelled.select("city", "ts", "aqi", "label_ts", "next_aqi", next_category)


def next_day_labels(readings: DataFrame) -> DataFrame:
    """Label each reading with its city's mean AQI on the next UTC date and the trend direction."""
    with_day = readings.withColumn("day", utc_date("ts"))
    deduped = deduplicate_readings(with_day)
    labels = deduped.groupBy("city", F.date_sub("day", 1).alias("day")).agg(
        round_half_up(F.avg("aqi"), 2).alias("next_day_aqi")
    )
    next_day_aqi = F.col("next_day_aqi")
    return salted_left_join(
        deduped, labels, ["day", "city"], spread_by="ts", sample_from=with_day
    ).select(
        "city",
        "ts",
        next_day_aqi,
        category(next_day_aqi).alias("next_day_category"),
        trend_direction(round_half_up(next_day_aqi - F.col("aqi"), 2)).alias(
            "trend_direction"
        ),
    )
