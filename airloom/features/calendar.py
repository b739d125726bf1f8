"""Calendar features: datetime parts, cyclical encodings, and weekend and time-of-day flags."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions import clock
from airloom.functions.numeric import round_half_up
from airloom.operators.frames import named
from airloom.sources.cities import with_city_attributes

# Weekdays are zero-based, starting on Monday.
WEEKEND_DAYS = (5, 6)
PEAK_HOURS = (7, 8, 9, 17, 18, 19)
NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)


def cyclical_encoding_columns(
    name: str, value: Column, period: int
) -> dict[str, Column]:
    """Encode a periodic value as sine and cosine, so it is continuous across period boundaries."""
    angle = value * math.tau / period
    return {
        f"{name}_sin": round_half_up(F.sin(angle), 6),
        f"{name}_cos": round_half_up(F.cos(angle), 6),
    }


def flag_columns(date: Column, hour: Column) -> dict[str, Column]:
    """Return weekend, peak-hour and night flags as 0/1 columns."""
    return {
        "is_weekend": F.weekday(date).isin(*WEEKEND_DAYS).cast("int"),
        "is_peak_hour": hour.isin(*PEAK_HOURS).cast("int"),
        "is_night": hour.isin(*NIGHT_HOURS).cast("int"),
    }


def season(date: Column) -> Column:
    """Return the season, from 0 (December to February) to 3, regardless of hemisphere."""
    return (F.month(date) % 12 / 3).cast("int")


def calendar_columns(timestamp: Column | str) -> dict[str, Column]:
    """Return the 14 calendar feature columns for a timestamp, in UTC."""
    date = clock.utc_date(timestamp)
    hour = clock.hour_of_day(timestamp)
    return {
        "hour": hour,
        "day_of_week": F.weekday(date),
        "month": F.month(date),
        "day_of_year": F.dayofyear(date),
        **cyclical_encoding_columns("hour", hour, 24),
        **cyclical_encoding_columns("month", F.month(date), 12),
        **cyclical_encoding_columns("doy", F.dayofyear(date), 365),
        **flag_columns(date, hour),
        "season": season(date),
    }


def with_local_time(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the city's time zone ``tz``, and ``local_date`` and ``local_hour`` in that zone."""
    local_ts = clock.to_wall_clock("ts", F.col("tz"))
    return with_city_attributes(readings, cities, spread_by="reading_id").withColumns(
        {
            "local_date": clock.utc_date(local_ts),
            "local_hour": clock.hour_of_day(local_ts),
        }
    )


def time_features(readings: DataFrame) -> DataFrame:
    """Compute the UTC calendar features for each reading."""
    return readings.select("reading_id", *named(calendar_columns("ts")))


def local_time_features(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute weekday features and flags in each city's time zone, since peak hours are local."""
    date = F.col("local_date")
    columns = {
        "day_of_week": F.weekday(date),
        **cyclical_encoding_columns("dow", F.weekday(date), 7),
        **flag_columns(date, F.col("local_hour")),
    }
    return with_local_time(readings, cities).select(
        "reading_id", "tz", "local_date", "local_hour", *named(columns)
    )
