"""Explode the arrays in typed snapshots into long-format tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.functions.clock import parse_date, utc_date
from airloom.schemas import FORECAST_POLLUTANTS

# Maps daily weather table columns to their source arrays in the daily struct.
DAILY_KEYS = {
    "temp_max_c": "temperature_2m_max",
    "temp_min_c": "temperature_2m_min",
    "precipitation_mm": "precipitation_sum",
    "wind_max_kmh": "windspeed_10m_max",
    "uv_max": "uv_index_max",
    "sunrise": "sunrise",
    "sunset": "sunset",
}


def explode_daily_weather(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot and forecast day, padding shorter arrays with nulls."""
    daily_weather = snapshots.select("snapshot_id", "city", "openmeteo.daily")
    days = daily_weather.dropDuplicates(["snapshot_id"]).select(
        "*", F.posexplode("daily.time").alias("pos", "day")
    )
    return days.select(
        "snapshot_id",
        "pos",
        "city",
        parse_date(F.col("day")).alias("forecast_date"),
        *[F.get(f"daily.{key}", "pos").alias(name) for name, key in DAILY_KEYS.items()],
    )


def explode_air_forecasts(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot, pollutant and forecast entry, with its lead time in days."""
    forecasts = snapshots.select(
        "snapshot_id",
        "city",
        utc_date("fetched_at_utc").alias("fetched_on"),
        *[F.col(f"aqicn.forecast_{name}").alias(name) for name in FORECAST_POLLUTANTS],
    )
    entries = (
        forecasts.dropDuplicates(["snapshot_id"])
        .unpivot(["snapshot_id", "city", "fetched_on"], None, "pollutant", "entries")
        .select("*", F.posexplode("entries").alias("pos", "entry"))
    )
    forecast_date = parse_date(F.col("entry.day"))
    return entries.select(
        "snapshot_id",
        "pollutant",
        "pos",
        "city",
        forecast_date.alias("forecast_date"),
        F.datediff(forecast_date, "fetched_on").alias("lead_days"),
        *[
            F.col(f"entry.{name}").alias(f"{name}_value")
            for name in ("avg", "min", "max")
        ],
    )
