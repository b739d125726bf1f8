"""Proxy labels from the air quality feed's forecast, available as soon as a snapshot is ingested."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions import clock
from airloom.functions.air_quality import category, trend_direction
from airloom.functions.numeric import zero_to_null, null_to_zero
from airloom.sources.cities import with_city_attributes

FORECAST_DAYS = (1, 2)


def forecast_at_position(air: Column, position: int) -> Column:
    """Return the average PM2.5 forecast at the 1-based ``position``, regardless of its date."""
    return F.get(air["forecast_pm25"]["avg"], position - 1)


def forecast_category(forecast: Column) -> Column:
    """Return the AQI category of a forecast, treating 0 as missing."""
    return category(zero_to_null(forecast))


def forecast_trend(forecast: Column, current_pm25: Column) -> Column:
    """Return the trend direction from the current PM2.5 (0 if null) to the forecast."""
    return trend_direction(forecast - null_to_zero(current_pm25))


def target_columns(air: Column) -> dict[str, Column]:
    """Build the seven target columns of a feature row."""
    aqi = null_to_zero(air["aqi"])
    targets = {"target_aqi_current": aqi, "target_aqi_cat_current": category(aqi)}
    for day in FORECAST_DAYS:
        targets[f"target_pm25_day{day}_avg"] = forecast_at_position(air, day)
        targets[f"target_aqi_cat_day{day}"] = forecast_category(
            forecast_at_position(air, day)
        )
    targets["target_trend_direction"] = forecast_trend(
        forecast_at_position(air, 1), air["pm25_iaqi"]
    )
    return targets


def date_matched_targets(snapshots: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute targets for the next two calendar days in each city's time zone.

    The feed's forecast often starts on the previous day, so entries are matched by date rather
    than by position.
    """
    local_date = clock.utc_date(clock.to_wall_clock("fetched_at_utc", F.col("tz")))

    def get_forecast(days_ahead: int) -> Column:
        target_date = F.date_add(local_date, days_ahead).cast("string")
        position = F.array_position("aqicn.forecast_pm25.day", target_date).cast("int")
        return F.get("aqicn.forecast_pm25.avg", position - 1)

    forecasts = with_city_attributes(snapshots, cities, spread_by="snapshot_id").select(
        "snapshot_id",
        local_date.alias("local_date"),
        *[get_forecast(day).alias(f"pm25_day{day}") for day in FORECAST_DAYS],
        "aqicn.pm25_iaqi",
    )
    labels = {
        f"cat_day{day}": forecast_category(F.col(f"pm25_day{day}"))
        for day in FORECAST_DAYS
    }
    labels["trend_direction"] = forecast_trend(F.col("pm25_day1"), F.col("pm25_iaqi"))
    return (
        forecasts.dropDuplicates(["snapshot_id"]).withColumns(labels).drop("pm25_iaqi")
    )
