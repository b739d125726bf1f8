"""Per-city regression models with closed-form solutions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.features.hourly import compute_hourly_aqi, value_at_hour_offset
from airloom.functions.air_quality import clip_aqi
from airloom.functions.clock import start_of_hour
from airloom.operators.least_squares import fit_per_key
from airloom.sources.tables import get_readings_with_aqi

MIN_OBSERVATIONS = 48
FORECAST_HOURS = 72
WEATHER_COEFFICIENT_COLUMNS = {
    "temp_c": "b_temp",
    "humidity_pct": "b_humidity",
    "windspeed_kmh": "b_wind",
}


def city_weather_regression(readings: DataFrame) -> DataFrame:
    """Regress each city's AQI on temperature (Celsius), humidity (%) and wind speed (km/h)."""
    fits = fit_per_key(
        get_readings_with_aqi(readings),
        ["city"],
        list(WEATHER_COEFFICIENT_COLUMNS),
        "aqi",
    )
    return fits.filter(F.col("n") >= MIN_OBSERVATIONS).select(
        "city",
        F.col("n").alias("n_readings"),
        "intercept",
        *[
            F.col("slopes")[name].alias(alias)
            for name, alias in WEATHER_COEFFICIENT_COLUMNS.items()
        ],
        "rmse",
    )


def recursive_aqi_forecast(
    readings: DataFrame, hours: int = FORECAST_HOURS
) -> DataFrame:
    """Fit an AR(2) model per city and forecast recursively, one hour at a time."""
    series = compute_hourly_aqi(readings).withColumns(
        {
            "previous": value_at_hour_offset("aqi", -1),
            "before_previous": value_at_hour_offset("aqi", -2),
        }
    )
    fits = fit_per_key(series, ["city"], ["previous", "before_previous"], "aqi").filter(
        (F.col("n") >= MIN_OBSERVATIONS) & F.col("slopes").isNotNull()
    )
    origins = (
        series.filter(F.col("previous").isNotNull())
        .groupBy("city")
        .agg(
            F.max("hour").alias("origin"),
            F.array(F.max_by("previous", "hour"), F.max_by("aqi", "hour")).alias(
                "start"
            ),
        )
    )

    def append_forecast(history: Column, _: Column) -> Column:
        next_aqi = (
            F.col("intercept")
            + F.col("slopes.previous") * F.element_at(history, -1)
            + F.col("slopes.before_previous") * F.element_at(history, -2)
        )
        return F.array_append(history, clip_aqi(next_aqi))

    steps = F.sequence(F.lit(1), F.lit(hours))
    forecasts = F.slice(F.aggregate(steps, "start", append_forecast), -hours, hours)
    exploded_forecasts = F.explode(F.map_from_arrays(steps, forecasts)).alias(
        "step", "predicted_aqi"
    )
    forecast_hour = start_of_hour(F.col("origin") + F.col("step")).alias(
        "forecast_hour"
    )
    return (
        fits.join(origins, "city")
        .select("city", "origin", exploded_forecasts)
        .select("city", "step", forecast_hour, "predicted_aqi")
    )
