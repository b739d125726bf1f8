"""Pollutant features and pollutant-weather interaction features for a snapshot."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airloom.features.weather import Weather, interaction_inputs
from airloom.functions.air_quality import category_label, category_or_unknown
from airloom.functions.numeric import null_to_zero, round_half_up
from airloom.schemas import SUB_INDICES

# Lower bounds on the two denominators, to avoid division by zero when wind speed or AQI is 0.
MIN_WIND_KMH = 0.1
MIN_AQI = 1.0


def pollutant_columns(air: Column) -> dict[str, Column]:
    """Return the AQI, dominant pollutant, sub-index and health category columns."""
    return {
        "aqi": air["aqi"],
        "dominant_poll": air["dominant_pollutant"],
        **{name: air[name] for name in SUB_INDICES},
        "aqi_cat_ordinal": category_or_unknown(air["aqi"]),
        "aqi_cat_label": category_label(air["aqi"]),
    }


def interaction_columns(air: Column, weather: Weather) -> dict[str, Column]:
    """Return features for weather-driven pollutant accumulation, dispersion and formation.

    Null pollutant and UV values are treated as zero. Null humidity or wind speed propagates to
    the features that depend on it.
    """
    inputs = interaction_inputs(weather)
    humidity = inputs["derived_humidity"]
    wind = inputs["derived_wind"]
    pm25 = null_to_zero(air["pm25_iaqi"])
    weighted_pm25 = pm25 * (1 + humidity / 100)
    features = {
        "pollution_accumulation_idx": weighted_pm25 / _clip_lower(wind, MIN_WIND_KMH),
        "ventilation_idx": wind / _clip_lower(null_to_zero(air["aqi"]), MIN_AQI) * 100,
        "humidity_pm25_interaction": humidity * pm25 / 100,
        "uv_o3_interaction": null_to_zero(weather.value("uv_index"))
        * null_to_zero(air["o3_iaqi"]),
    }
    return {name: round_half_up(value, 4) for name, value in features.items()}


def _clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip ``value`` to ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < lower_bound, lower_bound).otherwise(value)
