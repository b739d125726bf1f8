"""Features derived from a snapshot's weather record."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from airloom.functions.numeric import (
    array_variance,
    has_no_nulls,
    zero_to_null,
    round_half_up,
)
from airloom.functions.thermal import heat_index, wind_chill
from airloom.sources.snapshot_files import ABSENT_KEYS

# Defaults for keys missing from a snapshot file. Explicit nulls are preserved.
DEFAULTS = {
    "hourly_temp_c": 0.0,
    "hourly_humidity": 0.0,
    "windspeed_kmh": 0.0,
    "pressure_hpa": 1013.0,
    "dewpoint_c": 0.0,
    "uv_index": 0.0,
    "precipitation_mm": 0.0,
    "rain_mm": 0.0,
}
# Interaction features default to typical weather instead, since zeros would distort them.
INTERACTION_DEFAULTS = {"hourly_humidity": 50.0, "current_wind_kmh": 10.0}


@dataclass(frozen=True)
class Weather:
    """Column accessor for a snapshot's weather record. Keys can be absent only if ``from_files``."""

    from_files: bool = False

    def value(self, key: str, defaults: Mapping[str, float] = DEFAULTS) -> Column:
        """Return a field of the record, or its default if the key was absent."""
        field = F.col(f"openmeteo.{key}")
        if self.from_files and key in defaults:
            return F.when(F.array_contains(ABSENT_KEYS, key), defaults[key]).otherwise(
                field
            )
        return field

    def preferred(self, key: str, fallback_key: str) -> Column:
        """Return the field ``key``, or the unmodified ``fallback_key`` field if it is null or zero."""
        return F.coalesce(zero_to_null(self.value(key)), self.value(fallback_key))

    @cached_property
    def temperature(self) -> Column:
        """The observed temperature, falling back to the forecast for the current hour."""
        return self.preferred("current_temp_c", "hourly_temp_c")

    @cached_property
    def wind_speed(self) -> Column:
        """The observed wind speed, falling back to the forecast for the current hour."""
        return self.preferred("current_wind_kmh", "windspeed_kmh")


def measured_columns(weather: Weather) -> dict[str, Column]:
    """Build the 13 columns describing weather conditions at snapshot time."""
    return {
        "temp_c": weather.temperature,
        "humidity_pct": weather.value("hourly_humidity"),
        "windspeed_kmh": weather.wind_speed,
        "winddir_deg": weather.preferred("winddir_deg", "current_wind_dir"),
        **{
            key: weather.value(key)
            for key in ("windgusts_kmh", "pressure_hpa", "uv_index")
        },
        "dew_point_c": weather.value("dewpoint_c"),
        **{key: weather.value(key) for key in ("cloudcover_pct", "visibility_m")},
        **{
            key: weather.value(key)
            for key in ("precipitation_mm", "rain_mm", "weathercode")
        },
    }


def thermal_columns(weather: Weather) -> dict[str, Column]:
    """Build the heat index, wind chill and apparent temperature delta columns."""
    columns = {
        "heat_index_c": heat_index(
            weather.temperature, weather.value("hourly_humidity")
        ),
        "wind_chill_c": wind_chill(weather.temperature, weather.wind_speed),
        "apparent_temp_delta": weather.value("apparent_temp_c") - weather.temperature,
    }
    return {name: round_half_up(value, 2) for name, value in columns.items()}


def interaction_inputs(weather: Weather) -> dict[str, Column]:
    """Return the humidity and wind inputs for the interaction features."""
    return {
        "derived_humidity": weather.value("hourly_humidity", INTERACTION_DEFAULTS),
        "derived_wind": weather.value("current_wind_kmh", INTERACTION_DEFAULTS),
    }


def diurnal_columns(weather: Weather) -> dict[str, Column]:
    """Compute temperature range, temperature variance and wind variance over the local day."""
    temperatures = weather.value("hourly_temps")
    return {
        "temp_range_c": _series_range(temperatures),
        "temp_variance": _series_variance(temperatures),
        "wind_variance": _series_variance(weather.value("hourly_winds")),
    }


def humidity_swing_columns(weather: Weather) -> dict[str, Column]:
    """Compute humidity range and variance over the local day. These are not in the feature row."""
    humidities = weather.value("hourly_humidity_arr")
    return {
        "humidity_range": _series_range(humidities),
        "humidity_variance": _series_variance(humidities),
    }


def is_usable_series(values: Column) -> Column:
    """Check that an hourly array has at least two elements and no nulls. Never returns null."""
    return has_no_nulls(values) & (F.array_size(values) >= 2)


def _series_range(values: Column) -> Column:
    return F.when(
        is_usable_series(values),
        round_half_up(F.array_max(values) - F.array_min(values), 2),
    )


def _series_variance(values: Column) -> Column:
    return F.when(F.array_size(values) >= 2, round_half_up(array_variance(values), 4))
