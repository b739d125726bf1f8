"""The 68 columns of a feature row, with their types, roles and descriptions."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
    TimestampType,
)

from airloom.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP

KEY_COLUMNS = ("timestamp", "city")
EVENT_TIME_COLUMN = "timestamp"
LABEL_COLUMNS = (
    "target_aqi_current",
    "target_aqi_cat_current",
    "target_trend_direction",
)

# Names and order are the format of the feature table and of its CSV files.
_COLUMNS = (
    ("timestamp", TIMESTAMP, "Instant at which the snapshot was fetched"),
    ("city", STRING, "Place that was polled, exactly as the collector spells it"),
    ("hour", INT, "Clock hour in UTC, from 0"),
    ("day_of_week", INT, "UTC weekday, counted from Monday as 0"),
    ("month", INT, "UTC month, counted from January as 1"),
    ("day_of_year", INT, "Position of the UTC date in its year, from 1"),
    ("hour_sin", DOUBLE, "Sine of the hour on a 24-hour circle"),
    ("hour_cos", DOUBLE, "Cosine of the hour on a 24-hour circle"),
    ("month_sin", DOUBLE, "Sine of the month on a 12-month circle"),
    ("month_cos", DOUBLE, "Cosine of the month on a 12-month circle"),
    ("doy_sin", DOUBLE, "Sine of the day of the year on a 365-day circle"),
    ("doy_cos", DOUBLE, "Cosine of the day of the year on a 365-day circle"),
    ("is_weekend", INT, "Flag for the last two days of the week"),
    ("is_peak_hour", INT, "Flag for the morning and evening commute"),
    ("is_night", INT, "Flag for the hours from 22:00 to 05:59"),
    ("season", INT, "Three-month step of the year, counted from December as 0"),
    ("temp_c", DOUBLE, "Observed temperature, else this hour's forecast (degrees C)"),
    ("humidity_pct", DOUBLE, "This hour's relative humidity (percent)"),
    ("windspeed_kmh", DOUBLE, "Observed wind, else this hour's forecast (km/h)"),
    ("winddir_deg", DOUBLE, "Bearing that the wind blows from (degrees)"),
    ("windgusts_kmh", DOUBLE, "Strongest gust of this hour (km/h)"),
    ("pressure_hpa", DOUBLE, "Pressure at ground level (hPa)"),
    ("uv_index", DOUBLE, "Strength of ultraviolet radiation in this hour"),
    ("dew_point_c", DOUBLE, "Temperature at which the air saturates (degrees C)"),
    ("cloudcover_pct", DOUBLE, "Share of the sky under cloud (percent)"),
    ("visibility_m", DOUBLE, "How far one can see (m)"),
    ("precipitation_mm", DOUBLE, "Rain, showers and snow in this hour (mm)"),
    ("rain_mm", DOUBLE, "Part of the precipitation that is rain (mm)"),
    ("heat_index_c", DOUBLE, "Felt temperature in hot weather, else null (degrees C)"),
    ("wind_chill_c", DOUBLE, "Felt temperature in cold wind, else null (degrees C)"),
    ("apparent_temp_delta", DOUBLE, "How much warmer it feels than temp_c (degrees C)"),
    ("weathercode", LONG, "Kind of weather, as a WMO code"),
    ("aqi", DOUBLE, "Air quality index that the station reports"),
    ("dominant_poll", STRING, "Pollutant that sets the index"),
    ("pm25_iaqi", DOUBLE, "Index for fine dust alone"),
    ("pm10_iaqi", DOUBLE, "Index for coarse dust alone"),
    ("no2_iaqi", DOUBLE, "Index for nitrogen dioxide alone"),
    ("o3_iaqi", DOUBLE, "Index for ozone alone"),
    ("co_iaqi", DOUBLE, "Index for carbon monoxide alone"),
    ("so2_iaqi", DOUBLE, "Index for sulphur dioxide alone"),
    (
        "aqi_cat_ordinal",
        INT,
        "Health category from 0 (best) to 5, or -1 without an index",
    ),
    ("aqi_cat_label", STRING, "Name of the health category"),
    ("pollution_accumulation_idx", DOUBLE, "High when fine dust meets damp, still air"),
    ("ventilation_idx", DOUBLE, "Wind per 100 index points"),
    ("humidity_pm25_interaction", DOUBLE, "Fine dust weighted by relative humidity"),
    ("uv_o3_interaction", DOUBLE, "Ozone weighted by ultraviolet radiation"),
    ("temp_range_c", DOUBLE, "Warmest minus coldest hour of the local day (degrees C)"),
    ("temp_variance", DOUBLE, "Population variance of the local day's temperatures"),
    ("wind_variance", DOUBLE, "Population variance of the local day's wind speeds"),
    ("aqi_lag_1h", DOUBLE, "The city's previous index value"),
    ("aqi_lag_3h", DOUBLE, "The city's index 3 values back"),
    ("aqi_lag_6h", DOUBLE, "The city's index 6 values back"),
    ("aqi_lag_24h", DOUBLE, "The city's index 24 values back"),
    ("aqi_rolling_3h_mean", DOUBLE, "Mean of the previous 3 index values"),
    (
        "aqi_rolling_3h_std",
        DOUBLE,
        "Population standard deviation of the previous 3 values",
    ),
    ("aqi_rolling_6h_mean", DOUBLE, "Mean of the previous 6 index values"),
    ("aqi_rolling_24h_mean", DOUBLE, "Mean of the previous 24 index values"),
    ("aqi_rolling_24h_max", DOUBLE, "Greatest of the previous 24 index values"),
    ("aqi_change_rate_1h", DOUBLE, "Step between the two previous index values"),
    (
        "aqi_change_rate_6h",
        DOUBLE,
        "Rise across the previous 6 index values, divided by 6",
    ),
    (
        "aqi_change_rate_24h",
        DOUBLE,
        "Rise across the previous 24 index values, divided by 24",
    ),
    (
        "target_aqi_current",
        DOUBLE,
        "The index as a regression label, 0 where it is missing",
    ),
    ("target_aqi_cat_current", INT, "Health category of target_aqi_current"),
    ("target_pm25_day1_avg", DOUBLE, "Mean fine dust of the feed's first forecast day"),
    ("target_aqi_cat_day1", INT, "Health category of the first forecast day"),
    (
        "target_pm25_day2_avg",
        DOUBLE,
        "Mean fine dust of the feed's second forecast day",
    ),
    ("target_aqi_cat_day2", INT, "Health category of the second forecast day"),
    (
        "target_trend_direction",
        INT,
        "Whether fine dust is forecast to fall (-1), hold or rise (1)",
    ),
)

FEATURE_SCHEMA = StructType(
    [
        StructField(name, data_type, metadata={"comment": text})
        for name, data_type, text in _COLUMNS
    ]
)


def get_column_role(column: str) -> str:
    """Classify a column as ``key``, ``label``, other ``target`` or model input (``feature``)."""
    if column in KEY_COLUMNS:
        return "key"
    if column in LABEL_COLUMNS:
        return "label"
    return "target" if column.startswith("target_") else "feature"


def get_store_type(data_type: DataType) -> str:
    """The width-independent type under which a column is registered."""
    match data_type:
        case IntegralType():
            return "bigint"
        case FractionalType():
            return "double"
        case BooleanType() | TimestampType():
            return data_type.simpleString()
        case _:
            return "string"
