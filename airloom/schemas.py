"""Schema definitions for the input tables and snapshot documents."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()
DOUBLES = ArrayType(DOUBLE)
STRINGS = ArrayType(STRING)


def record(**fields: DataType) -> StructType:
    """Build a ``StructType`` with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_types(schema: StructType) -> dict[str, DataType]:
    """Map the field names of ``schema`` to their data types, for use with :func:`record`."""
    return {field.name: field.dataType for field in schema}


SUB_INDICES = ("pm25_iaqi", "pm10_iaqi", "no2_iaqi", "o3_iaqi", "co_iaqi", "so2_iaqi")
FORECAST_POLLUTANTS = ("pm25", "o3", "uvi")

FORECAST_TYPE = ArrayType(record(avg=DOUBLE, day=STRING, max=DOUBLE, min=DOUBLE))

AIR_RECORD_SCHEMA = record(
    source=STRING,
    station=STRING,
    aqi=DOUBLE,
    dominant_pollutant=STRING,
    **dict.fromkeys(SUB_INDICES, DOUBLE),
    temperature_c=DOUBLE,
    humidity_pct=DOUBLE,
    pressure_hpa=DOUBLE,
    wind_speed=DOUBLE,
    **{f"forecast_{pollutant}": FORECAST_TYPE for pollutant in FORECAST_POLLUTANTS},
)

DAILY_WEATHER_SCHEMA = record(
    time=STRINGS,
    temperature_2m_max=DOUBLES,
    temperature_2m_min=DOUBLES,
    precipitation_sum=DOUBLES,
    windspeed_10m_max=DOUBLES,
    uv_index_max=DOUBLES,
    sunrise=STRINGS,
    sunset=STRINGS,
)

WEATHER_RECORD_SCHEMA = record(
    source=STRING,
    current_temp_c=DOUBLE,
    current_wind_kmh=DOUBLE,
    current_wind_dir=DOUBLE,
    weathercode=LONG,
    hourly_temp_c=DOUBLE,
    hourly_humidity=DOUBLE,
    apparent_temp_c=DOUBLE,
    precipitation_mm=DOUBLE,
    rain_mm=DOUBLE,
    windspeed_kmh=DOUBLE,
    winddir_deg=DOUBLE,
    windgusts_kmh=DOUBLE,
    uv_index=DOUBLE,
    visibility_m=DOUBLE,
    pressure_hpa=DOUBLE,
    cloudcover_pct=DOUBLE,
    dewpoint_c=DOUBLE,
    hourly_temps=DOUBLES,
    hourly_winds=DOUBLES,
    hourly_humidity_arr=DOUBLES,
    daily=DAILY_WEATHER_SCHEMA,
)

SNAPSHOT_DOCUMENT_SCHEMA = record(
    fetched_at_utc=TIMESTAMP,
    city=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    aqicn=AIR_RECORD_SCHEMA,
    openmeteo=WEATHER_RECORD_SCHEMA,
)

MEASURES_SCHEMA = record(
    temp_c=DOUBLE,
    humidity_pct=DOUBLE,
    windspeed_kmh=DOUBLE,
    winddir_deg=DOUBLE,
    windgusts_kmh=DOUBLE,
    pressure_hpa=DOUBLE,
    uv_index=DOUBLE,
    dew_point_c=DOUBLE,
    cloudcover_pct=DOUBLE,
    visibility_m=DOUBLE,
    precipitation_mm=DOUBLE,
    rain_mm=DOUBLE,
    weathercode=LONG,
    aqi=DOUBLE,
    dominant_poll=STRING,
    **dict.fromkeys(SUB_INDICES, DOUBLE),
)

CITIES_SCHEMA = record(city=STRING, latitude=DOUBLE, longitude=DOUBLE, tz=STRING)
READINGS_SCHEMA = record(
    reading_id=LONG,
    city=STRING,
    ts=TIMESTAMP,
    stored_at=TIMESTAMP,
    **get_field_types(MEASURES_SCHEMA),
)
SNAPSHOTS_SCHEMA = record(snapshot_id=LONG, **get_field_types(SNAPSHOT_DOCUMENT_SCHEMA))
SNAPSHOT_FILES_SCHEMA = record(
    file_id=LONG, collector_id=LONG, file_name=STRING, content=STRING
)
RESPONSES_SCHEMA = record(
    run_id=LONG, city=STRING, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)
FEATURE_FILES_SCHEMA = record(
    file_id=LONG, collector_id=LONG, folder=STRING, file_name=STRING, content=STRING
)
RUN_LOG_SCHEMA = record(
    entry_id=LONG,
    collector_id=LONG,
    ts=TIMESTAMP,
    stage=STRING,
    status=STRING,
    detail=STRING,
)

INPUT_TABLE_SCHEMAS = {
    "cities": CITIES_SCHEMA,
    "readings": READINGS_SCHEMA,
    "snapshots": SNAPSHOTS_SCHEMA,
    "snapshot_files": SNAPSHOT_FILES_SCHEMA,
    "air_responses": RESPONSES_SCHEMA,
    "weather_responses": RESPONSES_SCHEMA,
    "feature_files": FEATURE_FILES_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
}
