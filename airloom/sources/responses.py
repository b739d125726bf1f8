"""Validate and flatten air quality and weather API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airloom import schemas
from airloom.functions import clock
from airloom.functions import json_values as js
from airloom.operators.frames import named, with_columns_evaluated_once
from airloom.operators.ranking import latest
from airloom.schemas import DOUBLE, DOUBLES, STRING, STRINGS, VARIANT, record
from airloom.sources.cities import with_city_attributes

AIR = "air"
WEATHER = "weather"
MISSING = "missing"
HOURS_RETAINED = 24

# Maps air quality record fields to the API's keys in data.iaqi.
STATION_KEYS = {
    "pm25_iaqi": "pm25",
    "pm10_iaqi": "pm10",
    "no2_iaqi": "no2",
    "o3_iaqi": "o3",
    "co_iaqi": "co",
    "so2_iaqi": "so2",
    "temperature_c": "t",
    "humidity_pct": "h",
    "pressure_hpa": "p",
    "wind_speed": "w",
}
# Maps weather record fields to the API's keys in the current_weather and hourly objects.
CURRENT_KEYS = {
    "current_temp_c": "temperature",
    "current_wind_kmh": "windspeed",
    "current_wind_dir": "winddirection",
    "weathercode": "weathercode",
}
HOURLY_KEYS = {
    "hourly_temp_c": "temperature_2m",
    "hourly_humidity": "relativehumidity_2m",
    "apparent_temp_c": "apparent_temperature",
    "precipitation_mm": "precipitation",
    "rain_mm": "rain",
    "windspeed_kmh": "windspeed_10m",
    "winddir_deg": "winddirection_10m",
    "windgusts_kmh": "windgusts_10m",
    "uv_index": "uv_index",
    "visibility_m": "visibility",
    "pressure_hpa": "surface_pressure",
    "cloudcover_pct": "cloudcover",
    "dewpoint_c": "dewpoint_2m",
}
DAY_LIST_KEYS = {
    "hourly_temps": "temperature_2m",
    "hourly_winds": "windspeed_10m",
    "hourly_humidity_arr": "relativehumidity_2m",
}
# Maps hourly forecast table columns to the API's keys in the hourly object.
FORECAST_KEYS = {
    "temp_c": "temperature_2m",
    "humidity_pct": "relativehumidity_2m",
    "windspeed_kmh": "windspeed_10m",
    "precipitation_mm": "precipitation",
}

_WEATHER_TYPES = schemas.get_field_types(schemas.WEATHER_RECORD_SCHEMA)

AIR_BODY_SCHEMA = record(
    status=STRING,
    data=record(
        aqi=DOUBLE,
        dominentpol=VARIANT,
        city=record(name=VARIANT),
        iaqi=record(**dict.fromkeys(STATION_KEYS.values(), record(v=DOUBLE))),
        forecast=record(
            daily=record(
                **dict.fromkeys(schemas.FORECAST_POLLUTANTS, schemas.FORECAST_TYPE)
            )
        ),
    ),
)
WEATHER_BODY_SCHEMA = record(
    current_weather=record(
        **{key: _WEATHER_TYPES[name] for name, key in CURRENT_KEYS.items()}
    ),
    hourly=record(**dict.fromkeys(HOURLY_KEYS.values(), DOUBLES)),
    daily=schemas.DAILY_WEATHER_SCHEMA,
)
# Only the fields needed to validate a body and read its main metric. The parser skips the rest.
AIR_MINIMAL_SCHEMA = record(status=STRING, data=record(aqi=DOUBLE))
WEATHER_MINIMAL_SCHEMA = record(
    current_weather=record(temperature=DOUBLE), hourly=record(temperature_2m=DOUBLES)
)

_FORECAST_BODY_SCHEMA = record(
    utc_offset_seconds=DOUBLE,
    hourly=record(time=STRINGS, **dict.fromkeys(FORECAST_KEYS.values(), DOUBLES)),
)
_MIN_HTTP_ERROR_STATUS = 400


def parse_bodies(responses: DataFrame, schema: StructType) -> DataFrame:
    """Add the parsed body as ``document``, which is null for failed requests or malformed JSON."""
    success_body = F.when(F.col("http_status") < _MIN_HTTP_ERROR_STATUS, F.col("body"))
    bodies = responses.withColumn("served", success_body)
    return with_columns_evaluated_once(
        bodies, document=js.parse("served", schema)
    ).drop("served")


def validate_air_responses(
    responses: DataFrame, schema: StructType = AIR_MINIMAL_SCHEMA
) -> DataFrame:
    """Parse air quality responses into ``document`` and add a failure ``reason`` (null if valid)."""
    reason = (
        _response_error_reason()
        .when(~is_air_status_ok(), "refused")
        .when(F.col("document.data").isNull(), "incomplete")
    )
    return parse_bodies(responses, schema).withColumn("reason", reason)


def validate_weather_responses(
    responses: DataFrame, schema: StructType = WEATHER_MINIMAL_SCHEMA
) -> DataFrame:
    """Parse weather responses into ``document`` and add a failure ``reason`` (null if valid)."""
    is_incomplete = F.col("document.current_weather").isNull() | (
        _count_hourly_entries() == 0
    )
    reason = _response_error_reason().when(is_incomplete, "incomplete")
    return parse_bodies(responses, schema).withColumn("reason", reason)


def usable(validated: DataFrame) -> DataFrame:
    """Return the responses that passed validation."""
    return validated.filter(F.col("reason").isNull())


def is_air_status_ok() -> Column:
    """Check the payload status, as the air quality API can reject a request with HTTP 200."""
    return F.col("document.status").eqNullSafe("ok")


def reported_aqi() -> Column:
    """Return the overall AQI from a parsed air quality response."""
    return F.col("document.data.aqi")


def reported_temperature() -> Column:
    """Return the current temperature from a parsed weather response."""
    return F.col("document.current_weather.temperature")


def is_station_name_absent() -> Column:
    """Check whether the station name key is missing. An explicit JSON null counts as present."""
    return F.col("document.data.city.name").isNull()


def with_air_record(responses: DataFrame) -> DataFrame:
    """Validate air quality responses and add a flattened ``record`` struct.

    A missing station name defaults to the city name.
    """
    data = F.col("document.data")
    station = js.text(data["city"]["name"])
    fields = {
        "station": F.when(is_station_name_absent(), F.col("city")).otherwise(station),
        "aqi": reported_aqi(),
        "dominant_pollutant": js.text(data["dominentpol"]),
        **{name: data["iaqi"][key]["v"] for name, key in STATION_KEYS.items()},
        **{
            f"forecast_{key}": F.coalesce(data["forecast"]["daily"][key], F.array())
            for key in schemas.FORECAST_POLLUTANTS
        },
    }
    return validate_air_responses(responses, AIR_BODY_SCHEMA).withColumn(
        "record", F.struct(*named(fields))
    )


def with_weather_record(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Validate weather responses and add city attributes and a flattened ``record`` struct.

    The record holds current conditions, values for the local hour and day, and the daily forecast.
    The API's hourly arrays start at the city's local midnight. If they end before the current
    hour, the index is clamped to the last available hour.
    """
    current = F.col("document.current_weather")
    hourly = F.col("document.hourly")
    local_hour = clock.hour_of_day(clock.to_wall_clock("fetched_at", F.col("tz")))
    fields = {
        **{name: current[key] for name, key in CURRENT_KEYS.items()},
        "hour_index": F.col("hour_index"),
        **{name: F.get(hourly[key], "hour_index") for name, key in HOURLY_KEYS.items()},
        **{
            name: F.slice(hourly[key], 1, HOURS_RETAINED)
            for name, key in DAY_LIST_KEYS.items()
        },
        "daily": F.col("document.daily"),
    }
    return (
        validate_weather_responses(
            with_city_attributes(responses, cities, spread_by="run_id"),
            WEATHER_BODY_SCHEMA,
        )
        .withColumn("hour_index", F.least(local_hour, _count_hourly_entries() - 1))
        .withColumn("record", F.struct(*named(fields)))
    )


def extract_air_records(responses: DataFrame) -> DataFrame:
    """Return one flattened air quality record per run with a valid response."""
    return _select_valid_records(with_air_record(responses))


def extract_weather_records(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one flattened weather record, including ``hour_index``, per run with a valid response."""
    return _select_valid_records(with_weather_record(responses, cities))


def validate_responses(
    air_responses: DataFrame, weather_responses: DataFrame
) -> DataFrame:
    """Return two rows per run, one per ``source``, with the body and any failure ``reason``.

    An absent response is reported as missing, using the other source's city and fetch time.
    """
    message = F.when(
        F.col("reason") == "refused", js.text(js.parse_value("body"), "data")
    )
    response = F.struct(
        "city", "fetched_at", "http_status", "body", "reason", message.alias("message")
    )
    runs = pair_responses_by_run(
        validate_air_responses(air_responses),
        response,
        validate_weather_responses(weather_responses),
        response,
    )

    def build_source_struct(source: str, other_source: str) -> Column:
        source_response = F.col(source)
        response_or_fallback = F.coalesce(source_response, F.col(other_source))
        return F.struct(
            F.lit(source).alias("source"),
            *[
                response_or_fallback[name].alias(name)
                for name in ("city", "fetched_at")
            ],
            *[
                source_response[name].alias(name)
                for name in ("http_status", "body", "message")
            ],
            get_failure_reason(source_response).alias("reason"),
        )

    return runs.select(
        "run_id",
        F.inline(
            F.array(
                build_source_struct(AIR, WEATHER), build_source_struct(WEATHER, AIR)
            )
        ),
    )


def pair_responses_by_run(
    air: DataFrame, air_struct: Column, weather: DataFrame, weather_struct: Column
) -> DataFrame:
    """Return one row per run with ``air`` and ``weather`` structs, null for a missing response."""
    responses = air.select("run_id", air_struct.alias(AIR)).unionByName(
        weather.select("run_id", weather_struct.alias(WEATHER)),
        allowMissingColumns=True,
    )
    return aggregate_responses_by_run(responses)


def aggregate_responses_by_run(responses: DataFrame) -> DataFrame:
    """Pair and deduplicate each run's responses in a single aggregation."""
    return responses.groupBy("run_id").agg(
        *[F.first(source, ignorenulls=True).alias(source) for source in (AIR, WEATHER)]
    )


def get_failure_reason(response: Column) -> Column:
    """Return the failure reason for one response of a paired run, or null if it is valid."""
    return F.when(response.isNull(), MISSING).otherwise(response["reason"])


def join_responses_by_hour(
    air_responses: DataFrame, weather_responses: DataFrame
) -> DataFrame:
    """Join the latest valid air quality and weather responses for each city and hour."""

    def get_latest_per_hour(
        validated: DataFrame, source: str, metric: Column
    ) -> DataFrame:
        hour_start = clock.start_of_hour(clock.hour_number("fetched_at")).alias(
            "hour_start"
        )
        responses = usable(validated).select(
            "city", hour_start, "fetched_at", "run_id", metric
        )
        latest_responses = latest(
            responses, ["city", "hour_start"], ["fetched_at", "run_id"]
        )
        return latest_responses.drop("fetched_at").withColumnRenamed(
            "run_id", f"{source}_run_id"
        )

    air = get_latest_per_hour(
        validate_air_responses(air_responses), AIR, reported_aqi().alias("aqi")
    )
    temperature = reported_temperature().alias("current_temp_c")
    weather = get_latest_per_hour(
        validate_weather_responses(weather_responses), WEATHER, temperature
    )
    return air.join(weather, ["city", "hour_start"]).select(
        "city", "hour_start", "air_run_id", "weather_run_id", "aqi", "current_temp_c"
    )


def extract_hourly_forecasts(weather_responses: DataFrame) -> DataFrame:
    """Return one row per city and forecast hour, from the latest response covering that hour."""
    hourly_arrays = {
        name: F.col("document.hourly")[key] for name, key in FORECAST_KEYS.items()
    }
    # A city's responses from the same day cover the same hours, so only explode the latest one.
    latest_responses = (
        parse_bodies(weather_responses, _FORECAST_BODY_SCHEMA)
        .withColumn("times", F.col("document.hourly.time"))
        .groupBy("city", "document.utc_offset_seconds", "times")
        .agg(
            F.count_distinct("run_id").alias("n_answers"),
            F.max(F.struct("fetched_at", "run_id", *named(hourly_arrays))).alias(
                "answer"
            ),
        )
    )
    offset_micros = F.rint(
        F.col("utc_offset_seconds") * clock.MICROS_PER_SECOND
    ).try_cast("long")
    local_micros = F.unix_micros(clock.parse_wall_clock(F.col("time")))
    values = [F.get(f"answer.{name}", "position").alias(name) for name in FORECAST_KEYS]
    forecasts = latest_responses.select(
        "*", F.posexplode("times").alias("position", "time")
    ).select(
        "city",
        F.timestamp_micros(F.try_subtract(local_micros, offset_micros)).alias(
            "valid_at"
        ),
        "n_answers",
        F.struct("answer.fetched_at", "answer.run_id", "position", *values).alias(
            "forecast"
        ),
    )
    return (
        forecasts.filter(F.col("valid_at").isNotNull())
        .groupBy("valid_at", "city")
        .agg(F.max("forecast").alias("newest"), F.sum("n_answers").alias("n_forecasts"))
        .select(
            "city",
            "valid_at",
            "newest.run_id",
            "n_forecasts",
            *[f"newest.{name}" for name in FORECAST_KEYS],
        )
    )


def _select_valid_records(flattened: DataFrame) -> DataFrame:
    return usable(flattened).dropDuplicates(["run_id"]).select("run_id", "record.*")


def _count_hourly_entries() -> Column:
    return F.coalesce(F.array_size("document.hourly.temperature_2m"), F.lit(0))


def _response_error_reason() -> Column:
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "no_answer")
        .when(status >= _MIN_HTTP_ERROR_STATUS, "http_error")
        .when(F.col("document").isNull(), "bad_json")
    )
