"""Builders for small test inputs. All locations, stations and values are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airloom import schemas
from airloom.sources.responses import HOURLY_KEYS, STATION_KEYS

Record = dict[str, Any]

START = datetime(2025, 3, 5, tzinfo=UTC)
CITY = "Alder"


def at(hours: float, microseconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(hours=hours, microseconds=microseconds)


def make_df(
    spark: SparkSession, records: Iterable[Record], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from records, filling missing fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def collect_records(df: DataFrame, *sort_cols: str) -> list[Record]:
    """Collect rows as dicts sorted by ``sort_cols``, with timestamps in UTC."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_cols]
    )


def collect_column(df: DataFrame, column: str, *sort_cols: str) -> list[Any]:
    """Collect one column's values, sorted by ``sort_cols`` or, by default, the column itself."""
    return [row[column] for row in collect_records(df, *(sort_cols or [column]))]


def write_tables(folder: Path, **tables: list[Record]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in schemas.INPUT_TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def reading(reading_id: int, hours: float, aqi: float | None, **fields: Any) -> Record:
    """Build a reading whose ``stored_at`` defaults to its event time."""
    timestamps = {"ts": at(hours), "stored_at": at(hours)}
    return {"reading_id": reading_id, "city": CITY, "aqi": aqi, **timestamps, **fields}


def forecast(first_day: datetime, *means: float | None) -> list[Record]:
    """Build a pollutant forecast for consecutive days."""
    return [
        {
            "avg": mean,
            "day": f"{first_day + timedelta(days=day):%Y-%m-%d}",
            "max": 200,
            "min": 1,
        }
        for day, mean in enumerate(means)
    ]


def make_daily_block(first_day: datetime) -> Record:
    """Build three days of daily weather data as parallel lists."""
    days = [f"{first_day + timedelta(days=day):%Y-%m-%d}" for day in range(3)]
    return {name: [3.5, 0, 21] for name in schemas.DAILY_WEATHER_SCHEMA.names} | {
        "time": days,
        "sunrise": [f"{day}T06:10" for day in days],
        "sunset": [f"{day}T18:20" for day in days],
    }


def make_air_body(aqi: Any = 80, timestamp: datetime = START) -> Record:
    """Build a valid air quality API response body."""
    return {
        "status": "ok",
        "data": {
            "aqi": aqi,
            "dominentpol": "pm25",
            "city": {"geo": [1.5, 2.5], "name": "Mill Road"},
            "iaqi": {
                key: {"v": 70 + index}
                for index, key in enumerate(STATION_KEYS.values())
            },
            "forecast": {
                "daily": {
                    key: forecast(timestamp, 76, 0, 151)
                    for key in schemas.FORECAST_POLLUTANTS
                }
            },
        },
    }


def make_weather_body(timestamp: datetime = START) -> Record:
    """Build a valid weather API response body whose hourly values encode variable and hour."""
    midnight = timestamp.replace(hour=0, minute=0)
    hourly = {
        key: [100 * variable_index + hour + 0.5 for hour in range(30)]
        for variable_index, key in enumerate(HOURLY_KEYS.values())
    }
    times = [f"{midnight + timedelta(hours=hour):%Y-%m-%dT%H:%M}" for hour in range(30)]
    current_weather = {
        "temperature": 21.5,
        "windspeed": 8,
        "winddirection": 90,
        "weathercode": 3,
    }
    return {
        "utc_offset_seconds": 20_700,
        "current_weather": current_weather,
        "hourly": {"time": times, **hourly},
        "daily": make_daily_block(timestamp),
    }


def make_response(
    run_id: int, hours: float, body: Record | str | None, **fields: Any
) -> Record:
    """Build a row for an API response table."""
    body_text = json.dumps(body) if isinstance(body, dict) else body
    response = {"fetched_at": at(hours), "http_status": 200, "body": body_text}
    return {"run_id": run_id, "city": CITY, **response, **fields}


def make_snapshot(hours: float, aqi: Any = 80, **fields: Any) -> Record:
    """Build a fully populated snapshot."""
    air = {
        field.name: 60
        for field in schemas.AIR_RECORD_SCHEMA
        if field.dataType == schemas.DOUBLE
    }
    air |= {
        "source": "air",
        "station": "Mill Road",
        "dominant_pollutant": "pm25",
        "aqi": aqi,
    }
    for pollutant in schemas.FORECAST_POLLUTANTS:
        air[f"forecast_{pollutant}"] = forecast(at(hours - 24), 65, 50.9, 101, 0)
    weather: Record = {"source": "weather", "daily": make_daily_block(at(hours))}
    for field in schemas.WEATHER_RECORD_SCHEMA:
        weather.setdefault(
            field.name, [4, 7.5, 6] if field.dataType == schemas.DOUBLES else 12
        )
    location = {"city": CITY, "latitude": 1.5, "longitude": 2.5}
    return {
        "fetched_at_utc": at(hours),
        **location,
        "aqicn": air,
        "openmeteo": weather,
        **fields,
    }


def snapshot_file(file_id: int, document: Record | str, **fields: Any) -> Record:
    """Build a row for the snapshot files table."""
    if isinstance(document, dict):
        document = json.dumps(document, indent=2, default=datetime.isoformat)
    metadata = {"collector_id": 1, "file_name": f"raw_{file_id}.json"}
    return {"file_id": file_id, **metadata, "content": document, **fields}


def make_feature_file(file_id: int, *lines: str, **fields: Any) -> Record:
    """Build a row for the table of daily feature CSV files."""
    metadata = {
        "collector_id": 1,
        "folder": "features",
        "file_name": f"features_{file_id}.csv",
    }
    return {
        "file_id": file_id,
        **metadata,
        "content": "\n".join([*lines, ""]),
        **fields,
    }


def make_log_entry(
    entry_id: int, stage: str, detail: str = "", **fields: Any
) -> Record:
    """Build a collector log entry whose status defaults to ``success``."""
    entry = {
        "ts": at(0, entry_id),
        "stage": stage,
        "status": "success",
        "detail": detail,
    }
    return {"entry_id": entry_id, "collector_id": 1, **entry, **fields}
