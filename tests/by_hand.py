"""Helpers for running queries on small inputs and checking them against hand-computed results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from airloom.queries import discover_queries
from tests import samples
from tests.compare import assert_same_rows
from tests.samples import Record, make_df, write_tables

# Five hours ahead of UTC all year.
LOCATIONS = [
    {"city": samples.CITY, "latitude": 1, "longitude": 2, "tz": "Asia/Karachi"}
]


@dataclass(frozen=True)
class QueryRunner:
    """Runs a query on the given tables and a one-row cities table. All other tables are empty."""

    spark: SparkSession
    folder: Path

    def __call__(self, name: str, **tables: list[Record]) -> DataFrame:
        return discover_queries()[name](
            self.spark, write_tables(self.folder, cities=LOCATIONS, **tables)
        )


def assert_rows(actual_df: DataFrame, *expected_rows: Sequence[Any]) -> None:
    """Assert that the DataFrame has exactly these rows, in any order. Values follow column order."""
    records = [dict(zip(actual_df.columns, row, strict=True)) for row in expected_rows]
    assert_same_rows(
        actual_df,
        make_df(actual_df.sparkSession, records, actual_df.schema.toNullable()),
    )


def series(
    aqi_by_hour: dict[float, float | None], first_id: int = 0, **fields: Any
) -> list[Record]:
    """Build readings from a mapping of hours since the start time to AQI values."""
    entries = enumerate(aqi_by_hour.items(), first_id)
    return [
        samples.reading(reading_id, hours, aqi, **fields)
        for reading_id, (hours, aqi) in entries
    ]


def make_snapshot_row(
    snapshot_id: int,
    hours: float,
    weather: Record | None = None,
    city: str = samples.CITY,
    **air,
) -> Record:
    """Build a complete snapshot, overriding the given air quality and weather fields."""
    snapshot = samples.make_snapshot(hours, snapshot_id=snapshot_id, city=city)
    return snapshot | {
        "aqicn": snapshot["aqicn"] | air,
        "openmeteo": snapshot["openmeteo"] | (weather or {}),
    }
