"""Enrich rows with the configured coordinates and time zone of their city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.operators.joins import salted_left_join

DEFAULT_TIMEZONE = "UTC"
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_FIXED_BYTES_PER_CITY = 64


def with_city_attributes(
    df: DataFrame,
    cities: DataFrame,
    spread_by: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Add ``latitude``, ``longitude`` and ``tz``. Unmatched cities get null coordinates and UTC.

    Broadcast ``cities`` if its estimated size fits ``broadcast_limit``; otherwise salt the join.
    """
    row_bytes = F.octet_length("city") + F.octet_length("tz") + _FIXED_BYTES_PER_CITY
    if (cities.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_limit:
        enriched = df.join(F.broadcast(cities), "city", "left")
    else:
        enriched = salted_left_join(df, cities, ["city"], spread_by)
    return enriched.fillna({"tz": DEFAULT_TIMEZONE})
