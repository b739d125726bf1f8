"""Epoch-based time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Spark JSON and CSV options that preserve microsecond precision in timestamps.
ISO_TEXT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}

# Years 1 to 9999. A UTC offset can push a placeholder like 0001-01-01 out of this range.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_MINUTE_PATTERN = rf"{_DATE_PATTERN}T\d\d:\d\d"
_TIMESTAMP_PATTERN = rf"{_MINUTE_PATTERN}:\d\d(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)"


def hour_number(instant: Column | str) -> Column:
    """Return whole hours since the epoch, so consecutive hours map to consecutive integers."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR)


def start_of_hour(epoch_hour: Column) -> Column:
    """Return the timestamp at the start of ``epoch_hour``."""
    return F.timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)


def hour_of_day(instant: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(hour_number(instant), F.lit(24)).cast("int")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def to_wall_clock(instant: Column | str, time_zone: Column) -> Column:
    """Shift a timestamp so the UTC functions above return local time in ``time_zone``."""
    return F.from_utc_timestamp(instant, time_zone)


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with seconds and a UTC offset, or return null if invalid."""
    instant = _null_unless_matches(text, _TIMESTAMP_PATTERN).try_cast("timestamp")
    return F.when(F.unix_seconds(instant).between(*_EPOCH_SECONDS_RANGE), instant)


def parse_wall_clock(text: Column) -> Column:
    """Parse a naive ``yyyy-MM-ddTHH:mm`` timestamp as UTC, or return null if invalid."""
    return F.concat(
        _null_unless_matches(text, _MINUTE_PATTERN), F.lit(":00Z")
    ).try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, or return null if invalid."""
    return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)
