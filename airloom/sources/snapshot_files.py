"""Parse snapshot files, one JSON document each, into typed snapshots.

Files are read from a table, or from a directory via :func:`airloom.sources.folders.read_folder`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom import schemas
from airloom.functions import json_values as js
from airloom.functions.clock import parse_instant
from airloom.operators.frames import with_columns_evaluated_once

OK = "ok"
RECORD_KEYS = ("aqicn", "openmeteo")

# A typed struct cannot distinguish missing keys from nulls, but only missing keys get defaults.
ABSENT_KEYS = "absent_weather_keys"

TYPED_SNAPSHOT_SCHEMA = schemas.record(
    file_id=schemas.LONG,
    **schemas.get_field_types(schemas.SNAPSHOT_DOCUMENT_SCHEMA),
    **{ABSENT_KEYS: schemas.STRINGS},
)
REJECTED_FILE_SCHEMA = schemas.record(
    **schemas.get_field_types(schemas.SNAPSHOT_FILES_SCHEMA), status=schemas.STRING
)

_NAME_FIELDS = ("station", "dominant_pollutant")
_KEY_TYPES = {"city": schemas.VARIANT, "fetched_at_utc": schemas.STRING}
_AIR_TYPES = schemas.get_field_types(schemas.AIR_RECORD_SCHEMA) | dict.fromkeys(
    _NAME_FIELDS, schemas.VARIANT
)
_DOCUMENT_TYPES = (
    schemas.get_field_types(schemas.SNAPSHOT_DOCUMENT_SCHEMA)
    | _KEY_TYPES
    | {"aqicn": schemas.record(**_AIR_TYPES)}
)


def parse_snapshot_files(files: DataFrame) -> DataFrame:
    """Parse files into typed snapshots with a ``status``, keeping raw content for invalid files.

    The status is ``corrupt`` if the file is not a single JSON object, ``incomplete`` if it lacks
    the city, fetch time, air quality record or weather record, and ``ok`` otherwise.
    """
    content = F.col("content")
    air = F.col("document.aqicn")
    weather = F.col("document.openmeteo")
    parsed = with_columns_evaluated_once(
        files, document=js.parse("content", schemas.record(**_DOCUMENT_TYPES))
    )
    typed_air = air
    for name in _NAME_FIELDS:
        typed_air = typed_air.withField(name, js.text(air[name]))
    columns = {
        "latitude": F.col("document.latitude"),
        "longitude": F.col("document.longitude"),
        "aqicn": typed_air,
        "openmeteo": weather,
        "content": F.when(F.col("status") != OK, content),
    }
    with_missing_keys = with_columns_evaluated_once(
        parsed, **{ABSENT_KEYS: _find_missing_keys(content, weather)}
    )
    return (
        _with_status(with_missing_keys, [air, weather])
        .withColumns(columns)
        .drop("document")
    )


def extract_raw_records(files: DataFrame) -> DataFrame:
    """Return both records of each valid file as maps of variants, including unknown keys."""
    schema = schemas.record(**_KEY_TYPES, **dict.fromkeys(RECORD_KEYS, schemas.VARIANT))
    parsed = with_columns_evaluated_once(files, document=js.parse("content", schema))
    records = {name: js.members(F.col("document")[name]) for name in RECORD_KEYS}
    validated = _with_status(
        with_columns_evaluated_once(parsed, **records), map(F.col, RECORD_KEYS)
    )
    return validated.filter(F.col("status") == OK).select(*RECORD_KEYS)


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the typed snapshots from valid files."""
    return parsed.filter(F.col("status") == OK).select(*TYPED_SNAPSHOT_SCHEMA.names)


def rejected(parsed: DataFrame) -> DataFrame:
    """Return invalid files with their raw content and the rejection reason in ``status``."""
    return parsed.filter(F.col("status") != OK).select(*REJECTED_FILE_SCHEMA.names)


def _with_status(parsed: DataFrame, records: Iterable[Column]) -> DataFrame:
    city = js.text(F.col("document.city"))
    fetched_at = parse_instant(F.col("document.fetched_at_utc"))
    is_complete = city.isNotNull() & fetched_at.isNotNull()
    for record in records:
        is_complete &= record.isNotNull()
    status = F.when(F.col("document").isNull(), "corrupt").when(
        ~is_complete, "incomplete"
    )
    return parsed.withColumns(
        {"status": status.otherwise(OK), "city": city, "fetched_at_utc": fetched_at}
    )


def _find_missing_keys(content: Column, weather: Column) -> Column:
    """Return the weather schema keys missing from the raw JSON.

    Only records with a null field can be missing a key, so only those are parsed again.
    """
    expected_keys = schemas.WEATHER_RECORD_SCHEMA.names
    has_null = F.greatest(*[weather[name].isNull() for name in expected_keys])
    actual_keys = F.json_object_keys(F.get_json_object(content, "$.openmeteo"))
    return F.when(
        has_null, F.array_except(F.lit(expected_keys), actual_keys)
    ).otherwise(F.array())
