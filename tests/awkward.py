"""Generate small input tables with edge cases, malformed records and skewed keys.

All content is synthetic, including the corrupted JSON and CSV text. Values fall on thresholds,
timestamps lie within a microsecond of each boundary, and every table has one hot key.
"""

from __future__ import annotations

import json
from itertools import cycle
from math import nan
from random import Random
from typing import Any

from airloom import schemas
from tests import samples
from tests.samples import Record, at

SKEWED_CITY = "Alder, Old Town"
TIME_ZONES = {
    SKEWED_CITY: "Asia/Kathmandu",
    "Ébra 新区": "America/Denver",
    'O\'Hare "Field"': "UTC",
}
UNLISTED_CITIES = ("ALDER, OLD TOWN", " Birch ")

_CITIES = (SKEWED_CITY, SKEWED_CITY, *TIME_ZONES, *UNLISTED_CITIES)
_AQI_VALUES = (
    -1,
    -0.5,
    0,
    50,
    50.9,
    51,
    100.25,
    150.5,
    151,
    163,
    177.7,
    200,
    301,
    500,
    501,
    None,
)
_MEASUREMENT_VALUES = (
    0,
    0.05,
    4.8,
    4.9,
    9.9,
    10,
    27,
    27.1,
    35.5,
    55,
    65,
    70,
    -3.2,
    None,
)
_WRONG_TYPE_VALUES = ("-", "12", "", "NaN", True, [], {}, [[]], 7, 2.5, 0, None)
_INVALID_TIMESTAMPS = (
    "2025-02-30T10:00:00Z",
    "2025-03-05T24:00:00Z",
    "2025-03-05 10:00:00Z",
    "now",
    "",
)
_NUMERIC_STRINGS = (
    "12",
    "-3",
    "+4",
    "1.5e1",
    ".5",
    "7.",
    "",
    "-",
    "nan",
    "inf",
    "64%",
    "1e999",
    "1d",
)
_SNAPSHOT_HOURS = (10 * 24, 13 * 24)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[Record]]:
    """Generate records for every input table, keyed by table name."""
    rng = Random(seed)
    cities = [
        {"city": city, "latitude": 1, "longitude": 2, "tz": tz}
        for city, tz in TIME_ZONES.items()
    ]
    return {
        "cities": cities,
        "readings": _generate_readings(rng),
        "snapshots": _generate_snapshots(rng),
        "snapshot_files": _generate_snapshot_files(rng),
        **_generate_responses(rng),
        "feature_files": _generate_feature_files(rng),
        "run_log": _generate_run_log(rng),
    }


def _generate_readings(rng: Random) -> list[Record]:
    double_columns = [
        field.name
        for field in schemas.MEASURES_SCHEMA
        if field.dataType == schemas.DOUBLE
    ]
    stuck_values = {"aqi": 160, "pm25_iaqi": 160, "pm10_iaqi": None}
    override_cycle = cycle(
        [
            {},
            stuck_values,
            {},
            {**stuck_values, "aqi": nan},
            {},
            {},
            {**stuck_values, "pm10_iaqi": 9},
        ]
    )
    rows = []
    for city in _CITIES:
        hours = rng.choice([-24 * 370, -48, 0])
        while hours < 7 * 24:
            overrides = next(override_cycle)
            for _ in range(rng.choice([1, 5, 6, 30])):
                hours += rng.choices([0, 0.5, 1, 8], [3, 6, 40, 1])[0]
                ts = at(hours, rng.choice([0] * 20 + [1, 1, -1]))
                delay = at(rng.choice([0] * 9 + [1, 3, 50]), rng.choice([0, 1])) - at(0)
                rows.append(
                    {
                        name: rng.choice([*_MEASUREMENT_VALUES, nan])
                        for name in double_columns
                    }
                    | {
                        "city": city,
                        "ts": ts,
                        "stored_at": ts + delay,
                        "aqi": rng.choice(_AQI_VALUES),
                    }
                    | {
                        "dominant_poll": rng.choice(["pm25", "PM25", "o3", "", None]),
                        **overrides,
                    }
                    | ({"humidity_pct": 55.3} if city == "Ébra 新区" else {})
                    | {"so2_iaqi": None}
                )
            hours = max(hours, -48)
    rows += [
        {**rows[100], "aqi": rng.choice(_AQI_VALUES)} for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    return [{"reading_id": reading_id, **row} for reading_id, row in enumerate(rows)]


def _generate_snapshot(rng: Random, hours: float) -> Record:
    document = samples.make_snapshot(
        hours, rng.choice(_AQI_VALUES), city=rng.choice(_CITIES)
    )
    document["aqicn"]["station"] = rng.choice(
        ["Mill Road, alder, old town", "ÉBRA 新区", "Birch"]
    )
    for provider in ("aqicn", "openmeteo"):
        document[provider] = _randomize_values(document[provider], rng)
    return document


def _generate_snapshots(rng: Random) -> list[Record]:
    rows = [
        {
            "snapshot_id": snapshot_id,
            **_generate_snapshot(rng, rng.randrange(*_SNAPSHOT_HOURS)),
        }
        for snapshot_id in range(400)
    ]
    return _with_duplicates(rows, rng)


def _generate_snapshot_files(rng: Random) -> list[Record]:
    rows = []
    for file_id in range(400):
        hours = rng.randrange(120, 200)
        document = _generate_snapshot(rng, hours) | {
            "fetched_at_utc": _generate_timestamp_string(rng, hours)
        }
        if document["aqicn"] and rng.random() < 0.2:
            document["aqicn"]["Extra key"] = rng.choice(_WRONG_TYPE_VALUES)
        metadata = {
            "collector_id": file_id % 3,
            "file_name": f"raw_{file_id % 100}.json",
        }
        rows.append(
            samples.snapshot_file(
                file_id, _serialize_with_corruption(document, rng), **metadata
            )
        )
    return rows


def _generate_responses(rng: Random) -> dict[str, list[Record]]:
    tables: dict[str, list[Record]] = {"air_responses": [], "weather_responses": []}
    for run_id in range(500):
        hours = rng.randrange(300, 360) / 2
        city = rng.choice(_CITIES)
        bodies = samples.make_air_body(
            rng.choice(_AQI_VALUES), at(hours)
        ), samples.make_weather_body(at(hours))
        for rows, body in zip(tables.values(), bodies, strict=True):
            status = rng.choice([200] * 30 + [399, 400, 503, None])
            text = None if status is None else _serialize_with_corruption(body, rng)
            fields = {
                "city": rng.choice([city] * 9 + [SKEWED_CITY]),
                "http_status": status,
            }
            delay = rng.choice([0] * 9 + [30])
            if rng.random() < 0.95:
                rows.append(
                    samples.make_response(run_id, hours + delay, text, **fields)
                )
    return {name: _with_duplicates(rows, rng) for name, rows in tables.items()}


def _generate_feature_files(rng: Random) -> list[Record]:
    def generate_csv_field(column: str) -> str:
        match column:
            case "timestamp":
                return _generate_timestamp_string(rng, rng.randrange(150, 180))
            case "city":
                text = rng.choice([*_CITIES, ""])
            case "dominant_poll" | "note":
                text = rng.choice(["pm25", "a,b", " O3", ""])
            case _:
                return rng.choice(
                    _NUMERIC_STRINGS[:3]
                    if column == "visibility_m"
                    else _NUMERIC_STRINGS
                )
        return '"' + text.replace('"', '""') + '"' if {",", '"'} & set(text) else text

    rows = []
    for file_id in range(80):
        header = ["timestamp", "city", "note", *schemas.MEASURES_SCHEMA.names]
        header = rng.sample(header, len(header) - rng.randrange(3))
        lines = [",".join(header)]
        for _ in range(rng.randrange(12)):
            line = ",".join(map(generate_csv_field, header))
            lines.append(
                rng.choice(
                    [line] * 9 + ["", lines[0], lines[-1], line + ",", line[:30]]
                )
            )
        newline = rng.choice(["\n", "\r\n"])
        content = rng.choice(
            [newline.join(lines) + newline] * 6 + [newline.join(lines), "", newline]
        )
        metadata = {
            "collector_id": rng.choice([0, 0, 0, *range(1, 9)]),
            "folder": rng.choice(["features", "backup"]),
            "file_name": f"features_{rng.randrange(4)}.csv",
        }
        rows.append(samples.make_feature_file(file_id, content=content, **metadata))
    return rows


def _generate_run_log(rng: Random) -> list[Record]:
    rows = []
    for entry_id in range(700):
        stage = rng.choice(["stage1", "stage2", "stage3"])
        status = rng.choice(["success"] * 4 + ["error"])
        if status == "error":
            detail = rng.choice(
                ["", "timeout", "timeout\nline 2", "Timeout\r\n", "émigré"]
            )
        elif stage == "stage3":
            detail = _serialize_with_corruption(
                {"store_upload": rng.random() < 0.5, "feature_count": 68}, rng
            )
        else:
            detail = (
                rng.choice(["", "raw/", "C:\\raw\\"]) + f"raw_{rng.randrange(110)}.json"
            )
        fields = {
            "collector_id": rng.choice([0, 0, 0, 1, 2]),
            "ts": at(rng.randrange(200) / 4, 7),
        }
        rows.append(
            samples.make_log_entry(entry_id, stage, detail, status=status, **fields)
        )
    return _with_duplicates(rows, rng)


def _with_duplicates(rows: list[Record], rng: Random) -> list[Record]:
    return rows + rng.sample(rows, 10) + [rows[0]] * (len(rows) // 2)


def _generate_timestamp_string(rng: Random, hours: int) -> str:
    valid_timestamps = [
        at(hours).isoformat(),
        f"{at(hours):%Y-%m-%dT%H:%M:%S}.0Z",
        f"{at(hours + 5.75):%Y-%m-%dT%H:%M:%S}+05:45",
        f"{at(hours - 5):%Y-%m-%dT%H:%M:%S}.000001-05:00",
    ]
    return rng.choice(valid_timestamps if rng.random() < 0.9 else _INVALID_TIMESTAMPS)


def _randomize_values(value: Any, rng: Random, field_name: str = "") -> Any:
    """Randomly replace values, insert nulls and truncate lists, preserving the declared types."""
    if rng.random() < 0.05:
        return None
    match value:
        case dict():
            return {
                key: _randomize_values(child, rng, key) for key, child in value.items()
            }
        case list():
            return [
                _randomize_values(entry, rng, field_name)
                for entry in value[: rng.choice([0, 1, 2, 9, 9, 9])]
            ]
        case str() if field_name in ("day", "time"):
            return rng.choice([value] * 9 + ["2025-02-30", "2025-3-16", "2025-03-17"])
        case int() | float() if field_name not in ("aqi", "weathercode"):
            return rng.choice([value, *_MEASUREMENT_VALUES])
    return value


def _inject_schema_errors(value: Any, rng: Random) -> Any:
    """Randomly drop keys and substitute values of the wrong type at any nesting depth."""
    if rng.random() < 0.02:
        return rng.choice(_WRONG_TYPE_VALUES)
    match value:
        case dict():
            return {
                key: _inject_schema_errors(value[key], rng)
                for key in value
                if rng.random() > 0.03
            }
        case list():
            return [_inject_schema_errors(entry, rng) for entry in value]
    return value


def _serialize_with_corruption(document: Record, rng: Random) -> str:
    if rng.random() < 0.7:
        document = _inject_schema_errors(document, rng)
    text = json.dumps(
        document, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    corrupt_variants = [
        "",
        "<html>Busy</html>",
        text[:-1],
        text[:80],
        text + "}",
        f"[{text}]",
    ]
    corrupt_variants += [text + text, f"{text},{text}", text.replace('"', "'")]
    return (
        rng.choice(corrupt_variants)
        if rng.random() < 0.1
        else text + rng.choice(["", "\n"])
    )
