"""Tests that load jobs write both valid and quarantined records. Malformed inputs are synthetic."""

from __future__ import annotations

from airloom import schemas
from airloom.plans import loading
from tests import samples
from tests.samples import at, make_df, make_response


def values(table, *columns):
    return sorted(map(tuple, table.read().select(*columns).collect()))


def test_responses_are_loaded_or_quarantined_once_with_raw_bodies(spark, tmp_path):
    air = [
        make_response(1, 0, samples.make_air_body()),
        make_response(2, 1, "<html>Bad gateway", http_status=502),
    ]
    weather = [
        make_response(1, 0, samples.make_weather_body()),
        make_response(2, 1, '{"hourly": '),
    ]
    responses = [
        make_df(spark, feed * 2, schemas.RESPONSES_SCHEMA) for feed in (air, weather)
    ]
    for _ in range(2):
        accepted, quarantine = loading.load_responses(*responses, str(tmp_path))
    assert values(accepted, "source", "body") == [
        ("air", air[0]["body"]),
        ("weather", weather[0]["body"]),
    ]
    assert values(quarantine, "run_id", "body") == [
        (2, "<html>Bad gateway"),
        (2, '{"hourly": '),
    ]


def test_snapshot_files_are_parsed_or_quarantined_once(spark, tmp_path):
    documents = [samples.make_snapshot(0, 42), '{"city": "Al', '{"city": "Alder"}']
    files = make_df(
        spark,
        map(samples.snapshot_file, range(3), documents),
        schemas.SNAPSHOT_FILES_SCHEMA,
    )
    for _ in range(2):
        accepted, quarantine = loading.load_snapshot_files(files, str(tmp_path))
    assert values(accepted, "aqicn.aqi", "openmeteo.hourly_temps") == [
        (42, [4, 7.5, 6])
    ]
    assert values(quarantine, "status", "content") == [
        ("corrupt", documents[1]),
        ("incomplete", documents[2]),
    ]


def test_daily_file_rows_are_unioned_by_name_or_quarantined_once(spark, tmp_path):
    files = [
        samples.make_feature_file(
            1, "city,timestamp,aqi", f"A,{at(0).isoformat()},7", "A,soon,8"
        ),
        samples.make_feature_file(
            2, "temp_c,timestamp,city", f"3.5,{at(1).isoformat()},B", "1,2,3,4"
        ),
    ]
    for _ in range(2):
        loaded = loading.load_daily_files(
            make_df(spark, files, schemas.FEATURE_FILES_SCHEMA), str(tmp_path)
        )
    assert values(loaded.accepted, "city", "aqi", "temp_c") == [
        ("A", 7, None),
        ("B", None, 3.5),
    ]
    assert values(loaded.quarantine, "verdict", "line") == [
        ("bad_key", "A,soon,8"),
        ("too_many_fields", "1,2,3,4"),
    ]
