"""Tests for ingestion and time-based features against hand-computed results.

API errors and malformed responses are synthetic.
"""

from __future__ import annotations

from datetime import date

import pytest

from tests.by_hand import assert_rows, make_snapshot_row, series
from tests.samples import (
    CITY,
    make_air_body,
    at,
    make_daily_block,
    forecast,
    reading,
    make_response,
    make_weather_body,
)


def test_quarantine_reports_first_matching_reason(run):
    air = [
        make_response(1, 0, make_air_body()),
        make_response(2, 0, None, http_status=None),
        make_response(3, 0, {"status": "OK", "data": "Invalid key"}),
        make_response(4, 0, {"status": "ok", "data": "none"}),
    ]
    weather = [
        make_response(1, 0, make_weather_body() | {"hourly": {"temperature_2m": []}}),
        make_response(2, 0, make_weather_body(), http_status=400),
        make_response(3, 0, '{"current_weather": {'),
        make_response(5, 0, make_weather_body(), city="Birch"),
    ]
    assert_rows(
        run("response_quarantine", air_responses=air * 2, weather_responses=weather),
        (1, "weather", CITY, 200, "incomplete", None),
        (2, "air", CITY, None, "no_answer", None),
        (2, "weather", CITY, 400, "http_error", None),
        (3, "air", CITY, 200, "refused", "Invalid key"),
        (3, "weather", CITY, 200, "bad_json", None),
        (4, "air", CITY, 200, "incomplete", None),
        (4, "weather", CITY, None, "missing", None),
        (5, "air", "Birch", None, "missing", None),
    )


def test_latest_valid_responses_are_joined_by_city_and_hour(run):
    air = [
        make_response(1, 0.1, make_air_body(10)),
        make_response(2, 0.2, make_air_body(20)),
        make_response(3, 0.3, ""),
    ]
    air.append(make_response(4, 1, make_air_body()))
    weather = [
        make_response(7, 0.9, make_weather_body()),
        make_response(8, 1, make_weather_body(), city="Birch"),
    ]
    joined_df = run(
        "pair_sources_by_hour", air_responses=air, weather_responses=weather
    )
    assert_rows(joined_df, (CITY, at(0), 2, 7, 20, 21.5))


def test_latest_weather_forecast_replaces_entire_row(run):
    def make_forecast_response(run_id, hours, **hourly_arrays):
        times = [f"2025-03-05T{hour:02}:00" for hour in hours]
        body = {"utc_offset_seconds": 3600, "hourly": {"time": times, **hourly_arrays}}
        return make_response(run_id, run_id, body)

    responses = [
        make_forecast_response(
            1, [1, 2, 25], temperature_2m=[5, 6, 7], precipitation=[0.5]
        ),
        make_forecast_response(2, [2], windspeed_10m=[9]),
    ]
    assert_rows(
        run("hourly_weather_rows", weather_responses=responses * 2),
        (CITY, at(0), 1, 1, 5, None, None, 0.5),
        (CITY, at(1), 2, 2, None, None, 9, None),
    )


def test_daily_arrays_explode_to_one_row_per_date(run):
    daily = make_daily_block(at(0)) | {
        "time": ["2025-03-05", "2025-02-30"],
        "uv_index_max": [8],
    }
    snapshots = [
        make_snapshot_row(1, 0, {"daily": daily | {"sunset": None}}),
        make_snapshot_row(2, 1, {"daily": None}),
    ]
    assert_rows(
        run("daily_weather_rows", snapshots=snapshots * 2),
        (1, 0, CITY, date(2025, 3, 5), 3.5, 3.5, 3.5, 3.5, 8, "2025-03-05T06:10", None),
        (1, 1, CITY, None, 0, 0, 0, 0, None, "2025-03-06T06:10", None),
    )


def test_air_forecasts_explode_to_one_row_per_entry(run):
    forecasts = {
        "forecast_pm25": forecast(at(-24), 0, 70),
        "forecast_o3": [None],
        "forecast_uvi": [],
    }
    assert_rows(
        run("air_forecast_rows", snapshots=[make_snapshot_row(1, 0, **forecasts)] * 2),
        (1, "pm25", 0, CITY, date(2025, 3, 4), -1, 0, 1, 200),
        (1, "pm25", 1, CITY, date(2025, 3, 5), 0, 70, 1, 200),
        (1, "o3", 0, CITY, None, None, None, None, None),
    )


def test_local_time_uses_city_timezone_with_utc_fallback(run):
    assert_rows(
        run(
            "local_time_features",
            readings=[reading(1, 67, 1), reading(2, 67, 1, city="ALDER")],
        ),
        (1, "Asia/Karachi", date(2025, 3, 8), 0, 5, -0.974928, -0.222521, 1, 0, 1),
        (2, "UTC", date(2025, 3, 7), 19, 4, -0.433884, -0.900969, 0, 1, 0),
    )


def test_targets_start_from_next_local_date(run):
    entries = forecast(at(0), 10, 54, 160, 0)
    snapshots = [
        make_snapshot_row(hour, hour, forecast_pm25=entries) for hour in (18, 19, 99)
    ]
    assert_rows(
        run("date_matched_targets", snapshots=snapshots),
        (18, date(2025, 3, 5), 54, 160, 1, 3, -1),
        (19, date(2025, 3, 6), 160, 0, 3, None, 1),
        (99, date(2025, 3, 9), None, None, None, None, None),
    )


def test_rolling_windows_include_start_and_exclude_end(run):
    assert_rows(
        run(
            "clock_rolling_features",
            readings=series({1: 10, 3.5: 30, 4: None, 8: 2, 25.5: 7}),
        ),
        (CITY, at(1), None, None, None, None, None, 0),
        (CITY, at(3.5), 10, 0, 10, 10, 10, 1),
        (CITY, at(4), 20, 10, 20, 20, 30, 2),
        (CITY, at(8), None, None, 30, 20, 30, 2),
        (CITY, at(25.5), None, None, None, 16, 30, 2),
    )


@pytest.mark.parametrize("level", [999_999.9, 1e9 + 0.1])
def test_rolling_stddev_is_zero_for_large_constant_values(run, level):
    readings = series({step / 3: level for step in range(20)})
    stddev_df = (
        run("clock_rolling_features", readings=readings).select("std_3h").distinct()
    )
    assert_rows(stddev_df, (None,), (0,))


def test_hourly_series_forward_fills_at_most_six_hours(run):
    assert_rows(
        run("hourly_series", readings=series({0: 10, 0.5: 20, 3: None, 9: 50})),
        (CITY, at(0), 15, 0, 2),
        *[(CITY, at(age), 15, age, 0) for age in range(1, 7)],
        (CITY, at(9), 50, 0, 1),
    )


def test_sequence_windows_preserve_null_wind_and_do_not_span_gaps(run):
    readings = [
        reading(h, h, h, windspeed_kmh=None if h == 1 else 5) for h in [*range(25), 26]
    ]
    assert_rows(
        run("sequence_windows", readings=readings),
        (CITY, at(23), list(range(24)), [5, None, *[5] * 22], 24),
    )
