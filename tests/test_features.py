"""Tests for feature values against production data and for missing-value handling."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from airloom import catalog, schemas
from airloom.features import clock_history, history, rows
from airloom.sources import snapshot_files
from tests.samples import (
    at,
    collect_column,
    forecast,
    make_df,
    reading,
    collect_records,
    make_snapshot,
    snapshot_file,
)

# Inputs and stored features from two consecutive production runs, one tuple element per run.
TIMES = (
    datetime(2026, 4, 24, 18, 19, tzinfo=UTC),
    datetime(2026, 4, 24, 19, 26, tzinfo=UTC),
)
AIR = {
    "aqi": (122, 127),
    "dominant_pollutant": ("pm25", "pm25"),
    "pm25_iaqi": (122, 127),
    "o3_iaqi": (13.5, 20.4),
    "forecast_pm25": (
        forecast(TIMES[0], 122, 144, 127),
        forecast(TIMES[1], 144, 127, 156),
    ),
}
WEATHER = {
    "current_temp_c": (30.8, 30.1),
    "current_wind_kmh": (9.9, 10.7),
    "current_wind_dir": (333, 347),
    "weathercode": (2, 2),
    "hourly_temp_c": (31.0, 30.4),
    "hourly_humidity": (32, 31),
    "apparent_temp_c": (30.2, 29.0),
    "windspeed_kmh": (10.2, 11.4),
    "winddir_deg": (332, 348),
    "windgusts_kmh": (20.9, 20.2),
    "uv_index": (0.0, 0.0),
    "pressure_hpa": (982.5, 981.6),
    "dewpoint_c": (12.6, 11.1),
    "hourly_temps": (
        [30.8, 30.3, 29.0, 27.9, 27.0, 27.8, 27.8, 28.8, 31.1, 34.0, 36.8, 38.3]
        + [39.9, 40.7, 41.0, 40.3, 39.7, 36.7, 36.6, 35.2, 33.8, 32.8, 31.6, 31.0],
        [30.4, 29.4, 28.6, 27.8, 27.2, 26.5, 26.1, 27.2, 29.8, 32.8, 35.8, 38.2]
        + [39.3, 40.5, 40.2, 39.8, 40.0, 38.7, 36.8, 35.3, 34.0, 33.3, 32.5, 31.9],
    ),
    "hourly_winds": (
        [4.3, 6.3, 8.1, 5.3, 2.7, 7.3, 6.5, 4.9, 1.9, 2.8, 5.3, 8.8]
        + [8.7, 9.4, 12.2, 13.3, 18.0, 19.9, 15.2, 12.9, 12.7, 11.6, 11.5, 10.2],
        [11.4, 8.8, 9.7, 5.2, 6.8, 9.6, 7.2, 5.2, 3.8, 3.1, 3.2, 0.9]
        + [3.2, 9.5, 11.2, 12.3, 7.9, 13.9, 10.3, 9.1, 3.6, 1.0, 5.8, 7.7],
    ),
}
EXPECTED_FEATURES = {
    "hour": (18, 19),
    "day_of_week": (4, 4),
    "month": (4, 4),
    "day_of_year": (114, 114),
    "hour_sin": (-1, -0.965926),
    "hour_cos": (0, 0.258819),
    "month_sin": (0.866025, 0.866025),
    "month_cos": (-0.5, -0.5),
    "doy_sin": (0.924291, 0.924291),
    "doy_cos": (-0.381689, -0.381689),
    "is_weekend": (0, 0),
    "is_peak_hour": (1, 1),
    "is_night": (0, 0),
    "season": (1, 1),
    "temp_c": (30.8, 30.1),
    "humidity_pct": (32, 31),
    "windspeed_kmh": (9.9, 10.7),
    "winddir_deg": (332, 348),
    "windgusts_kmh": (20.9, 20.2),
    "pressure_hpa": (982.5, 981.6),
    "dew_point_c": (12.6, 11.1),
    "heat_index_c": (29.71, 28.92),
    "wind_chill_c": (None, None),
    "apparent_temp_delta": (-0.6, -1.1),
    "weathercode": (2, 2),
    "aqi": (122, 127),
    "dominant_poll": ("pm25", "pm25"),
    "aqi_cat_ordinal": (2, 2),
    "aqi_cat_label": ("Unhealthy for Sensitive Groups",) * 2,
    "pollution_accumulation_idx": (16.2667, 15.5486),
    "ventilation_idx": (8.1148, 8.4252),
    "humidity_pm25_interaction": (39.04, 39.37),
    "uv_o3_interaction": (0, 0),
    "temp_range_c": (14.0, 14.4),
    "temp_variance": (21.0129, 23.415),
    "wind_variance": (21.7533, 12.4875),
    "aqi_lag_1h": (122, 122),
    "aqi_lag_3h": (None, None),
    "aqi_rolling_3h_mean": (None, None),
    "aqi_change_rate_1h": (None, 0),
    "target_aqi_current": (122, 127),
    "target_aqi_cat_current": (2, 2),
    "target_pm25_day1_avg": (122, 144),
    "target_aqi_cat_day1": (2, 2),
    "target_pm25_day2_avg": (144, 127),
    "target_aqi_cat_day2": (2, 2),
    "target_trend_direction": (0, 1),
}


def test_features_match_production_values(spark):
    snapshots = [make_snapshot(0, 122, snapshot_id=-1)]
    for run, time in enumerate(TIMES):
        air, weather = (
            {key: values[run] for key, values in source.items()}
            for source in (AIR, WEATHER)
        )
        fields = {"fetched_at_utc": time, "aqicn": air, "openmeteo": weather}
        snapshots.append(make_snapshot(0, snapshot_id=run, **fields))
    features = rows.build_features_from_snapshots(
        make_df(spark, snapshots, schemas.SNAPSHOTS_SCHEMA)
    )
    _, first, second = collect_records(features, "timestamp")
    assert {
        name: (first[name], second[name]) for name in EXPECTED_FEATURES
    } == EXPECTED_FEATURES
    expected_dtypes = [
        (field.name, field.dataType.simpleString()) for field in catalog.FEATURE_SCHEMA
    ]
    assert features.drop(rows.SOURCE_ID).dtypes == expected_dtypes
    assert len(expected_dtypes) == 68


@pytest.mark.parametrize(
    ("key", "feature", "if_absent", "if_null", "if_zero"),
    [
        ("pressure_hpa", "pressure_hpa", 1013, None, 0),
        ("hourly_humidity", "humidity_pct", 0, None, 0),
        ("hourly_humidity", "humidity_pm25_interaction", 30, None, 0),
        ("current_temp_c", "temp_c", 12, 12, 12),
        ("current_wind_kmh", "ventilation_idx", 12.5, None, 0),
        ("visibility_m", "visibility_m", None, None, 0),
    ],
)
def test_defaults_apply_only_to_absent_keys(
    spark, key, feature, if_absent, if_null, if_zero
):
    documents = [make_snapshot(0) for _ in range(3)]
    del documents[0]["openmeteo"][key]
    documents[1]["openmeteo"][key] = None
    documents[2]["openmeteo"][key] = 0
    files = make_df(
        spark, map(snapshot_file, range(3), documents), schemas.SNAPSHOT_FILES_SCHEMA
    )
    snapshots = snapshot_files.accepted(snapshot_files.parse_snapshot_files(files))
    features = rows.compute_snapshot_features(snapshots, "file_id").select(
        rows.SOURCE_ID, feature
    )
    assert collect_column(features, feature, rows.SOURCE_ID) == [
        if_absent,
        if_null,
        if_zero,
    ]


def test_missing_values_count_toward_48_row_lookback(spark):
    values = [7, float("nan"), *[None] * 48]
    readings = make_df(
        spark, map(reading, range(50), range(50), values), schemas.READINGS_SCHEMA
    )
    lags = collect_column(history.lag_features(readings), "aqi_lag_1h", "reading_id")
    assert lags == [None, *[7] * 48, None]


def test_history_features_require_full_window_and_exclude_current_row(spark):
    readings = make_df(
        spark, [reading(n, n * n, n * n) for n in range(25)], schemas.READINGS_SCHEMA
    )
    features = history.with_history(readings).withColumns(history.history_columns())
    *_, previous_row, row = collect_records(features, "reading_id")
    assert {name: row[name] for name in history.history_columns()} == {
        "aqi_lag_1h": 529,
        "aqi_lag_3h": 441,
        "aqi_lag_6h": 324,
        "aqi_lag_24h": 0,
        "aqi_rolling_3h_mean": 484.67,
        "aqi_rolling_3h_std": 35.93,
        "aqi_rolling_6h_mean": 423.17,
        "aqi_rolling_24h_mean": 180.17,
        "aqi_rolling_24h_max": 529,
        "aqi_change_rate_1h": 45,
        "aqi_change_rate_6h": 34.1667,
        "aqi_change_rate_24h": 22.0417,
    }
    assert all(
        previous_row[name] is None
        for name in history.history_columns()
        if "24h" in name
    )


def test_clock_lag_tolerance_is_exactly_one_hour(spark):
    times = [at(0), at(3, -1), at(3), at(4), at(4, 1)]
    readings = [reading(n, 0, None if n else 42, ts=ts) for n, ts in enumerate(times)]
    lags = clock_history.clock_lag_features(
        make_df(spark, readings, schemas.READINGS_SCHEMA)
    )
    assert collect_column(lags, "aqi_3h_ago", "ts") == [None, None, 42, 42, None]


def test_point_in_time_features_exclude_future_revisions(spark):
    readings = [
        reading(0, 0, 10),
        reading(1, 0, 11, stored_at=at(2)),
        reading(2, 1, 20, stored_at=at(9)),
        reading(3, 2, 30),
    ]
    features = clock_history.point_in_time_features(
        make_df(spark, readings, schemas.READINGS_SCHEMA)
    )
    assert collect_column(features, "known_aqi", "ts") == [None, 10, 11]
