"""Test data quality checks against hand-computed results on small inputs with synthetic defects."""

from __future__ import annotations

import math
from datetime import date

from tests.by_hand import assert_rows, make_snapshot_row, series
from tests.samples import (
    CITY,
    at,
    make_feature_file,
    make_log_entry,
    reading,
    make_snapshot,
    snapshot_file,
)

HEADER = "timestamp,city,aqi"


def line(hours, aqi):
    return f"{at(hours).isoformat()},{CITY},{aqi}"


def test_run_summary_shows_latest_snapshot_per_city(run):
    snapshots = [
        make_snapshot_row(hour, hour, aqi=aqi)
        for hour, aqi in enumerate([10, 25, None, 150.9])
    ]
    snapshots.append(
        make_snapshot_row(
            9, -99, {"current_temp_c": 0, "hourly_temp_c": 4}, "Birch", aqi=None
        )
    )
    assert_rows(
        run("run_summary", snapshots=snapshots * 2),
        (CITY, at(3), 150.9, "Unhealthy for Sensitive Groups", 60, 12, 15, 0, 4, 5),
        ("Birch", at(-99), None, "Unknown", 60, 4, None, 0, 1, 5),
    )


def test_runs_are_classified_as_complete_failed_or_stopped(run):
    log = [
        make_log_entry(0, "stage3"),
        make_log_entry(1, "stage1"),
        make_log_entry(3, "stage3", '{"store_upload": false, "feature_count": 57}'),
        make_log_entry(4, "stage1"),
        make_log_entry(5, "stage2", status="error"),
        make_log_entry(6, "stage1"),
    ]
    assert_rows(
        run("run_results", run_log=log * 2),
        (1, 1, at(0, 1), "stage3", "complete", 2e-6, False, 57),
        (4, 1, at(0, 4), "stage2", "failed", 1e-6, None, None),
        (6, 1, at(0, 6), "stage1", "stopped", 0, None, None),
    )


def test_failures_are_grouped_by_first_message_line(run):
    messages = enumerate(["Timeout\nhere", "Timeout\nthere", ""])
    log = [
        make_log_entry(i, "stage1", text, status="error", collector_id=i % 2)
        for i, text in messages
    ]
    log += [make_log_entry(3, "stage1"), make_log_entry(4, "stage2")]
    assert_rows(
        run("stage_failure_rates", run_log=log * 2),
        (date(2025, 3, 5), "stage1", 4, 3, 0.75, 2, "Timeout", 2),
        (date(2025, 3, 5), "stage2", 1, 0, 0, 0, None, 0),
    )


def test_store_status_counts_unreadable_backups_but_excludes_their_rows(run):
    files = [
        make_feature_file(1, "a,b", '"1,5",2', "", "narrow", "a,b", folder="backup"),
        make_feature_file(2, "a,b", "1,2", "1,2,3", folder="backup"),
        make_feature_file(3, folder="backup"),
        make_feature_file(4, "a,b", "1,2", collector_id=2),
    ]
    assert_rows(
        run("store_status", feature_files=files),
        (1, 3, 3, "features_3.csv", 68),
        (2, 0, 0, "none", 68),
    )


def test_file_audit_classifies_each_line_once(run):
    lines = [
        HEADER,
        "",
        HEADER,
        "1,2,3,4",
        "1",
        "1,2",
        "noon,Alder,5",
        *[line(0, "-")] * 3,
    ]
    assert_rows(
        run(
            "feature_file_audit",
            feature_files=[make_feature_file(1, *lines), make_feature_file(2)],
        ),
        (1, 3, 1, 1, 1, 2, 1, 3),
        (2, 0, 0, 0, 0, 0, 0, 0),
    )


def test_backup_reconciliation_reports_each_mismatch_type(run):
    daily_lines = [line(0, "-"), line(1, 5), line(3, 7), line(4, 8)]
    backup_lines = [line(0, "nan"), line(2, 6), line(3, ""), line(4, 1), line(4, 8)]
    files = [
        make_feature_file(1, HEADER, *daily_lines),
        make_feature_file(2, HEADER, *backup_lines, folder="backup"),
    ]
    assert_rows(
        run("backup_reconcile", feature_files=files),
        (1, CITY, at(1), 1, 0, 5, None, "not_backed_up"),
        (1, CITY, at(2), 0, 1, None, 6, "only_in_backup"),
        (1, CITY, at(3), 1, 1, 7, None, "value_differs"),
        (1, CITY, at(4), 1, 2, 8, 8, "count_differs"),
    )


def test_types_are_inferred_from_valid_lines(run):
    lines = [
        f"{line(0, -7)},1.0",
        f"{line(1, 'nan')},",
        f"{line(2, 9)},2",
        "noon,Alder,0.5,x",
    ]
    assert_rows(
        run(
            "store_type_inference",
            feature_files=[make_feature_file(1, f"{HEADER},uv", *lines)],
        ),
        ("timestamp", "timestamp", 3, 0, 0),
        ("city", "string", 3, 0, 0),
        ("aqi", "bigint", 3, 0, 1),
        ("uv", "double", 3, 1, 0),
    )


def test_only_invalid_snapshots_are_flagged(run):
    snapshots = [
        make_snapshot_row(1, 0, {"hourly_humidity": 0, "current_wind_kmh": 0}, aqi=500),
        make_snapshot_row(
            2, 0, {"hourly_temps": [1], "current_wind_kmh": None}, aqi=500.5
        ),
        make_snapshot_row(
            3, 0, {"hourly_winds": [1, None, 2]}, aqi=None, forecast_pm25=[]
        ),
    ]
    assert_rows(
        run("snapshot_quality_flags", snapshots=snapshots * 2),
        *[
            (2, flag, CITY)
            for flag in ("aqi_out_of_range", "temps_unusable", "wind_missing")
        ],
        *[
            (3, flag, CITY)
            for flag in ("aqi_missing", "forecast_missing", "winds_unusable")
        ],
    )


def test_key_profile_distinguishes_missing_null_and_zero(run):
    records = [{}, *({"aqi": value} for value in (None, 0.0, 7, 8, "-", [1]))]
    documents = [make_snapshot(0, aqicn=record, openmeteo={}) for record in records]
    files = [snapshot_file(i, document) for i, document in enumerate([*documents, "{"])]
    assert_rows(
        run("snapshot_key_profile", snapshot_files=files),
        ("aqicn", "aqi", 1, 1, 1, 2, 1, 1),
    )


def test_stations_from_other_cities_are_flagged_as_mismatches(run):
    stations = enumerate(["Old ALDER Bridge"] * 3 + ["Birch Park", None])
    snapshots = [make_snapshot_row(i, 0, station=station) for i, station in stations]
    snapshots.append(make_snapshot_row(9, 0, city="birch ", station="Birch Park"))
    assert_rows(
        run("station_city_mismatch", snapshots=snapshots * 2),
        (CITY, "Old ALDER Bridge", 3, 0.75, 1, False),
        (CITY, "Birch Park", 1, 0.25, 2, True),
        ("birch ", "Birch Park", 1, 1, 2, False),
    )


def test_weather_sources_are_compared_only_when_both_are_non_null(run):
    snapshots = [
        make_snapshot_row(
            1,
            0,
            {"current_temp_c": 0},
            temperature_c=1,
            humidity_pct=None,
            pressure_hpa=None,
        ),
        make_snapshot_row(2, 1, temperature_c=7, humidity_pct=20, pressure_hpa=None),
    ]
    assert_rows(
        run("source_weather_agreement", snapshots=snapshots),
        (CITY, "temperature", 2, -2, 3, 5),
        (CITY, "humidity", 1, 8, 8, 8),
    )


def test_trailing_gaps_extend_to_latest_hour_across_cities(run):
    readings = [*series({0.9: 1, 1: None, 4.5: 1}), reading(9, 5.2, 1, city="Birch")]
    assert_rows(
        run("collection_gaps", readings=readings),
        (CITY, at(2), at(4), 2, False),
        (CITY, at(5), at(6), 1, True),
    )


def test_stuck_sensor_streak_ends_on_null_aqi_but_not_on_time_gap(run):
    readings = series(dict.fromkeys([*range(11), 500], 42) | {5: None})
    assert_rows(
        run("stuck_sensor_spells", readings=readings), (CITY, at(6), at(500), 6, 42)
    )


def test_feature_statistics_include_out_of_range_values(run):
    readings = series({0: -1, 1: 3, 2: 5, 3: 9, 4: math.nan})
    statistics = run("feature_statistics", readings=readings)
    assert statistics.count() == 19
    assert_rows(
        statistics.filter("feature IN ('aqi', 'temp_c')"),
        ("aqi", 4, 1, -1, 9, 4, math.sqrt(13), 4),
        ("temp_c", 0, 5, None, None, None, None, None),
    )


def test_feature_drift_computes_ks_statistic(run):
    readings = series({h: h for h in range(24)} | {96 + h: 6 + h for h in range(24)})
    assert_rows(run("feature_drift", readings=readings), (CITY, "aqi", 24, 24, 6, 0.25))


def test_lag_staleness_measures_elapsed_time(run):
    assert_rows(
        run("lag_staleness", readings=series({0: 1, 1: 1, 2: 1, 6: 1})),
        (CITY, 1, 3, 2, 4, 2 / 3),
        (CITY, 3, 1, 6, 6, 0),
    )


def test_index_consistency_compares_aqi_with_max_sub_index(run):
    sub_indices = {"pm25_iaqi": 80, "o3_iaqi": 20}
    readings = series(
        {0: 80, 1: 40, 2: 120, 3: 130}, dominant_poll="PM25", **sub_indices
    )
    readings += [
        reading(8, 8, 80, dominant_poll="o3", **sub_indices),
        reading(9, 9, 80),
    ]
    assert_rows(run("index_consistency", readings=readings), (CITY, 5, 1, 2, 1))
