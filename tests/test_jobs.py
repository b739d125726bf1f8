"""Tests for batch job outputs, failure recovery and idempotency."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from airloom import catalog, schemas
from airloom.errors import MissingInputError
from airloom.features import history, labels
from airloom.plans import (
    archive,
    computing,
    hourly,
    repair,
    restoring,
    resuming,
    storing,
    upkeep,
)
from airloom.plans.labelling import write_labels
from airloom.plans.lake import Lake
from airloom.sources.tables import read_table
from airloom.storage.feature_store import FeatureStore
from tests import samples
from tests.compare import assert_same_rows
from tests.outages import stopped_at
from tests.samples import (
    at,
    collect_column,
    make_df,
    reading,
    collect_records,
    make_snapshot,
)


@pytest.fixture
def readings(spark):
    return make_df(
        spark, [reading(1, -2, 10), reading(2, -1, 30)], schemas.READINGS_SCHEMA
    )


@pytest.fixture
def run_hourly(spark, lake, readings):
    """Return an hourly job runner that takes {hour: AQI}. An AQI of None simulates an API error."""

    def run(aqi_by_hour):
        error_body = {"status": "error", "data": "Over quota"}
        air = [
            samples.make_response(
                hour, hour, error_body if aqi is None else samples.make_air_body(aqi)
            )
            for hour, aqi in aqi_by_hour.items()
        ]
        weather = [
            samples.make_response(hour, hour, samples.make_weather_body())
            for hour in aqi_by_hour
        ]
        responses = [
            make_df(spark, feed + feed[:1], schemas.RESPONSES_SCHEMA)
            for feed in (air, weather)
        ]
        city_record = {
            "city": samples.CITY,
            "latitude": 1,
            "longitude": 2,
            "tz": "Asia/Karachi",
        }
        cities = make_df(spark, [city_record], schemas.CITIES_SCHEMA)
        hourly.run_hourly(Lake(spark, lake.root), *responses, cities, readings)

    return run


def logged(lake):
    return [
        (row["stage"], row["status"])
        for row in collect_records(lake.run_log.read(), "entry_id")
    ]


def test_hourly_job_writes_all_tables_idempotently(lake, run_hourly):
    run_hourly({0: 70, 1: None, 24: 90})
    assert logged(lake) == [(f"stage{number}", "success") for number in (1, 2, 3)]
    run_hourly({0: 70, 1: None, 24: 90})

    assert collect_column(lake.failed_runs.read(), "reason") == ["air: refused"]
    landed = collect_records(lake.snapshots.read(), "run_id")
    assert [row["openmeteo"]["hourly_temp_c"] for row in landed] == [5.5, 5.5]
    assert landed[0]["openmeteo"]["daily"] == samples.make_daily_block(samples.START)
    stored = lake.store.table.read()
    assert collect_column(stored, "aqi_change_rate_1h", "timestamp") == [20, 40]
    for output_table in (lake.history, lake.daily_files, lake.backup):
        assert_same_rows(output_table.read().select(*stored.columns), stored)
    files = sorted(Path(lake.backup.path).glob("*/dt=*/*.csv"))
    assert [file.parent.name for file in files] == ["dt=2025-03-05", "dt=2025-03-06"]
    assert (
        files[0].read_text().splitlines()[0].split(",") == catalog.FEATURE_SCHEMA.names
    )


@pytest.mark.parametrize("table", ["history", "daily_files", "backup", "store"])
def test_hourly_job_recovers_from_failed_previous_run(lake, run_hourly, table):
    with stopped_at(lake.store.table if table == "store" else getattr(lake, table)):
        run_hourly({0: 70})
    assert logged(lake)[-1][1] == "error"
    assert lake.backup.read().count() == (table == "store")

    run_hourly({1: 75})
    for output_table in (lake.history, lake.daily_files, lake.backup, lake.store.table):
        assert collect_column(output_table.read(), "aqi_lag_1h", "timestamp") == [
            30,
            70,
        ]


def test_compaction_preserves_lake_status_and_allows_further_runs(lake, run_hourly):
    run_hourly({0: 70})
    run_hourly({1: 75})
    assert all(Path(directory).is_dir() for directory in upkeep.compact_lake(lake))
    assert collect_records(upkeep.get_lake_status(lake)) == [
        {
            "total_rows": 2,
            "feature_count": 68,
            "backup_files": 2,
            "last_backup": "2025-03-05",
        }
    ]
    run_hourly({2: 160})
    (latest,) = collect_records(upkeep.get_latest_conditions(lake))
    assert (latest["aqi_cat_label"], latest["aqi_change_rate_1h"]) == ("Unhealthy", 5)
    assert lake.daily_files.read().count() == 3


def test_successful_retry_permanently_removes_run_from_quarantine(lake, run_hourly):
    run_hourly({0: None, 24: None})
    run_hourly({0: 70})
    run_hourly({0: None})
    assert collect_column(lake.failed_runs.read(), "run_id") == [24]
    assert collect_column(lake.store.table.read(), "aqi") == [70]


def test_duplicate_files_are_processed_or_quarantined_once(spark, lake, readings):
    # The truncated JSON document is synthetic.
    documents = [
        make_snapshot(0, 50),
        make_snapshot(0, 55),
        make_snapshot(1, city=None),
        '{"city": "Al',
    ]
    for batch in (documents, [*documents, documents[1]]):
        files = make_df(
            spark,
            map(samples.snapshot_file, range(5), batch),
            schemas.SNAPSHOT_FILES_SCHEMA,
        )
        computing.compute_files(lake, files, readings)
    assert (
        collect_column(lake.history.read(), "aqi")
        == collect_column(lake.daily_files.read(), "aqi")
        == [55]
    )
    rejected = collect_records(lake.rejected_files.read(), "file_id")
    assert [row["status"] for row in rejected] == ["incomplete", "corrupt"]
    assert rejected[1]["content"] == documents[3]


def test_on_demand_jobs_raise_on_empty_input(spark, lake, readings):
    with pytest.raises(MissingInputError, match="no snapshot"):
        computing.replay_latest(
            lake, make_df(spark, [], schemas.SNAPSHOTS_SCHEMA), readings
        )
    with pytest.raises(MissingInputError, match="no feature file"):
        storing.store_last_lines(lake, make_df(spark, [], schemas.FEATURE_FILES_SCHEMA))


@pytest.fixture
def daily_file(spark):
    lines = [
        f"{aqi},{samples.CITY},{at(hours).isoformat()}"
        for hours, aqi in ((0, 7), (-1, "-"))
    ]
    file = samples.make_feature_file(1, "aqi,city,timestamp", *lines, "too,few")
    return make_df(spark, [file], schemas.FEATURE_FILES_SCHEMA)


def test_store_files_backs_up_before_upsert_and_is_idempotent(
    lake, readings, daily_file
):
    storing.seed_store(lake, readings)
    with stopped_at(lake.store.table):
        storing.store_files(lake, daily_file)
    assert lake.backup.read().count() == 2

    stored = storing.store_files(lake, daily_file)
    assert collect_column(stored, "action", "timestamp") == [
        "kept",
        "updated",
        "inserted",
    ]
    storing.store_files(lake, daily_file)
    assert collect_column(lake.store.table.read(), "aqi", "timestamp") == [10, None, 7]
    assert lake.backup.read().count() == 2
    assert collect_column(lake.rejected_lines.read(), "line") == ["too,few"]
    log_detail = json.loads(
        collect_column(lake.run_log.read(), "detail", "entry_id")[-1]
    )
    assert (log_detail["store_upload"], log_detail["feature_count"]) == (True, 68)
    assert log_detail.keys() >= {"csv_backup", "timestamp"}


def test_restore_store_recovers_latest_version_of_each_row(spark, tmp_path, lake):
    for aqi in (1, 2, 1):
        row = {
            "timestamp": at(0),
            "city": 'O\'Hare, "Field" ',
            "aqi": aqi,
            "dominant_poll": "",
        }
        storing.store(lake, make_df(spark, [row], catalog.FEATURE_SCHEMA), ["aqi"])
    original_df = lake.store.table.read()
    lake.store = FeatureStore(spark, str(tmp_path / "new store"))
    restoring.restore_store(lake)
    assert_same_rows(lake.store.table.read(), original_df)


def test_store_last_lines_is_idempotent(lake, daily_file):
    for _ in range(2):
        storing.store_last_lines(lake, daily_file)
    assert collect_column(lake.store.table.read(), "timestamp") == [at(-1)]
    assert lake.backup.read().count() == 1


def test_resume_processes_only_incomplete_runs_and_is_idempotent(spark, lake, readings):
    stages = [("stage1", "raw/raw_0.json"), ("stage2", ""), ("stage3", "{}")]
    stages += [
        ("stage1", "C:\\raw\\raw_1.json"),
        ("stage1", "raw_2.json"),
        ("stage1", "gone.json"),
    ]
    entries = [
        samples.make_log_entry(entry_id, *entry)
        for entry_id, entry in enumerate(stages)
    ]
    documents = [make_snapshot(0, 50), make_snapshot(1, 60), ""]
    files = make_df(
        spark,
        map(samples.snapshot_file, range(3), documents),
        schemas.SNAPSHOT_FILES_SCHEMA,
    )
    log = make_df(spark, entries, schemas.RUN_LOG_SCHEMA)

    with stopped_at(lake.store.table):
        resuming.resume(lake, log, files, readings)
    for _ in range(2):
        resumed = resuming.resume(lake, log, files, readings)
    assert collect_column(resumed, "outcome", "entry_id") == [
        "stored",
        "unusable",
        "missing",
    ]
    for table in (lake.backup, lake.store.table):
        assert [
            (row["aqi"], row["aqi_lag_1h"]) for row in collect_records(table.read())
        ] == [(60, 30)]
    statuses = collect_column(lake.resume_log.read(), "status", "run_entry_id", "stage")
    assert statuses == ["success", "success", "error", "error"]


def test_merge_readings_handles_out_of_order_and_duplicate_loads(spark, tmp_path):
    table = archive.keyed_history(spark, str(tmp_path))
    loads = {
        "revision": [reading(3, 0, None, stored_at=at(50))],
        "original": [reading(1, 0, 10), reading(2, 24, 20)],
    }
    for name in ("revision", "original", "revision"):
        archive.merge_readings(
            table, make_df(spark, loads[name], schemas.READINGS_SCHEMA), name
        )
    revised, unchanged = collect_records(table.read(), "ts")
    assert (revised["aqi"], revised["n_versions"], revised["first_stored_at"]) == (
        None,
        2,
        at(0),
    )
    assert (unchanged["aqi"], unchanged["n_versions"]) == (20, 1)


def test_export_daily_is_idempotent(tmp_path, readings):
    for _ in range(2):
        (summary,) = collect_records(archive.export_daily(readings, str(tmp_path)))
    assert (summary["n_rows"], summary["n_backup_rows"], summary["sum_aqi"]) == (
        2,
        2,
        40,
    )


def test_repair_lags_matches_full_recomputation(spark, tmp_path, awkward_dir):
    readings = read_table(spark, awkward_dir, "readings")
    late_readings = readings.filter(repair.is_late())
    table = repair.get_lag_table(spark, str(tmp_path))
    table.upsert(history.lag_features(readings.filter(~repair.is_late())))
    assert not repair.repair_lags(table, readings, late_readings).isEmpty()
    assert_same_rows(table.read(), history.lag_features(readings))
    assert repair.repair_lags(table, readings, late_readings).isEmpty()


def test_recompute_lags_covers_late_reading_and_next_48_rows_in_same_city(spark):
    rows = [
        reading(2 * i + j, i, i, city=city)
        for i in range(200)
        for j, city in enumerate("AB")
    ]
    readings = make_df(spark, rows, schemas.READINGS_SCHEMA)
    recomputed = repair.recompute_lags(readings, readings.filter("reading_id = 200"))
    assert collect_column(recomputed, "reading_id") == list(range(200, 298, 2))
    assert collect_column(recomputed, "aqi_lag_24h") == list(range(76, 125))


@pytest.mark.parametrize(
    ("label", "name"),
    [(labels.next_hour_labels, "next_aqi"), (labels.next_day_labels, "next_day_aqi")],
)
def test_incremental_labelling_backfills_null_labels(spark, tmp_path, label, name):
    initial_rows = [reading(0, -100, 5), reading(1, 23, 10)]
    table = write_labels(
        label, make_df(spark, initial_rows, schemas.READINGS_SCHEMA), str(tmp_path)
    )
    assert collect_column(table.read(), name, "ts") == [None, None]
    all_readings = make_df(
        spark, [*initial_rows, reading(2, 24, 20)], schemas.READINGS_SCHEMA
    )
    table = write_labels(label, all_readings, str(tmp_path), since=at(0))
    assert collect_column(table.read(), name, "ts") == [None, 20, None]


def test_trim_log_is_idempotent(spark, tmp_path):
    entries = [
        samples.make_log_entry(entry_id, "stage1", "two\nlines")
        for entry_id in range(205)
    ]
    trimmed = upkeep.trim_log(
        make_df(spark, entries * 2, schemas.RUN_LOG_SCHEMA), str(tmp_path)
    ).read()
    assert collect_column(trimmed, "entry_id") == list(range(5, 205))
    assert_same_rows(upkeep.trim_log(trimmed, str(tmp_path)).read(), trimmed)
