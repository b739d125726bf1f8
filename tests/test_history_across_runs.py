"""Tests that incremental runs match a full backfill regardless of how snapshots are batched."""

from __future__ import annotations

import random
import shutil
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from airloom import catalog, schemas
from airloom.features import history, rows
from airloom.features.history import HISTORY_ROWS
from airloom.plans import archive, computing, queries, restoring, storing, upkeep
from airloom.plans.lake import LANDED_SNAPSHOT_SCHEMA, Lake
from airloom.sql_statements import with_shared_ctes
from airloom.storage.feature_store import FeatureStore
from tests import samples
from tests.compare import assert_same_rows, assert_same_table, run_sql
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
def no_readings(spark):
    return make_df(spark, [], schemas.READINGS_SCHEMA)


def snapshots(spark, hours, **overrides):
    records = [
        make_snapshot(h, h if h % 3 else None, **({"snapshot_id": int(h)} | overrides))
        for h in hours
    ]
    return make_df(spark, records, schemas.SNAPSHOTS_SCHEMA)


def ingest_batch(lake, batch, readings):
    computing.compute_from_snapshots(lake, batch, readings)
    storing.store_computed(lake)


def assert_lake_equals_backfill(lake, all_snapshots):
    expected = (
        rows.build_features_from_snapshots(all_snapshots)
        .select(*catalog.FEATURE_SCHEMA.names)
        .toArrow()
    )
    for table in (lake.history, lake.daily_files, lake.store.table):
        assert_same_table(table.read().select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("runs", "expected"),
    [
        pytest.param([{1: (0, 50)}, {2: (0, 55), 3: (1, 70)}], [55, 70], id="revised"),
        pytest.param([{9: (0, 90)}, {2: (0, 20)}], [90], id="smaller id later"),
        pytest.param(
            [{1: (0, 50)}, {2: (0, 55)}, {3: (0, 50)}], [50], id="revised back"
        ),
        pytest.param([{1: (30, 70)}, {2: (0, 55)}], [55, 70], id="late"),
    ],
)
def test_deduplication_keeps_highest_file_id_across_runs(
    spark, lake, no_readings, runs, expected
):
    for run in runs:
        files = [
            samples.snapshot_file(i, make_snapshot(*content))
            for i, content in run.items()
        ]
        computing.compute_files(
            lake, make_df(spark, files, schemas.SNAPSHOT_FILES_SCHEMA), no_readings
        )
        storing.store_computed(lake)
    for table in (lake.history, lake.daily_files, lake.store.table):
        stored = collect_records(table.read(), "timestamp")
        assert [row["aqi"] for row in stored] == expected
        assert [row["aqi_lag_1h"] for row in stored] == [None, *expected[:-1]]
        assert {row["aqi_change_rate_1h"] for row in stored} == {None}


def test_runs_with_same_timestamp_stay_in_history_and_supersede_files(
    spark, lake, no_readings
):
    def compute(id_column, source_id, aqi):
        snapshot_df = make_df(
            spark,
            [make_snapshot(0, aqi, snapshot_id=source_id)],
            schemas.SNAPSHOTS_SCHEMA,
        )
        snapshot_df = snapshot_df.withColumnRenamed("snapshot_id", id_column)
        computing.compute(
            lake, rows.compute_snapshot_features(snapshot_df, id_column), no_readings
        )

    for args in [
        ("file_id", 99, 1),
        ("run_id", 5, 50),
        ("run_id", 3, 30),
        ("file_id", 100, 2),
    ]:
        compute(*args)
    storing.store_computed(lake)
    assert collect_column(lake.history.read(), "aqi") == [30, 50]
    assert [
        (r["aqi"], r["aqi_lag_1h"]) for r in collect_records(lake.store.table.read())
    ] == [(50, 30)]


def test_late_and_revised_snapshots_update_later_rows_and_history_tails(
    spark, lake, no_readings
):
    late_hours = random.Random(0).sample(range(1, 100), 10)
    batches = [
        snapshots(spark, set(range(1, 110)) - set(late_hours)),
        snapshots(spark, range(105, 150)).union(snapshots(spark, [4, 5], city="Birch")),
        snapshots(spark, late_hours).union(
            snapshots(spark, [100.0, 149.0], snapshot_id=999, aqicn=None)
        ),
        snapshots(spark, [150]).union(snapshots(spark, [151], city="Birch")),
    ]
    for batch in batches:
        ingest_batch(lake, batch, no_readings)
    assert_lake_equals_backfill(
        lake, batches[0].union(batches[1]).union(batches[2]).union(batch)
    )
    assert lake.history_tails.read().count() == HISTORY_ROWS + 2


def test_recomputation_avoids_windowing_and_ranking_full_width_rows(
    spark, lake, no_readings
):
    ingest_batch(lake, snapshots(spark, [2, 4]), no_readings)
    with (
        patch.object(
            history, "with_history", wraps=history.with_history
        ) as with_history_spy,
        patch.object(storing, "latest", wraps=storing.latest) as latest_spy,
    ):
        ingest_batch(lake, snapshots(spark, [1, 5]), no_readings)
    windowed_columns = set(with_history_spy.call_args.args[0].columns).intersection(
        catalog.FEATURE_SCHEMA.names
    )
    assert windowed_columns == {*catalog.KEY_COLUMNS, "aqi", *history.history_columns()}
    assert latest_spy.call_args.args[0].isEmpty()
    assert_lake_equals_backfill(lake, snapshots(spark, [1, 2, 4, 5]))


def test_second_run_appends_without_needing_seed_readings(spark, lake, no_readings):
    seed_readings = make_df(
        spark, [reading(i, i - 900, i) for i in range(60)], schemas.READINGS_SCHEMA
    )
    computing.compute_from_snapshots(lake, snapshots(spark, [1]), seed_readings)
    load = computing.compute_from_snapshots(lake, snapshots(spark, [2]), no_readings)
    assert load.mode == "append" and len(lake.history_tails.loads()) == 1
    assert collect_column(lake.history.read(), "aqi_lag_24h") == [36, 37]


def test_data_files_superseded_by_compaction_are_safe_to_delete(
    spark, tmp_path, lake, no_readings
):
    def land_snapshot(target_lake, hour):
        landed = snapshots(spark, [hour]).withColumnRenamed("snapshot_id", "run_id")
        target_lake.snapshots.append(landed.to(LANDED_SNAPSHOT_SCHEMA))

    for hour, num_stages in enumerate([2, 2, 1, 0], start=1):
        land_snapshot(lake, hour)
        if num_stages >= 1:
            computing.compute_from_landed(lake, no_readings)
        if num_stages >= 2:
            storing.store_computed(lake)
    superseded_dirs = set(upkeep.compact_lake(lake))
    assert len(superseded_dirs) >= 7

    def ignore_superseded(directory, names):
        return [
            name
            for name in names
            if directory in superseded_dirs and name.startswith("part-")
        ]

    cleaned_lake = Lake(
        spark,
        str(shutil.copytree(lake.root, tmp_path / "cleaned", ignore=ignore_superseded)),
    )
    land_snapshot(cleaned_lake, 5)
    computing.compute_from_landed(cleaned_lake, no_readings)
    storing.store_computed(cleaned_lake)
    assert_lake_equals_backfill(cleaned_lake, snapshots(spark, range(1, 6)))


def test_seeded_and_backfilled_rows_can_be_restored(spark, tmp_path, lake):
    storing.backfill_store(lake, snapshots(spark, [1, 2, 30]))
    storing.seed_store(
        lake,
        make_df(spark, [reading(1, 1, 99), reading(2, -5, 7)], schemas.READINGS_SCHEMA),
    )
    original_df = lake.store.table.read()
    lake.store = FeatureStore(spark, str(tmp_path / "new store"))
    restoring.restore_store(lake)
    assert collect_column(original_df, "aqi", "timestamp") == [7, 1, 2, None]
    assert_same_rows(lake.store.table.read(), original_df)


def test_lags_use_history_restored_from_collector_backups(spark, lake, no_readings):
    def make_backup_file(file_id, *values):
        lines = [
            f"{at(hours).isoformat()},{samples.CITY},{aqi}" for hours, aqi in values
        ]
        return samples.make_feature_file(
            file_id, "timestamp,city,aqi", *lines, "cut,off"
        )

    files = [
        make_backup_file(2, (0, 1), (0, 10), (2, "-")),
        make_backup_file(1, (0, 5), (1, 20), (2, 30)),
    ]
    for _ in range(2):
        restoring.restore_from_files(
            lake, make_df(spark, files, schemas.FEATURE_FILES_SCHEMA)
        )
    ingest_batch(lake, snapshots(spark, [4]), no_readings)
    stored = collect_records(lake.store.table.read(), "timestamp")
    expected = [(10, None, None), (20, 10, None), (None, 20, 10), (4, 20, 10)]
    assert [
        (r["aqi"], r["aqi_lag_1h"], r["aqi_change_rate_1h"]) for r in stored
    ] == expected
    assert (
        collect_column(lake.rejected_lines.read(), "verdict") == ["too_few_fields"] * 2
    )


def test_history_compaction_recovers_from_failure_and_is_idempotent(spark, tmp_path):
    table = archive.appended_history(spark, str(tmp_path))
    revision = reading(4, 0, None, stored_at=at(9), temp_c=3.5)
    for load in (
        [reading(1, 0, 10), reading(2, 24, 20), reading(3, 24, 30)],
        [revision],
    ):
        table.append(make_df(spark, load, schemas.READINGS_SCHEMA))
    with stopped_at(table):
        archive.compact_history(table)

    def run_compaction():
        return [
            list(row.values())[1:]
            for row in collect_records(archive.compact_history(table), "dt")
        ]

    assert run_compaction() == [[2, 1, 1, 0, None, 2, 1], [2, 1, 1, 1, 30, 1, 1]]
    files = table.read().inputFiles()
    assert run_compaction() == [[1, 1, 1, 0, None, 1, 1], [1, 1, 1, 1, 30, 1, 1]]
    assert table.read().inputFiles() == files
    assert collect_column(table.read(), "temp_c", "ts") == [3.5, None]


def test_compaction_report_matches_reference_sql(spark, awkward_dir):
    report = queries.history_compaction(spark, awkward_dir)
    expected = run_sql(with_shared_ctes("SELECT * FROM _compacted_dates"), awkward_dir)
    assert_same_table(report.drop("files_before", "files_after"), expected)
    assert report.filter(
        ~F.col("files_after").between(1, F.col("files_before"))
    ).isEmpty()
