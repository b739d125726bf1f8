"""Streaming jobs match single-batch results across micro-batch splits and failures between writes."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airloom import schemas
from airloom.models.reading_forecast import ReadingForecaster
from airloom.sources.tables import READING_ORDER, READING_VERSION, read_table
from airloom.storage.table import Table
from airloom.streaming import state
from airloom.streaming.arrivals import FirstArrivalDeduplication, LateQuarantine
from airloom.streaming.features import HistoryFeatures, SnapshotFileFeatures
from airloom.streaming.intake import SnapshotIngestion, SourcePairing
from airloom.streaming.replay import replay
from airloom.streaming.serving import ForecastScoring, HourlyCategories, OnlineStore
from airloom.streaming.state import KeyedState
from tests import samples
from tests.compare import assert_same_rows
from tests.outages import stopped_at
from tests.samples import collect_column, make_df


def split_in_half(df, order_cols):
    """Split a DataFrame into two ordered halves. Rows with equal timestamps may be separated."""
    bucketed_df = df.withColumn("half", F.ntile(2).over(Window.orderBy(*order_cols)))
    return [bucketed_df.filter(F.col("half") == half).drop("half") for half in (1, 2)]


def run_with_injected_failure(job, last_table, first_df, second_df):
    """Stream two batches, failing just before the second batch's final write, then restart."""
    input_dir = f"{job.folder}-inbox"
    first_df.write.parquet(input_dir)
    stream = job.spark.readStream.schema(first_df.schema).parquet(input_dir)
    job.catch_up(stream)
    second_df.write.parquet(input_dir, mode="append")
    with stopped_at(
        last_table.log if isinstance(last_table, KeyedState) else last_table
    ):
        job.catch_up(stream)
    for _ in range(2):
        job.catch_up(stream)


@pytest.mark.parametrize(
    ("job_type", "source", "order", "last_table"),
    [
        (FirstArrivalDeduplication, "readings", READING_VERSION, "readings"),
        (LateQuarantine, "readings", READING_VERSION, "clocks"),
        (HistoryFeatures, "readings", READING_ORDER, "recent"),
        (OnlineStore, "readings", ["reading_id"], "newest"),
        (HourlyCategories, "readings", ["reading_id"], "counted"),
        (SnapshotIngestion, "snapshot_files", ["file_name", "file_id"], "snapshots"),
    ],
)
def test_tables_match_single_batch_after_restart(
    spark, tmp_path, awkward_dir, job_type, source, order, last_table
):
    source_df = read_table(spark, awkward_dir, source)
    batch_job, job = (
        job_type(spark, str(tmp_path / name)) for name in ("whole", "cut")
    )
    batch_job.process(source_df, "everything")
    run_with_injected_failure(
        job, getattr(job, last_table), *split_in_half(source_df, order)
    )
    for name, table in vars(job).items():
        if isinstance(table, Table | KeyedState):
            assert_same_rows(table.read(), getattr(batch_job, name).read())


def test_batch_writes_state_only_for_updated_cities(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "FOLD_AFTER_LOADS", 2)
    job = HistoryFeatures(spark, str(tmp_path))
    batches = [[samples.reading(i, i, i, city="AB"[i % 2]) for i in range(200)]]
    batches += [[samples.reading(i, i, i, city="A")] for i in (200, 201, 202)]
    for batch_id, batch in enumerate(batches):
        job.process(make_df(spark, batch, schemas.READINGS_SCHEMA), f"batch-{batch_id}")
    log = job.recent.log
    assert [log.read_loads(load).count() for load in log.loads()] == [96, 1, 96, 1]
    assert collect_column(job.features.read(), "aqi_lag_3h", "reading_id")[-3:] == [
        194,
        196,
        198,
    ]


def test_every_reading_is_routed_to_history_or_quarantine(spark, tmp_path, awkward_dir):
    readings = read_table(spark, awkward_dir, "readings")
    job = LateQuarantine(spark, str(tmp_path))
    replay(job, readings, in_order_of="stored_at", deliveries=2)
    assert len(job.history.loads()) == 2
    late_df = job.quarantine.read().select(*readings.columns)
    assert not late_df.isEmpty()
    assert_same_rows(job.history.read().union(late_df), readings)


def test_pairs_responses_days_apart_and_ignores_late_duplicates(spark, tmp_path):
    job = SourcePairing(spark, str(tmp_path / "job"))

    def make_responses_df(air_runs, weather_runs):
        air = [samples.make_response(*run, samples.make_air_body()) for run in air_runs]
        weather = [
            samples.make_response(*run, samples.make_weather_body())
            for run in weather_runs
        ]
        return job.answers(
            *[make_df(spark, feed, schemas.RESPONSES_SCHEMA) for feed in (air, weather)]
        )

    first_df = make_responses_df([(1, 0), (2, 0), (3, 0)], [(1, 0)])
    second_df = make_responses_df([(1, 0), (3, 0)], [(2, 99), (4, 99)])
    run_with_injected_failure(job, job.waiting, first_df, second_df)
    assert collect_column(job.runs(), "state", "run_id") == [
        "paired",
        "paired",
        "air_only",
        "weather_only",
    ]


def test_ingests_files_exactly_once_with_lags_from_earlier_files(spark, tmp_path):
    readings = make_df(spark, [samples.reading(0, -1, 10)], schemas.READINGS_SCHEMA)
    job = SnapshotFileFeatures(spark, str(tmp_path / "lake"), readings)
    files = [
        samples.snapshot_file(hour, samples.make_snapshot(hour, 20 + hour))
        for hour in (0, 1)
    ]
    files.append(samples.snapshot_file(2, ""))
    batches = [
        make_df(spark, batch, schemas.SNAPSHOT_FILES_SCHEMA)
        for batch in (files[:1], files[1:])
    ]
    run_with_injected_failure(job, job.lake.store.table, *batches)
    for table in (job.lake.store.table, job.lake.backup, job.lake.history):
        assert collect_column(table.read(), "aqi_lag_1h", "timestamp") == [10, 20]
    assert job.lake.rejected_files.read().count() == 1


def test_streaming_forecasts_match_batch_forecasts(spark, tmp_path, awkward_dir):
    readings = read_table(spark, awkward_dir, "readings")
    forecaster = ReadingForecaster.train(readings, str(tmp_path / "model"))
    job = ForecastScoring(spark, str(tmp_path / "job"), str(tmp_path / "model"))
    run_with_injected_failure(
        job, job.forecasts, *split_in_half(readings, READING_ORDER)
    )
    assert_same_rows(job.forecasts.read(), forecaster.forecast(readings))
