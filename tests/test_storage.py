"""Test table writes for data loss and duplicates, and verify feature store metadata and views."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airloom import catalog
from airloom.errors import MissingInputError
from airloom.schemas import DOUBLE, STRING, TIMESTAMP, record, get_field_types
from airloom.storage import table as table_module
from airloom.storage.feature_store import TABLE_NAME, TRAINING_VIEW, FeatureStore
from airloom.storage.table import MANIFEST_INTERVAL, Table
from tests.compare import assert_same_rows
from tests.samples import at, collect_column, make_df, collect_records

SCHEMA = record(city=STRING, ts=TIMESTAMP, aqi=DOUBLE)


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "odd [name] *"), SCHEMA, ["ts", "city"], dated_by="ts"
    )


@pytest.fixture
def rows(spark):
    """Return a factory that builds a single-city DataFrame from an hour-to-AQI mapping."""
    return lambda values: make_df(
        spark,
        [{"city": "A", "ts": at(hours), "aqi": aqi} for hours, aqi in values.items()],
        SCHEMA,
    )


def test_new_table_is_empty(table):
    assert table.read().schema == SCHEMA
    assert table.read().isEmpty()


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_rows_round_trip_in_each_file_format(spark, tmp_path, file_format):
    cities = [
        " blanks ",
        "a,b",
        'say "hi"',
        "back\\slash",
        "two\nlines",
        "新区",
        "#1",
        "",
        None,
    ]
    aqi_values = [0.1 + 0.2, -1e-300, None] * 3
    input_df = make_df(
        spark,
        [
            {"city": city, "ts": at(12 * i, -1), "aqi": aqi}
            for i, (city, aqi) in enumerate(zip(cities, aqi_values, strict=True))
        ],
        SCHEMA,
    )
    table = Table(spark, str(tmp_path), SCHEMA, dated_by="ts", file_format=file_format)
    table.append(input_df)
    assert collect_records(table.read(), "ts") == collect_records(input_df, "ts")


def test_upsert_replaces_whole_rows_and_preserves_other_partitions(table, rows):
    table.upsert(rows({0: 1, 24: 2, 25: 3}))
    unaffected_files = table.read([date(2025, 3, 5)]).inputFiles()
    before_df = table.read()
    table.upsert(rows({24: None, 48: 4}))

    assert collect_column(table.read(), "aqi", "ts") == [1, None, 3, 4]
    assert table.read([date(2025, 3, 5)]).inputFiles() == unaffected_files
    assert collect_column(before_df, "aqi", "ts") == [1, 2, 3]


def test_append_new_skips_existing_keys(table, rows):
    table.append_new(rows({0: 1}))
    table.append_new(rows({0: 9, 1: 2}))
    assert collect_column(table.read(), "aqi", "ts") == [1, 2]


def test_named_load_is_idempotent(table, rows):
    assert table.append(rows({0: 1}), "first") == table.append(rows({0: 1}), "first")
    assert table.read().count() == 1
    with pytest.raises(ValueError, match="load name"):
        table.append(rows({0: 1}), "../elsewhere")


def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, rows):
    table.upsert(rows({0: 1}))
    failing_col = F.when(
        F.col("aqi") == 3, F.raise_error(F.lit("task lost"))
    ).otherwise(F.col("aqi"))
    with pytest.raises(PySparkException, match="task lost"):
        table.upsert(rows({0: 2, 24: 3}).withColumn("aqi", failing_col), "second")
    assert collect_column(table.read(), "aqi") == [1]
    table.upsert(rows({0: 2, 24: 3}), "second")
    assert collect_column(table.read(), "aqi") == [2, 3]


def test_files_without_success_marker_are_ignored(table, rows):
    uncommitted_dir = f"{table.path}/000000.append.stopped.0a"
    rows({0: 99}).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{uncommitted_dir}/dt=2025-03-05")
    assert table.read().isEmpty()
    for hours in range(2):
        table.append(rows({hours: hours}))
    assert collect_column(table.read(), "aqi") == [0, 1]


def test_schema_evolution_preserves_existing_rows(spark, table, rows):
    table.append(rows({0: 1}))
    table.append(rows({1: 2}).drop("aqi").withColumn("unknown", F.lit("x")))
    evolved = Table(
        spark, table.path, record(**get_field_types(SCHEMA), uv=DOUBLE), dated_by="ts"
    )
    evolved.append(rows({2: 3}).withColumn("uv", F.lit(7.0)))
    assert collect_column(evolved.read(), "aqi", "ts") == [1, None, 3]
    assert collect_column(evolved.read(), "uv", "ts") == [None, None, 7]


def test_compaction_preserves_rows_and_is_not_replicated_downstream(
    spark, tmp_path, table, rows
):
    for hours in (0, 1, 24):
        table.append(rows({hours: hours}))
    before_df = table.read()
    table.compact()
    replica = Table(spark, str(tmp_path / "copy"), SCHEMA)
    replica.follow(table)

    assert_same_rows(table.read(), before_df)
    assert_same_rows(replica.read(), before_df)
    assert len(table.folders()) == 2
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "dt=2025-03-05"
    ] * 2


def test_replace_with_empty_input_clears_partition(table, rows):
    table.append(rows({0: 1, 24: 2}))
    table.replace(rows({}), dates=[date(2025, 3, 5)])
    assert collect_column(table.read(), "aqi") == [2]


def test_opening_table_lists_only_loads_since_last_manifest(table, rows):
    for hours in range(MANIFEST_INTERVAL + 2):
        write = table.upsert if hours % 4 == 0 else table.append
        write(rows({10 * hours: hours}))
    with mock.patch.object(table_module, "find", wraps=table_module.find) as find_spy:
        assert collect_column(replace(table).read(), "aqi") == list(
            range(MANIFEST_INTERVAL + 2)
        )
    assert find_spy.call_count == 2


@pytest.fixture
def store(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    row = {"timestamp": at(0), "city": "A", "aqi": 60, "target_aqi_current": 60}
    store.upsert(
        make_df(
            spark, [row, {"timestamp": at(30), "city": "A"}], catalog.FEATURE_SCHEMA
        )
    )
    return store


def test_store_metadata_matches_stored_columns(store):
    columns = {row["column_name"]: row for row in collect_records(store.describe())}
    assert len(columns) == 68
    assert all(row["description"] for row in columns.values())
    metadata = {
        name: tuple(
            columns[name][field] for field in ("store_type", "role", "n_filled")
        )
        for name in (
            "timestamp",
            "hour",
            "aqi",
            "target_aqi_current",
            "target_aqi_cat_day1",
        )
    }
    assert metadata == {
        "timestamp": ("timestamp", "key", 2),
        "hour": ("bigint", "feature", 0),
        "aqi": ("double", "feature", 1),
        "target_aqi_current": ("double", "label", 1),
        "target_aqi_cat_day1": ("bigint", "target", 0),
    }
    definition = store.definition()
    assert (definition["version"], definition["event_time"]) == (1, "timestamp")
    assert definition["key"] == ["timestamp", "city"]


def test_view_excludes_targets_from_features_and_keeps_original_definition(
    spark, store
):
    features, labels = store.view().split(without=["aqi"])
    assert labels.columns == [*catalog.KEY_COLUMNS, *catalog.LABEL_COLUMNS]
    assert len(features.columns) == 68 - 7 - 1
    assert not [name for name in features.columns if name.startswith("target_")]
    assert (
        features.join(labels, list(catalog.KEY_COLUMNS)).count()
        == spark.table(TRAINING_VIEW).count()
        == 2
    )
    assert store.view(labels=["aqi"]).label_columns == list(catalog.LABEL_COLUMNS)


def test_new_session_opens_store_and_view_by_name_and_reads_later_writes(spark, store):
    store.view()
    session = spark.newSession()
    view = FeatureStore.open(session, store.path, TABLE_NAME, version=1).open_view(
        TRAINING_VIEW
    )
    assert session.table(TABLE_NAME).count() == 2 and view.label_columns == list(
        catalog.LABEL_COLUMNS
    )

    updates = [{"timestamp": at(hours), "city": "A", "aqi": 5} for hours in (0, 50)]
    store.upsert(make_df(spark, updates, catalog.FEATURE_SCHEMA))
    for view_df in (view.read(), spark.table(TRAINING_VIEW)):
        assert collect_column(view_df, "aqi", "timestamp") == [5, None, 5]
    with pytest.raises(MissingInputError, match="version 2"):
        FeatureStore.open(session, store.path, version=2)


def test_latest_rows_include_inactive_cities_and_reflect_updates(spark, store):
    def upsert(*rows):
        records = [
            {"city": city, "timestamp": at(hours), "aqi": aqi}
            for city, hours, aqi in rows
        ]
        store.upsert(make_df(spark, records, catalog.FEATURE_SCHEMA))

    upsert(("B", -500, 300), ("C", 9_000, 1))
    store.save_newest_rows()
    assert len(store.newest_rows().inputFiles()) == 1
    upsert(("A", 30, 7), ("B", -900, 2))
    assert collect_column(store.newest_rows(), "aqi", "city") == [7, 300, 1]
