"""Tests for the physical plan properties that queries need in order to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from airloom import session
from airloom.queries import discover_queries

QUERIES = discover_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("features", "monitoring", "reports")
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Provide a function that returns a query's physical plan, with an optional result filter."""

    def explain(name, condition="true"):
        QUERIES[name](spark, sample_dir).where(condition).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}$", plan, re.MULTILINE))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_python_udfs_or_cartesian_joins(plan_of, name):
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan_of(name))


def test_calendar_features_need_no_shuffle(plan_of):
    assert count_operators("Exchange", plan_of("time_features")) == 0


@pytest.mark.parametrize("name", ["lag_features", "rolling_features", "change_rates"])
def test_history_features_share_one_shuffle_of_four_columns(plan_of, name):
    plan = plan_of(name)
    assert [
        count_operators(operator, plan) for operator in ("Exchange", "Sort", "Window")
    ] == [1, 1, 1]
    assert (
        "ReadSchema: struct<reading_id:bigint,city:string,ts:timestamp,aqi:double>"
        in plan
    )


def test_skewed_city_window_is_partitioned_by_block(plan_of, small_blocks):
    plan = plan_of("lag_features")
    assert re.search(
        r"lag\(aqi#\d+, -1, null\).*?windowspecdefinition\(city#\d+, _block#", plan
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_unused_lags_are_pruned_and_city_filter_is_pushed_down(plan_of):
    plan = plan_of("lag_features", F.col("city") == "Alder")
    assert len(re.findall(r"\blag\(", plan)) == 4
    assert "EqualTo(city,Alder)" in plan


def test_unused_nested_fields_are_pruned(plan_of):
    (read_schema,) = re.findall("ReadSchema: .*", plan_of("thermal_features"))
    assert "hourly_humidity" in read_schema
    assert "hourly_temps" not in read_schema and "aqicn" not in read_schema


@pytest.mark.parametrize("name", ["recent_history", "hourly_series"])
def test_window_group_limit_reduces_hot_keys_and_duplicates_before_shuffle(
    plan_of, name
):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize("name", ["air_payload_flatten", "absent_key_defaults"])
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_tuning_is_temporary_and_respects_session_overrides(spark):
    overridden_key, unset_key, *_ = session.TUNING_SETTINGS
    new_session = spark.newSession()
    new_session.conf.set(overridden_key, "2m")
    new_session.conf.unset(unset_key)
    with session.tuned(new_session):
        assert (
            new_session.conf.get(overridden_key),
            new_session.conf.get(unset_key),
        ) == ("2m", session.TUNING_SETTINGS[unset_key])
    assert (
        new_session.conf.get(overridden_key),
        new_session.conf.get(unset_key, None),
    ) == ("2m", None)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file_uri,) = session.materialize(
        spark.range(1, numPartitions=1), "numbers"
    ).inputFiles()
    assert file_uri.startswith(
        f"file://{spark.conf.get(session.CHECKPOINT_SETTING)}/numbers-"
    )
