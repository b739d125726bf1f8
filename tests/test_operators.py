"""Test that skew-aware operators match brute-force implementations and split hot keys."""

from __future__ import annotations

from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airloom.operators.blocks import BLOCK_COLUMN, BlockBoundaries
from airloom.operators.joins import salted_left_join
from airloom.operators.least_squares import fit_per_key
from airloom.operators.ordered import SkewAwareWindow, MergeableAggregate, WindowFrame
from airloom.operators.slicing import assign_time_slice
from airloom.schemas import READINGS_SCHEMA
from airloom.sources.cities import with_city_attributes
from airloom.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.samples import collect_column, make_df, reading, collect_records

pytestmark = pytest.mark.usefixtures("small_blocks")

GROUP_SIZES = {"hot": 900, "warm": 300, "cold": 20, "single": 1}


@pytest.fixture(scope="module")
def series():
    """Return ordered rows per key. Some streaks, including null streaks, span several blocks."""
    rng = Random(1)
    rows_by_key = {}
    for key, size in GROUP_SIZES.items():
        values = []
        while len(values) < size:
            values += [rng.choice([None, 1, 2, 3])] * rng.choice(
                [1, 1, 1, 2, 3, 7, 120]
            )
        positions = sorted(rng.sample(range(3 * size), size))
        rows_by_key[key] = [
            {"key": key, "at": position, "value": value}
            for position, value in zip(positions, values, strict=False)
        ]
    return dict(sorted(rows_by_key.items()))


@pytest.fixture
def rows(spark, series):
    records = [row for key_rows in series.values() for row in key_rows]
    return make_df(
        spark,
        Random(2).sample(records, len(records)),
        "key string, at long, value long",
    )


@pytest.fixture(params=["uncut", "cut", "cut for other rows"])
def order(request, rows):
    if request.param == "uncut":
        return SkewAwareWindow(["key"], ["at"])
    if request.param == "cut for other rows":
        # Closely spaced boundaries produce some very small blocks and some empty ones.
        rows = rows.withColumn("at", F.col("at") % 40 + 500)
    window = SkewAwareWindow.sampled_from(rows, ["key"], ["at"])
    assert window.cuts.count > 10
    return window


def test_running_aggregates(rows, order, series):
    result = order.running(
        rows,
        before=MergeableAggregate.max("value", WindowFrame.BEFORE),
        through=MergeableAggregate.sum("value"),
        after=MergeableAggregate.sum("value", WindowFrame.AFTER),
        whole=MergeableAggregate.sum("value", WindowFrame.WHOLE),
    )

    def aggregate_non_null(agg_fn, frame_rows):
        values = [row["value"] for row in frame_rows if row["value"] is not None]
        return agg_fn(values) if values else None

    assert collect_records(result, "key", "at") == [
        {
            **row,
            "before": aggregate_non_null(max, key_rows[:index]),
            "through": aggregate_non_null(sum, key_rows[: index + 1]),
            "after": aggregate_non_null(sum, key_rows[index + 1 :]),
            "whole": aggregate_non_null(sum, key_rows),
        }
        for key_rows in series.values()
        for index, row in enumerate(key_rows)
    ]


def test_lookback_window_spans_multiple_blocks(rows, order, series):
    def collect_previous(window):
        return {"previous": F.collect_list("value").over(window.rowsBetween(-90, -1))}

    assert collect_column(
        order.looking_back(rows, "value", 90, collect_previous), "previous", "key", "at"
    ) == [
        [row["value"] for row in key_rows[:index][-90:] if row["value"] is not None]
        for key_rows in series.values()
        for index in range(len(key_rows))
    ]


def test_as_of_returns_latest_non_null_value_at_or_before_offset(rows, order, series):
    def get_latest_as_of(key_rows, cutoff):
        matches = [
            row for row in key_rows if row["at"] <= cutoff and row["value"] is not None
        ]
        return (
            {"at": matches[-1]["at"], "value": matches[-1]["value"]}
            if matches
            else None
        )

    offsets = {"near": 1, "far": 400}
    assert collect_records(order.as_of(rows, "value", **offsets), "key", "at") == [
        row
        | {
            name: get_latest_as_of(key_rows, row["at"] - lag)
            for name, lag in offsets.items()
        }
        for key_rows in series.values()
        for row in key_rows
    ]


def test_streaks_are_merged_across_blocks(rows, order, series):
    expected = []
    for key, key_rows in series.items():
        for value, streak in groupby(key_rows, lambda row: row["value"] or 0):
            positions = [row["at"] for row in streak]
            if len(positions) >= 3:
                span = {
                    "first": positions[0],
                    "last": positions[-1],
                    "length": len(positions),
                }
                expected.append({"key": key, "value": value, **span})
    assert (
        collect_records(order.streaks(rows.fillna(0), "value", 3), "key", "first")
        == expected
    )


def test_hot_key_with_identical_timestamps_is_split_evenly(spark):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, -1).otherwise(row_id % 500)
    df = spark.range(60_000).select("id", key.alias("key"), F.lit(0).alias("at"))
    blocked_df = BlockBoundaries.sampled_from(df, ["key"], ["at", "id"]).assign(
        df, ["at", "id"]
    )
    block_sizes = blocked_df.groupBy("key", BLOCK_COLUMN).count()
    assert block_sizes.agg(F.max("count")).first()[0] < 4_000
    assert block_sizes.filter(F.col("key") != -1).count() == 500


def test_uniformly_distributed_keys_are_not_split(spark):
    df = spark.range(60_000).withColumn("key", F.col("id") % 500)
    assert BlockBoundaries.sampled_from(df, ["key"], ["id"]) is None


def test_salted_join_matches_unsalted_join(spark, rows):
    sizes = [
        {"key": key, "size": GROUP_SIZES.get(key)} for key in ("hot", "cold", "unused")
    ]
    lookup_df = make_df(spark, sizes, "key string, size int")
    result = salted_left_join(rows, lookup_df, ["key"], spread_by="at")
    assert_same_rows(result, rows.join(lookup_df, "key", "left"))


def test_city_lookup_above_broadcast_limit_matches_broadcast_join(spark, awkward_dir):
    readings = read_table(spark, awkward_dir, "readings").select("reading_id", "city")
    cities = read_table(spark, awkward_dir, "cities")
    assert_same_rows(
        with_city_attributes(readings, cities, "reading_id", broadcast_limit=0),
        with_city_attributes(readings, cities, "reading_id"),
    )


def test_least_squares_matches_numpy_and_returns_null_for_collinear_features(spark):
    x1, x2, noise = np.random.default_rng(0).normal(size=(3, 50))
    y = 3 + 2 * x1 - x2 + noise
    x2_by_key = {"constant": np.full(50, 0.1), "dependent": 0.3 * x1 + 1, "free": x2}
    rows = [
        {"key": key, "x1": x1_value, "x2": x2_value, "y": y_value}
        for key, x2_values in x2_by_key.items()
        for x1_value, x2_value, y_value in zip(x1, x2_values, y, strict=True)
    ]
    rows.append({"key": "free", "x1": None, "x2": 1.0, "y": 1e6})
    df = make_df(spark, rows, "key string, x1 double, x2 double, y double")
    constant, collinear, full_rank = collect_records(
        fit_per_key(df, ["key"], ["x1", "x2"], "y"), "key"
    )

    coefficients, (rss,), *_ = np.linalg.lstsq(np.c_[np.ones(50), x1, x2], y)
    assert [full_rank["intercept"], *full_rank["slopes"].values()] == pytest.approx(
        coefficients
    )
    assert (full_rank["n"], full_rank["rmse"]) == (50, pytest.approx(np.sqrt(rss / 50)))
    for fit in (constant, collinear):
        assert (fit["intercept"], fit["slopes"], fit["rmse"]) == (None, None, None)


def test_time_slices_partition_rows_without_splitting_equal_timestamps(spark):
    readings = make_df(
        spark, [reading(i, i // 10, 1) for i in range(90)], READINGS_SCHEMA
    )
    slice_id = assign_time_slice(readings, "ts", 3)
    slices = [
        collect_column(readings.filter(slice_id == i), "reading_id") for i in range(3)
    ]
    assert [reading_id for reading_ids in slices for reading_id in reading_ids] == list(
        range(90)
    )
    assert all(reading_ids and len(reading_ids) % 10 == 0 for reading_ids in slices)
