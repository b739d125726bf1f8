"""Test model output rows, holdout performance against baselines, and absence of data leakage."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airloom import catalog, schemas
from airloom.models import (
    clusters,
    from_store,
    importance,
    next_day,
    next_hour,
    nowcast,
    sequence,
    trend,
)
from airloom.models.queries import READINGS_CUTOFF, SNAPSHOTS_CUTOFF, feature_importance
from airloom.models.training import load_model
from airloom.plans.storing import backfill_store
from airloom.sources.tables import read_table
from airloom.sql_statements import with_shared_ctes
from airloom.streaming.queries import stream_forecast_scoring
from tests.compare import assert_same_rows, assert_same_table, run_sql
from tests.samples import at, collect_column, make_df, reading, collect_records

CUTOFF = f"TIMESTAMPTZ '{READINGS_CUTOFF}'"
FIRST_TEST_DAY = date(2025, 3, 9)

HOUR_PAIRS_SQL = f"""
    SELECT a.city, a.hour_start AS origin_hour, horizon_hours, a.aqi AS current_aqi,
        b.aqi AS actual_aqi
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS horizon_hours FROM _hourly_index) a
    JOIN _hourly_index b
        ON b.city = a.city AND b.hour_start = a.hour_start + to_hours(horizon_hours)
    WHERE a.hour_start >= {CUTOFF}
"""
DAY_PAIRS_SQL = f"""
    SELECT city, dt, category AS actual_category
    FROM (SELECT DISTINCT city, ts::DATE AS dt FROM _indexed_readings WHERE ts >= {CUTOFF})
    JOIN (
        SELECT city, ts::DATE - 1 AS dt, round(avg(aqi), 6) AS tomorrow
        FROM _indexed_readings GROUP BY ALL
    ) USING (city, dt)
    JOIN _categories ON trunc(tomorrow) BETWEEN low AND high
"""
VIEW_EXAMPLES_SQL = """
    SELECT city, "timestamp", aqi, aqi_lag_24h, actual_aqi
    FROM (SELECT *, date_trunc('hour', "timestamp") + to_hours(1) AS next_hour FROM _feature_rows)
    JOIN (
        SELECT city, date_trunc('hour', "timestamp") AS next_hour,
            arg_min(aqi, "timestamp") AS actual_aqi
        FROM _feature_rows WHERE aqi IS NOT NULL GROUP BY ALL
    ) USING (city, next_hour)
"""


@pytest.fixture
def readings(spark, sample_dir):
    return read_table(spark, sample_dir, "readings")


@pytest.fixture
def sql(sample_dir):
    return lambda statement: run_sql(with_shared_ctes(statement), sample_dir)


@pytest.fixture
def error_ratio(sql):
    """Return a function that computes MAE relative to a baseline predicting the training mean."""
    (train_mean,) = sql(f"SELECT avg(aqi) FROM _indexed_readings WHERE ts < {CUTOFF}")[
        0
    ].to_pylist()

    def compute_mae_ratio(predictions: pd.DataFrame) -> float:
        assert np.isfinite(predictions.predicted_aqi).all()
        actual = predictions.actual_aqi
        return (predictions.predicted_aqi - actual).abs().mean() / (
            train_mean - actual
        ).abs().mean()

    return compute_mae_ratio


def read_quality_metrics(spark, model_dir):
    return collect_records(spark.read.json(f"{model_dir}/quality"))


def test_next_hour_model_beats_baseline(spark, tmp_path, readings, sql, error_ratio):
    predictions = next_hour.train(readings, READINGS_CUTOFF, str(tmp_path))
    expected_sql = f"""SELECT city, origin_hour AS hour_start, current_aqi, actual_aqi
        FROM ({HOUR_PAIRS_SQL}) WHERE horizon_hours = 1"""
    assert_same_table(predictions.drop("predicted_aqi"), sql(expected_sql))
    mae_ratio = error_ratio(predictions.toPandas())
    assert mae_ratio <= 0.5
    (metrics,) = read_quality_metrics(spark, tmp_path)
    assert metrics["model_mae"] / metrics["baseline_mae"] == pytest.approx(
        mae_ratio, rel=0.05
    )


def test_sequence_model_beats_baseline_at_each_horizon(
    spark, tmp_path, readings, sql, error_ratio
):
    predictions = sequence.train(readings, READINGS_CUTOFF, str(tmp_path))
    assert_same_table(
        predictions.drop("predicted_aqi"), sql(HOUR_PAIRS_SQL).drop("current_aqi")
    )
    for _, horizon_predictions in predictions.toPandas().groupby("horizon_hours"):
        assert error_ratio(horizon_predictions) <= 0.75
    assert len(read_quality_metrics(spark, tmp_path)) == 6


def test_next_day_model_beats_baseline(spark, tmp_path, readings, sql):
    predictions = next_day.train(readings, FIRST_TEST_DAY, str(tmp_path))
    assert_same_table(predictions.drop("predicted_category"), sql(DAY_PAIRS_SQL))
    predictions_pdf = predictions.toPandas()
    assert predictions_pdf.predicted_category.between(0, 5).all()
    (metrics,) = read_quality_metrics(spark, tmp_path)
    accuracy = (
        predictions_pdf.predicted_category == predictions_pdf.actual_category
    ).mean()
    assert metrics["model_accuracy"] == pytest.approx(accuracy)
    assert accuracy >= metrics["baseline_accuracy"] + 0.05


def test_trend_model_meets_recall_threshold(spark, tmp_path, sample_dir, sql):
    snapshots = read_table(spark, sample_dir, "snapshots")
    predictions = trend.train(snapshots, SNAPSHOTS_CUTOFF, str(tmp_path))
    expected_sql = f"""SELECT snapshot_id, target_trend_direction AS actual_direction
        FROM _current_snapshots JOIN _snapshot_features USING (snapshot_id)
        WHERE fetched_at_utc >= TIMESTAMPTZ '{SNAPSHOTS_CUTOFF}' AND actual_direction IS NOT NULL"""
    assert_same_table(predictions.drop("predicted_direction"), sql(expected_sql))
    predictions_pdf = predictions.toPandas()
    is_correct = predictions_pdf.predicted_direction == predictions_pdf.actual_direction
    mean_recall = is_correct.groupby(predictions_pdf.actual_direction).mean().mean()
    assert mean_recall >= 0.4
    assert read_quality_metrics(spark, tmp_path)[0][
        "model_mean_recall"
    ] == pytest.approx(mean_recall)


def test_nowcast_beats_baseline_without_holdout_air_data(
    tmp_path, readings, sql, error_ratio
):
    model_dir = str(tmp_path / "with-feed")
    predictions = nowcast.train(readings, READINGS_CUTOFF, model_dir)
    expected_sql = f"SELECT city, ts, aqi AS actual_aqi FROM _current_readings WHERE ts >= {CUTOFF}"
    assert_same_table(predictions.drop("predicted_aqi"), sql(expected_sql))
    assert error_ratio(predictions.toPandas()) <= 0.85

    is_train = F.col("ts") < F.lit(READINGS_CUTOFF)
    aqi_cols = ("aqi", "dominant_poll", *schemas.SUB_INDICES)
    masked_df = readings.withColumns(
        {name: F.when(is_train, F.col(name)) for name in aqi_cols}
    )
    masked_predictions = nowcast.train(
        masked_df, READINGS_CUTOFF, str(tmp_path / "feed-down")
    )
    assert_same_rows(
        masked_predictions.drop("actual_aqi"), predictions.drop("actual_aqi")
    )

    unseen_city_df = make_df(
        readings.sparkSession, [reading(0, 0, None)], schemas.READINGS_SCHEMA
    )
    estimate = nowcast.predict(
        load_model(model_dir), nowcast.prepare(unseen_city_df, model_dir)
    )
    assert 0 < estimate.first().predicted_aqi < 500


def test_streaming_forecasts_beat_baseline(spark, sample_dir, sql, error_ratio):
    forecasts = stream_forecast_scoring(spark, sample_dir)
    expected = sql(f"""SELECT reading_id, r.city, ts, actual_aqi,
            date_trunc('hour', ts) + INTERVAL 1 HOUR AS forecast_hour
        FROM _readings r
        LEFT JOIN (
            SELECT city, date_trunc('hour', ts) AS hour_start, avg(aqi) AS actual_aqi
            FROM _readings GROUP BY ALL
        ) h ON h.city = r.city AND hour_start = date_trunc('hour', ts) + INTERVAL 1 HOUR
        WHERE ts >= {CUTOFF} AND aqi IS NOT NULL""")
    assert_same_table(forecasts.drop("predicted_aqi"), expected.drop("actual_aqi"))
    assert (
        error_ratio(forecasts.toPandas().merge(expected.to_pandas(), on="reading_id"))
        <= 0.5
    )


@pytest.mark.parametrize(
    ("model", "table", "time", "cutoff", "now"),
    [
        (next_hour, "readings", "ts", at(72), at(120)),
        (sequence, "readings", "ts", at(72), at(120)),
        (next_day, "readings", "ts", at(72).date(), at(120)),
        (trend, "snapshots", "fetched_at_utc", at(264), at(290.5)),
    ],
)
def test_predictions_do_not_depend_on_future_data(
    spark, tmp_path, awkward_dir, model, table, time, cutoff, now
):
    df = read_table(spark, awkward_dir, table)
    predictions = []
    for name, input_df in (("all", df), ("so-far", df.where(F.col(time) < F.lit(now)))):
        model_dir = str(tmp_path / name)
        model.train(input_df, cutoff, model_dir)
        fitted = (
            sequence.load_model(spark, model_dir)
            if model is sequence
            else load_model(model_dir)
        )
        predicted_df = model.predict(fitted, model.prepare(input_df))
        predictions.append(
            predicted_df.select(predicted_df.colRegex("`(?!actual_).*`"))
        )
    full_df, past_df = predictions
    join_keys = [
        name
        for name in past_df.columns
        if not name.startswith(("predicted_", "current_"))
    ]
    assert not past_df.isEmpty()
    assert_same_rows(full_df.join(past_df, join_keys, "left_semi"), past_df)


def test_cities_are_assigned_to_nearest_centroid(
    spark, tmp_path, sample_dir, readings, sql
):
    cities = read_table(spark, sample_dir, "cities")
    result = (
        clusters.cluster_cities(readings, cities, str(tmp_path))
        .toPandas()
        .set_index("city")
    )
    hourly_means = sql(
        """SELECT city, hour(ts AT TIME ZONE coalesce(tz, 'UTC')) AS h, avg(aqi) AS aqi
        FROM _indexed_readings LEFT JOIN cities USING (city) GROUP BY ALL"""
    )
    aqi_by_hour = (
        hourly_means.to_pandas().pivot(index="city", columns="h", values="aqi").dropna()
    )
    profiles = aqi_by_hour.div(aqi_by_hour.mean(axis="columns"), axis="index")
    result = result.sort_index()
    assert list(result.index) == list(profiles.index)
    assert list(result.cluster.unique()) == [0, 1, 2, 3]

    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(result.cluster)
    assert result.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    saved_centroids = collect_column(
        spark.read.parquet(f"{tmp_path}/centres"), "centre", "cluster"
    )
    assert np.array(saved_centroids) == pytest.approx(centroids)


def test_cluster_count_is_capped_by_distinct_profiles(spark, tmp_path):
    profile_fns = {
        "Flat": lambda hour: 10,
        "Flat but dirty": lambda hour: 170.3,
        "Negative": lambda hour: -1,
        "Rising": lambda hour: hour,
        "Without noon": lambda hour: None if hour == 12 else 5,
    }
    rows = [
        reading(0, h, fn(h), city=city)
        for city, fn in profile_fns.items()
        for h in range(24)
    ]
    readings = make_df(spark, rows, schemas.READINGS_SCHEMA)
    cities = make_df(spark, [], schemas.CITIES_SCHEMA)
    result = collect_records(clusters.cluster_cities(readings, cities, str(tmp_path)))
    assert {row["city"]: row["cluster"] for row in result} == {
        "Flat": 0,
        "Flat but dirty": 0,
        "Rising": 1,
    }


def test_most_predictive_feature_ranks_first(spark, tmp_path):
    wind_speeds, noise = np.random.default_rng(0).uniform(0, 30, size=(2, 600))
    rows = [
        {"city": "A", "timestamp": at(hour), "aqi": 300 - 9 * wind_speeds[hour - 1]}
        | {"windspeed_kmh": wind_speeds[hour], "temp_c": noise[hour]}
        for hour in range(600)
    ]
    ranking = importance.rank_features(
        make_df(spark, rows, catalog.FEATURE_SCHEMA), str(tmp_path)
    )
    first, second, *_ = collect_records(ranking, "rank")
    assert first["feature"] == "windspeed_kmh"
    assert first["mae_increase"] > 10 * second["mae_increase"]


def test_importance_ranks_all_numeric_features_and_excludes_targets(spark, awkward_dir):
    ranking = collect_records(feature_importance(spark, awkward_dir), "rank")
    assert [row["rank"] for row in ranking] == list(range(1, 68 - 2 - 7 - 2 + 1))
    assert all(catalog.get_column_role(row["feature"]) == "feature" for row in ranking)
    assert math.isclose(sum(row["importance"] for row in ranking), 1)


def test_feature_store_model_beats_baseline_without_leakage(
    spark, sample_dir, lake, sql
):
    backfill_store(lake, read_table(spark, sample_dir, "snapshots"))
    model_dir, retrained_dir, output_dir = (
        f"{lake.root}/{name}" for name in ("model", "other", "forecasts")
    )
    predictions = from_store.train(lake.store.view(), SNAPSHOTS_CUTOFF, model_dir)
    holdout_sql = (
        f"{VIEW_EXAMPLES_SQL} WHERE timestamp >= TIMESTAMPTZ '{SNAPSHOTS_CUTOFF}'"
    )
    assert_same_table(predictions.drop("predicted_aqi"), sql(holdout_sql))
    metrics = spark.read.json(f"{model_dir}/quality").first()
    assert metrics.model_mae < 0.5 * metrics.baseline_mae

    forecasts = from_store.forecast(lake.store, model_dir, output_dir).read()
    latest_rows_sql = """
        SELECT city, "timestamp", aqi, aqi_lag_1h, aqi_rolling_24h_mean,
            date_trunc('hour', "timestamp") + to_hours(1) AS forecast_hour
        FROM _feature_rows QUALIFY "timestamp" = max("timestamp") OVER (PARTITION BY city)
    """
    assert_same_table(
        forecasts.drop("predicted_aqi", "predicted_category"), sql(latest_rows_sql)
    )

    stored_df = lake.store.table.read()
    targets = [name for name in stored_df.columns if name.startswith("target_")]
    holdout_df = stored_df.where(F.col("timestamp") >= F.lit(SNAPSHOTS_CUTOFF))
    lake.store.upsert(
        holdout_df.withColumns({name: F.lit(3) for name in [*targets, "aqi", "temp_c"]})
    )
    from_store.train(lake.store.view(), SNAPSHOTS_CUTOFF, retrained_dir)
    lake.store.upsert(stored_df.withColumns({name: F.lit(3) for name in targets}))
    retrained_forecasts = from_store.forecast(
        lake.store, retrained_dir, output_dir
    ).read()
    assert collect_column(
        retrained_forecasts, "predicted_aqi", "city"
    ) == pytest.approx(collect_column(forecasts, "predicted_aqi", "city"))
