"""Query entry points for the model jobs. Each trains on the tables in ``data_dir``.

Models and their evaluation metrics are written to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.features.rows import build_features_from_snapshots
from airloom.models import (
    backtest,
    from_store,
    next_day,
    next_hour,
    nowcast,
    per_city,
    sequence,
    trend,
)
from airloom.models.clusters import cluster_cities
from airloom.models.importance import rank_features
from airloom.plans.lake import Lake
from airloom.plans.storing import backfill_store
from airloom.session import materialize, new_shared_path
from airloom.sources.tables import read_table
from airloom.storage.table import Table

# Default train/test cutoffs: models train on earlier data and are evaluated on the rest.
READINGS_CUTOFF = datetime(2025, 3, 9, tzinfo=UTC)
SNAPSHOTS_CUTOFF = datetime(2025, 3, 17, tzinfo=UTC)
# Default as-of time for forecasts from the feature store.
FORECAST_TIME = datetime(2025, 3, 17, 23, tzinfo=UTC)


def next_hour_aqi_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = READINGS_CUTOFF
) -> DataFrame:
    """Train the next-hour AQI model and score every hour from the cutoff onward."""
    readings = read_table(spark, data_dir, "readings")
    return next_hour.train(readings, cutoff, new_shared_path(spark, "next-hour-model"))


def next_day_category_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = READINGS_CUTOFF
) -> DataFrame:
    """Train the next-day health category model and score every day from the cutoff onward."""
    readings = read_table(spark, data_dir, "readings")
    first_test_day = cutoff.astimezone(UTC).date()
    return next_day.train(
        readings, first_test_day, new_shared_path(spark, "next-day-model")
    )


def trend_direction_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = SNAPSHOTS_CUTOFF
) -> DataFrame:
    """Train the trend classifier without the feed's forecast and score from the cutoff onward."""
    snapshots = read_table(spark, data_dir, "snapshots")
    return trend.train(snapshots, cutoff, new_shared_path(spark, "trend-model"))


def current_aqi_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = READINGS_CUTOFF
) -> DataFrame:
    """Train the AQI nowcast model on city, time and weather and score from the cutoff onward."""
    readings = read_table(spark, data_dir, "readings")
    return nowcast.train(readings, cutoff, new_shared_path(spark, "nowcast-model"))


def sequence_model_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = READINGS_CUTOFF
) -> DataFrame:
    """Train a six-hour forecaster with a 24-hour lookback and score from the cutoff onward."""
    readings = read_table(spark, data_dir, "readings")
    return sequence.train(readings, cutoff, new_shared_path(spark, "sequence-model"))


def train_from_view(
    spark: SparkSession, data_dir: str, cutoff: datetime = SNAPSHOTS_CUTOFF
) -> DataFrame:
    """Train a next-hour AQI model on the store's feature view and score from the cutoff onward."""
    lake = Lake.fresh(spark, "view-model")
    backfill_store(lake, read_table(spark, data_dir, "snapshots"))
    return from_store.train(lake.store.view(), cutoff, f"{lake.root}/model")


def forecast_from_store(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = SNAPSHOTS_CUTOFF,
    now: datetime = FORECAST_TIME,
) -> DataFrame:
    """Forecast each city's next-hour AQI from its latest stored row using a saved model."""
    lake = Lake.fresh(spark, "store-forecast")
    snapshots = read_table(spark, data_dir, "snapshots")
    backfill_store(lake, snapshots.filter(F.col("fetched_at_utc") < F.lit(now)))
    from_store.train(lake.store.view(), cutoff, f"{lake.root}/model")
    return from_store.forecast(
        lake.store, f"{lake.root}/model", f"{lake.root}/forecasts"
    ).read()


def city_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each city's AQI on temperature, humidity and wind speed and store the results."""
    fits = per_city.city_weather_regression(read_table(spark, data_dir, "readings"))
    table = Table(
        spark, new_shared_path(spark, "city-regressions"), fits.schema, ["city"]
    )
    table.upsert(fits)
    return table.read()


def recursive_aqi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's AQI for 72 hours, using each prediction as input to the next step."""
    return per_city.recursive_aqi_forecast(read_table(spark, data_dir, "readings"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's next-hour MAE under daily retraining with a persistence baseline."""
    return backtest.forecast_backtest(read_table(spark, data_dir, "readings"))


def city_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into four clusters by their normalized daily AQI profile."""
    readings, cities = (
        read_table(spark, data_dir, name) for name in ("readings", "cities")
    )
    return cluster_cities(readings, cities, new_shared_path(spark, "city-clusters"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the feature columns by their importance to a next-hour model."""
    feature_rows = materialize(
        build_features_from_snapshots(read_table(spark, data_dir, "snapshots")),
        "feature-rows",
    )
    return rank_features(feature_rows, new_shared_path(spark, "importance-model"))
