"""The hourly job: all three stages for all cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.features.rows import ORIGIN, SOURCE_ID, Origin
from airloom.plans.computing import compute_from_landed
from airloom.plans.lake import Lake
from airloom.plans.landing import land
from airloom.plans.storing import store_computed
from airloom.sources.responses import pair_responses_by_run
from airloom.sources.run_log import ERROR, SUCCESS


def run_hourly(
    lake: Lake,
    air_responses: DataFrame,
    weather_responses: DataFrame,
    cities: DataFrame,
    readings: DataFrame,
) -> None:
    """Land the feed responses, compute their feature rows and store them.

    Each stage consumes all unprocessed output of the previous stage, so a run also completes any
    earlier interrupted run, even if its own input is different.
    """
    land(lake, air_responses, weather_responses, cities)
    compute_from_landed(lake, readings)
    store_computed(lake)


def get_run_outcomes(
    lake: Lake, air_responses: DataFrame, weather_responses: DataFrame
) -> DataFrame:
    """Return each run in the responses with its ``status`` and, if successful, its feature row."""
    timestamp = F.col("fetched_at").alias("timestamp")
    feature_key = F.struct(timestamp, "city")
    runs_df = (
        pair_responses_by_run(
            air_responses, feature_key, weather_responses, feature_key
        )
        .select("run_id", F.coalesce("weather", "air").alias("moment"))
        .select("run_id", "moment.*")
    )
    features_df = (
        lake.history.read(lake.history.dates_of(weather_responses.select(timestamp)))
        .filter(F.col(ORIGIN) == Origin.RUN)
        .withColumnRenamed(SOURCE_ID, "run_id")
        .withColumn("status", F.lit(SUCCESS))
    )
    return runs_df.join(features_df, runs_df.columns, "left").fillna({"status": ERROR})
