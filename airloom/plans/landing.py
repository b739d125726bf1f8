"""Stage 1: combine each run's air and weather responses into one JSON snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.clock import utc_date
from airloom.operators.joins import null_safe_anti_join
from airloom.plans.lake import Lake
from airloom.session import cached
from airloom.sources import responses
from airloom.sources.responses import AIR, WEATHER
from airloom.sources.run_log import LANDING_STAGE


def assemble_runs(
    air_responses: DataFrame, weather_responses: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return one row per run with its snapshot and failure ``reason`` (null for valid runs).

    Responses are flattened before the shuffle, so only parsed records are shuffled. The city and
    timestamp come from the weather response when there is one.
    """
    runs_df = responses.pair_responses_by_run(
        responses.with_air_record(air_responses),
        _build_response_struct(
            "air-feed", responses.is_station_name_absent().alias("nameless")
        ),
        responses.with_weather_record(weather_responses, cities),
        _build_response_struct("weather-feed", "latitude", "longitude"),
    )
    failure_reasons = [
        F.concat(F.lit(f"{source}: "), responses.get_failure_reason(F.col(source)))
        for source in (AIR, WEATHER)
    ]
    city = F.coalesce("weather.city", "air.city")
    station = F.when(F.col("air.nameless"), city).otherwise(F.col("air.record.station"))
    return runs_df.select(
        "run_id",
        F.coalesce("weather.fetched_at", "air.fetched_at").alias("fetched_at_utc"),
        F.col("air.fetched_at").alias("air_fetched_at"),
        city.alias("city"),
        "weather.latitude",
        "weather.longitude",
        F.col("air.record").withField("station", station).alias("aqicn"),
        F.col("weather.record").alias("openmeteo"),
        F.nullif(F.concat_ws("; ", *failure_reasons), F.lit("")).alias("reason"),
    )


def land(
    lake: Lake,
    air_responses: DataFrame,
    weather_responses: DataFrame,
    cities: DataFrame,
) -> None:
    """Write the snapshots that have not landed yet, and quarantine failed runs.

    A run is removed from quarantine once it lands, and a landed run is never quarantined.
    """
    is_failed = F.col("reason").isNotNull()
    with (
        lake.logged(LANDING_STAGE) as details,
        cached(assemble_runs(air_responses, weather_responses, cities)) as runs_df,
    ):
        # A run with no weather response was quarantined under its air response's timestamp.
        run_date = F.explode(
            F.array(utc_date("fetched_at_utc"), utc_date("air_fetched_at"))
        )
        dates = {
            row[0] for row in runs_df.select(run_date).dropna().distinct().collect()
        }
        with cached(lake.snapshots.unstored(runs_df, dates)) as pending_df:
            other_failures_df = null_safe_anti_join(
                lake.failed_runs.read(dates), runs_df, ["run_id"]
            )
            failures_df = pending_df.filter(is_failed).select(
                *other_failures_df.columns
            )
            lake.failed_runs.replace(other_failures_df.union(failures_df), dates=dates)
            load = lake.snapshots.append(pending_df.filter(~is_failed), dates=dates)
        details["snapshots"] = f"{lake.snapshots.path}/{load.folder}"


def _build_response_struct(source: str, *extra_fields: Column | str) -> Column:
    record = F.col("record").withField("source", F.lit(source))
    return F.struct(
        "city", "fetched_at", "reason", record.alias("record"), *extra_fields
    )
