"""Data quality checks for feed snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.features.weather import is_usable_series
from airloom.functions import json_values as js
from airloom.functions.air_quality import MAX_AQI
from airloom.operators.frames import named
from airloom.operators.joins import salted_left_join
from airloom.session import materialize
from airloom.sources import snapshot_files
from airloom.sources.tables import deduplicate_snapshots

# Measures reported by both feeds, mapped to (air quality field, weather field).
SHARED_MEASURES = {
    "temperature": ("temperature_c", "current_temp_c"),
    "humidity": ("humidity_pct", "hourly_humidity"),
    "pressure": ("pressure_hpa", "pressure_hpa"),
}


def flag_quality_issues(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot and issue that would produce null or distorted features."""
    air, weather = F.col("aqicn"), F.col("openmeteo")
    issue_conditions = {
        "aqi_missing": air["aqi"].isNull(),
        "aqi_out_of_range": ~air["aqi"].between(0, MAX_AQI),
        "forecast_missing": F.coalesce(
            F.array_size(air["forecast_pm25"]["avg"]), F.lit(0)
        )
        == 0,
        "humidity_missing": weather["hourly_humidity"].isNull(),
        "wind_missing": weather["current_wind_kmh"].isNull(),
        "temps_unusable": ~is_usable_series(weather["hourly_temps"]),
        "winds_unusable": ~is_usable_series(weather["hourly_winds"]),
    }
    flags = F.array_compact(
        F.array(
            *[F.when(condition, flag) for flag, condition in issue_conditions.items()]
        )
    )
    return snapshots.select(
        "snapshot_id", F.explode(flags).alias("flag"), "city"
    ).distinct()


def profile_keys(files: DataFrame) -> DataFrame:
    """Count how often each raw record key is absent, null, zero, a nonzero number, text or other.

    A shift in these counts is usually the first sign that a feed has changed.
    """
    key_values = (
        snapshot_files.extract_raw_records(files)
        .unpivot([], None, "record", "members")
        .select(
            "record", F.posexplode_outer("members").alias("pos", "key_name", "value")
        )
    )
    value = F.col("value")
    type_conditions = {
        "n_null": F.is_variant_null(value),
        "n_zero": js.get_number(value) == 0,
        "n_number": js.get_number(value) != 0,
        "n_text": js.text(value).isNotNull(),
    }
    key_counts = materialize(
        key_values.groupBy("record", "key_name").agg(
            F.count("*").alias("n_present"),
            # Count records by their first exploded row, which exists even if they have no keys.
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_first"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in type_conditions.items()
            ],
        ),
        "key-counts",
    )
    n_files = key_counts.filter(F.col("record") == snapshot_files.RECORD_KEYS[0]).agg(
        F.sum("n_first")
    )
    return key_counts.filter(F.col("key_name").isNotNull()).select(
        "record",
        "key_name",
        (n_files.scalar() - F.col("n_present")).alias("n_absent"),
        *type_conditions,
        (F.col("n_present") - sum(map(F.col, type_conditions))).alias("n_other"),
    )


def station_city_mismatch(snapshots: DataFrame) -> DataFrame:
    """List each city's air quality stations and flag those whose name does not contain the city."""
    reports = snapshots.select("snapshot_id", "city", "aqicn.station").dropna(
        subset=["station"]
    )
    city_stations = (
        reports.distinct()
        .groupBy("city", "station")
        .agg(F.count("*").alias("n_snapshots"))
    )
    snapshots_per_city = city_stations.groupBy("city").agg(
        F.sum("n_snapshots").alias("city_snapshots")
    )
    cities_per_station = city_stations.groupBy("station").agg(
        F.count("*").alias("n_cities")
    )
    # Salt the join because a feed's fallback station may serve a large share of all cities.
    with_city_counts = salted_left_join(
        city_stations,
        cities_per_station,
        ["station"],
        spread_by="city",
        sample_from=reports,
    )
    name_matches_city = F.lower("station").contains(F.lower(F.trim("city")))
    return with_city_counts.join(snapshots_per_city, "city").select(
        "city",
        "station",
        "n_snapshots",
        (F.col("n_snapshots") / F.col("city_snapshots")).alias("share"),
        "n_cities",
        (~name_matches_city).alias("mismatch"),
    )


def source_weather_agreement(snapshots: DataFrame) -> DataFrame:
    """Compare weather measurements between each city's air quality station and weather feed."""

    def compute_difference(station_field: str, weather_field: str) -> Column:
        return F.col("aqicn")[station_field] - F.col("openmeteo")[weather_field]

    differences = {
        measure: compute_difference(*fields)
        for measure, fields in SHARED_MEASURES.items()
    }
    return (
        deduplicate_snapshots(snapshots)
        .select("city", *named(differences))
        .unpivot("city", None, "measure", "difference")
        .filter(F.col("difference").isNotNull())
        .groupBy("city", "measure")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("difference").alias("bias"),
            F.avg(F.abs("difference")).alias("mean_abs_diff"),
            F.max(F.abs("difference")).alias("max_abs_diff"),
        )
    )
