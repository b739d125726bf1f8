"""Measure how well weather features and the feed's forecasts predict air quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.features.hourly import compute_hourly_means, value_at_hour_offset
from airloom.features.targets import forecast_category, forecast_at_position
from airloom.functions.air_quality import category
from airloom.functions.clock import parse_date, utc_date
from airloom.functions.numeric import round_half_up
from airloom.sources.tables import deduplicate_readings, deduplicate_snapshots

SCREENED_FEATURES = ("temp_c", "humidity_pct", "windspeed_kmh", "pressure_hpa")
LEAD_HOURS = (0, 1, 6, 24)
MIN_PAIRS = 24
MIN_VARIANCE = 1e-9


def weather_aqi_correlation(readings: DataFrame) -> DataFrame:
    """Correlate each city's hourly weather with its AQI at each lead time in ``LEAD_HOURS``."""
    hourly_means = compute_hourly_means(
        deduplicate_readings(readings), "aqi", *SCREENED_FEATURES
    ).withColumns(
        {f"aqi_in_{lead}h": value_at_hour_offset("aqi", lead) for lead in LEAD_HOURS}
    )
    stack_args = [
        column
        for feature in SCREENED_FEATURES
        for lead in LEAD_HOURS
        for column in (
            F.lit(feature),
            F.lit(lead),
            F.col(feature),
            F.col(f"aqi_in_{lead}h"),
        )
    ]
    pairs = F.stack(F.lit(len(SCREENED_FEATURES) * len(LEAD_HOURS)), *stack_args)
    variances = F.var_pop("weather"), F.var_pop("index")
    correlation = F.covar_pop("weather", "index") / F.sqrt(variances[0] * variances[1])
    return (
        hourly_means.select(
            "city", pairs.alias("feature", "lead_hours", "weather", "index")
        )
        .dropna(subset=["weather", "index"])
        .groupBy("city", "feature", "lead_hours")
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(F.least(*variances) >= MIN_VARIANCE, correlation).alias(
                "correlation"
            ),
        )
        .filter(F.col("n_pairs") >= MIN_PAIRS)
    )


def forecast_skill(snapshots: DataFrame) -> DataFrame:
    """Score the feed's PM2.5 forecasts against the observed daily mean, by lead time."""
    dated_snapshots = _current_snapshots_with_date(
        snapshots, F.col("aqicn.pm25_iaqi"), F.col("aqicn.forecast_pm25")
    )
    observed = dated_snapshots.groupBy("city", "day").agg(
        F.avg("pm25_iaqi").alias("observed")
    )
    # Runs for a city and day usually repeat a forecast, so score it once, weighted by its count.
    forecasts = (
        dated_snapshots.select(
            "city", F.col("day").alias("issued"), F.inline("forecast_pm25")
        )
        .groupBy("city", "issued", "day", "avg")
        .agg(F.count("*").alias("n"))
        .withColumn("day", parse_date(F.col("day")))
    )
    error = F.col("avg") - F.col("observed")
    weight = F.col("n")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    return (
        forecasts.join(observed, ["city", "day"])
        .filter(error.isNotNull())
        .groupBy(F.datediff("day", "issued").alias("lead_days"))
        .agg(
            F.sum(weight).alias("n_forecasts"),
            weighted_mean(error).alias("bias"),
            weighted_mean(F.abs(error)).alias("mae"),
            F.sqrt(weighted_mean(error * error)).alias("rmse"),
        )
    )


def proxy_label_agreement(snapshots: DataFrame) -> DataFrame:
    """Build the confusion matrix of forecast-based versus observed next-day categories."""
    proxy_category = forecast_category(forecast_at_position(F.col("aqicn"), 1)).alias(
        "proxy_category"
    )
    daily_totals = (
        _current_snapshots_with_date(snapshots, F.col("aqicn.aqi"), proxy_category)
        .groupBy("city", "day", "proxy_category")
        .agg(
            F.count("*").alias("n"),
            F.sum("aqi").alias("total"),
            F.count("aqi").alias("n_aqi"),
        )
    )
    mean_aqi = round_half_up(F.try_divide(F.sum("total"), F.sum("n_aqi")), 2)
    next_day_actuals = daily_totals.groupBy(
        "city", F.date_sub("day", 1).alias("day")
    ).agg(category(mean_aqi).alias("actual_category"))
    category_columns = ["proxy_category", "actual_category"]
    matrix = (
        daily_totals.join(next_day_actuals, ["city", "day"])
        .dropna(subset=category_columns)
        .groupBy(*category_columns)
        .agg(F.sum("n").alias("n_snapshots"))
    )
    # There are at most 36 cells, so collect them into one row to avoid a second pass for the total.
    collected_matrix = matrix.agg(
        F.collect_list(F.struct("*")).alias("cells"),
        F.sum("n_snapshots").alias("total"),
    )
    return (
        collected_matrix.select(F.inline("cells"), "total")
        .withColumn("share", F.col("n_snapshots") / F.col("total"))
        .drop("total")
    )


def _current_snapshots_with_date(snapshots: DataFrame, *columns: Column) -> DataFrame:
    projected = snapshots.select("snapshot_id", "city", "fetched_at_utc", *columns)
    return deduplicate_snapshots(projected).withColumn(
        "day", utc_date("fetched_at_utc")
    )
