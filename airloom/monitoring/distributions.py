"""Summary statistics, quantiles and drift detection for the measured features.

Exact medians and KS statistics are computed from cumulative sums of counts per distinct value.
Spark's built-in ``median`` would instead collect all values of a feature in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom import schemas
from airloom.functions.clock import utc_date
from airloom.operators.frames import create_literal_df
from airloom.operators.ordered import SkewAwareWindow, MergeableAggregate, WindowFrame
from airloom.session import materialize
from airloom.sources.tables import clean_readings, deduplicate_readings

PROFILED_FEATURES = tuple(
    field.name for field in schemas.MEASURES_SCHEMA if field.dataType == schemas.DOUBLE
)
DRIFT_FEATURES = ("aqi", "temp_c", "humidity_pct", "windspeed_kmh")
MIN_DRIFT_VALUES = 24
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def feature_statistics(
    readings: DataFrame, features: Sequence[str] = PROFILED_FEATURES
) -> DataFrame:
    """Compute each feature's count, range, mean, population standard deviation and exact median."""
    value, frequency = F.col("value"), F.col("n")
    histogram = materialize(
        deduplicate_readings(readings)
        .unpivot([], list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(F.count(value).alias("n"), F.count_if(value.isNull()).alias("n_missing")),
        "feature-histogram",
    )
    ranked = SkewAwareWindow.sampled_from(histogram, ["feature"], ["value"]).running(
        histogram,
        last_rank=MergeableAggregate.sum(frequency),
        count=MergeableAggregate.sum(frequency, WindowFrame.WHOLE),
        total=MergeableAggregate.sum(frequency * value, WindowFrame.WHOLE),
    )
    mean = F.try_divide("total", "count")
    median_rank = (F.col("count") + 1) / 2

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("last_rank") >= rank, value))

    stats = ranked.groupBy("feature").agg(
        F.sum(frequency).alias("n_values"),
        F.sum("n_missing").alias("n_missing"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.max(mean).alias("mean_value"),
        F.sqrt(
            F.try_divide(F.sum(frequency * (value - mean) ** 2), F.sum(frequency))
        ).alias("std_value"),
        (
            (
                get_value_at_rank(F.floor(median_rank))
                + get_value_at_rank(F.ceil(median_rank))
            )
            / 2
        ).alias("median_value"),
    )
    feature_names_df = create_literal_df(
        readings.sparkSession,
        [{"feature": name} for name in features],
        schemas.record(feature=schemas.STRING),
    )
    return feature_names_df.join(stats, "feature", "left").fillna(
        0, ["n_values", "n_missing"]
    )


def feature_drift(
    readings: DataFrame, recent_from: datetime, features: Sequence[str] = DRIFT_FEATURES
) -> DataFrame:
    """Compare each city's feature distributions before and since ``recent_from``.

    ``distance`` is the two-sample Kolmogorov-Smirnov statistic: 0 for identical distributions and
    1 for non-overlapping ones. Cities with too few values in either period are excluded.
    """
    is_recent = F.col("ts") >= F.lit(recent_from)
    histogram = materialize(
        deduplicate_readings(readings)
        .unpivot(["city", "ts"], list(features), "feature", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("city", "feature", "value")
        .agg(
            F.count_if(~is_recent).alias("earlier"),
            F.count_if(is_recent).alias("recent"),
        ),
        "drift-histogram",
    )
    window_aggs = {}
    for period in ("earlier", "recent"):
        window_aggs[f"{period}_so_far"] = MergeableAggregate.sum(period)
        window_aggs[f"{period}_in_all"] = MergeableAggregate.sum(
            period, WindowFrame.WHOLE
        )

    def compute_ecdf(period: str) -> Column:
        return F.col(f"{period}_so_far") / F.col(f"{period}_in_all")

    def compute_mean(period: str) -> Column:
        return F.sum(F.col(period) * F.col("value")) / F.sum(period)

    return (
        SkewAwareWindow.sampled_from(histogram, ["city", "feature"], ["value"])
        .running(histogram, **window_aggs)
        .filter(F.least("earlier_in_all", "recent_in_all") >= MIN_DRIFT_VALUES)
        .groupBy("city", "feature")
        .agg(
            F.sum("earlier").alias("n_earlier"),
            F.sum("recent").alias("n_recent"),
            (compute_mean("recent") - compute_mean("earlier")).alias("mean_shift"),
            F.max(F.abs(compute_ecdf("recent") - compute_ecdf("earlier"))).alias(
                "distance"
            ),
        )
    )


def approx_aqi_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate each city's monthly AQI median and upper percentiles using quantile sketches."""
    percentiles = F.percentile_approx(
        "aqi", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        clean_readings(readings)
        .filter(F.col("aqi").isNotNull())
        .groupBy("city", F.trunc(utc_date("ts"), "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_readings"),
            *[percentiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )
