"""Walk-forward backtest of a next-hour model with daily retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airloom.features.hourly import compute_hourly_aqi, value_at_hour_offset
from airloom.functions.clock import start_of_hour, utc_date
from airloom.operators.frames import named

MIN_TRAINING_PAIRS = 100


def forecast_backtest(readings: DataFrame) -> DataFrame:
    """Fit a linear model per date on all earlier hours and compare its MAE with persistence.

    Simple linear regression depends only on five sums. Cumulative sums over the dates yield
    every day's fit in one pass, instead of one training job per day.
    """
    x, y = F.col("x"), F.col("y")
    pairs = (
        compute_hourly_aqi(readings)
        .select(
            utc_date(start_of_hour(F.col("hour"))).alias("dt"),
            value_at_hour_offset("aqi", -1).alias("x"),
            F.col("aqi").alias("y"),
        )
        .filter(x.isNotNull())
    )
    terms = {
        "n_train": F.lit(1),
        "sum_x": x,
        "sum_y": y,
        "sum_xx": x * x,
        "sum_xy": x * y,
    }
    # One row per date, so this is small enough for the unpartitioned window and broadcast below.
    daily_stats = pairs.groupBy("dt").agg(
        *[F.sum(term).alias(name) for name, term in terms.items()],
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
    )
    train_window = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    cumulative_stats = {name: F.sum(name).over(train_window) for name in terms}
    cumulative_stats["x_varies"] = F.min("min_x").over(train_window) < F.max(
        "max_x"
    ).over(train_window)

    n, sum_x, sum_y, sum_xx, sum_xy = map(F.col, terms)
    slope = F.try_divide(sum_xy - sum_x * sum_y / n, sum_xx - sum_x * sum_x / n)
    fits = (
        daily_stats.select("dt", *named(cumulative_stats))
        .filter((n >= MIN_TRAINING_PAIRS) & F.col("x_varies"))
        .select(
            "dt",
            n,
            ((sum_y - slope * sum_x) / n).alias("intercept"),
            slope.alias("slope"),
        )
    )
    return (
        pairs.join(F.broadcast(fits), "dt")
        .groupBy("dt", "n_train", "intercept", "slope")
        .agg(
            F.count("*").alias("n_test"),
            F.avg(F.abs(F.col("intercept") + F.col("slope") * x - y)).alias(
                "model_mae"
            ),
            F.avg(F.abs(x - y)).alias("persistence_mae"),
        )
        .select(
            "dt",
            "n_train",
            "n_test",
            "intercept",
            "slope",
            "model_mae",
            "persistence_mae",
        )
    )
