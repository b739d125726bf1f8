"""Time-based history features, whose offsets are unaffected by missed or extra runs.

Each is an as-of or range lookup. A per-city self-join or sliding window frame would be quadratic
in the city's rows per hour. Instead, every row is scanned a fixed number of times, in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.clock import MICROS_PER_HOUR
from airloom.functions.numeric import null_to_zero, round_half_up
from airloom.operators.frames import named
from airloom.operators.ordered import SkewAwareWindow, MergeableAggregate, WindowFrame
from airloom.sources.tables import READING_KEY, clean_readings, deduplicate_readings

LAG_HOURS = (1, 3, 6, 24)
LAG_TOLERANCE_HOURS = 1
ROLLING_WINDOW_HOURS = (3, 6, 24)
POINT_IN_TIME_COLUMNS = ("aqi", "temp_c", "windspeed_kmh")


def clock_lag_features(readings: DataFrame) -> DataFrame:
    """Look up the AQI as of 1, 3, 6 and 24 hours before each reading, with a 1-hour tolerance."""
    ts_micros = F.unix_micros("ts")
    offsets = {f"aqi_{hours}h_ago": hours * MICROS_PER_HOUR for hours in LAG_HOURS}
    # Sample both event times and lookup times for skew, since a reading adds load at each.
    sample_times = F.explode(
        F.array(ts_micros, *[ts_micros + offset for offset in offsets.values()])
    )
    window = SkewAwareWindow.sampled_from(
        readings.select("city", sample_times.alias("at")), ["city"], ["at"]
    )

    def lag_within_tolerance(name: str) -> Column:
        cutoff = F.col("at") - offsets[name] - LAG_TOLERANCE_HOURS * MICROS_PER_HOUR
        return F.when(F.col(name)["at"] >= cutoff, F.col(name)["aqi"]).alias(name)

    timeline = deduplicate_readings(readings).select(
        "city", ts_micros.alias("at"), "aqi"
    )
    return window.as_of(timeline, "aqi", **offsets).select(
        "city",
        F.timestamp_micros("at").alias("ts"),
        *map(lag_within_tolerance, offsets),
    )


def clock_rolling_features(readings: DataFrame) -> DataFrame:
    """Compute rolling AQI statistics over the 3, 6 and 24 hours before each reading."""
    count, mean = F.col("count"), F.col("mean")

    def pivot_window(hours: int, value: Column) -> Column:
        return F.max(F.when(F.col("hours") == hours, value))

    statistics = {
        "mean_3h": pivot_window(3, mean),
        "std_3h": pivot_window(3, F.sqrt("variance")),
        "mean_6h": pivot_window(6, mean),
        "mean_24h": pivot_window(24, mean),
        "max_24h": pivot_window(24, F.col("peak")),
    }
    return (
        _compute_rolling_moments(readings)
        .groupBy("city", "ts")
        .agg(
            *[
                round_half_up(value, 2).alias(name)
                for name, value in statistics.items()
            ],
            pivot_window(24, count).cast("long").alias("n_24h"),
        )
    )


def point_in_time_features(readings: DataFrame) -> DataFrame:
    """For each city and timestamp, return the latest earlier reading stored by that time.

    Training on these features prevents data leakage from late-arriving and revised rows.
    """
    available_at = F.greatest(F.unix_micros("ts") + 1, F.unix_micros("stored_at"))
    facts = clean_readings(readings).select(
        "city",
        available_at.alias("at"),
        F.lit(False).alias("asks"),
        "reading_id",
        F.struct("ts", "stored_at", "reading_id", *POINT_IN_TIME_COLUMNS).alias("fact"),
    )

    def build_timeline(lookup_keys: DataFrame) -> DataFrame:
        ts_micros = F.unix_micros("ts").alias("at")
        lookups = lookup_keys.select("city", ts_micros, F.lit(True).alias("asks"))
        return facts.unionByName(lookups, allowMissingColumns=True)

    # Break ties on reading_id so a bulk load with one availability time can be split into blocks.
    window = SkewAwareWindow.sampled_from(
        build_timeline(readings), ["city"], ["at", "asks", "reading_id"]
    )
    known = F.col("known")
    return (
        window.running(
            build_timeline(readings.select(*READING_KEY).distinct()),
            known=MergeableAggregate.max("fact"),
        )
        .filter("asks")
        .select(
            "city",
            F.timestamp_micros("at").alias("ts"),
            *[
                known[name].alias(f"known_{name}")
                for name in ("reading_id", "ts", *POINT_IN_TIME_COLUMNS)
            ],
        )
    )


def _compute_rolling_moments(readings: DataFrame) -> DataFrame:
    """Compute ``count``, ``mean``, ``variance`` and ``peak`` per reading and window of ``hours``.

    Time is bucketed into periods of the window length, so each window is a suffix of the previous
    period plus a prefix of the current one. Copying every value one period ahead turns these into
    a backward and a forward scan of the same period, which avoids subtracting cumulative sums.
    Each scan sums deviations from its first value to preserve precision for large values.
    """
    partition_keys = ["period", "city", "hours"]

    def build_timeline(df: DataFrame) -> DataFrame:
        window_micros = F.col("hours").cast("long") * MICROS_PER_HOUR
        ts_micros = F.unix_micros("ts") + F.when(
            F.col("is_copy"), window_micros
        ).otherwise(0)
        return (
            df.withColumn("hours", F.explode(F.lit(list(ROLLING_WINDOW_HOURS))))
            .withColumn("is_copy", F.explode(F.lit([False, True])))
            .withColumns(
                {
                    "at": ts_micros,
                    "period": ts_micros - F.pmod(ts_micros, window_micros),
                }
            )
            .select(*partition_keys, "at", "is_copy", "aqi")
        )

    ts_micros = F.col("at")
    centre_aggs = {}
    scan_aggs = {}
    for side, is_copy, frame in (
        ("start", False, WindowFrame.BEFORE),
        ("rest", True, WindowFrame.AFTER),
    ):
        value = F.when(F.col("is_copy") == is_copy, F.col("aqi"))
        ranked = F.struct((ts_micros if is_copy else -ts_micros).alias("rank"), "aqi")
        centre_aggs[f"centre_{side}"] = MergeableAggregate.max(
            F.when(value.isNotNull(), ranked), WindowFrame.WHOLE
        )
        deviation = value - F.col(f"centre_{side}.aqi")
        scan_aggs[f"count_{side}"] = MergeableAggregate.sum(
            value.isNotNull().cast("double"), frame
        )
        scan_aggs[f"total_{side}"] = MergeableAggregate.sum(deviation, frame)
        scan_aggs[f"squares_{side}"] = MergeableAggregate.sum(
            deviation * deviation, frame
        )
        scan_aggs[f"peak_{side}"] = MergeableAggregate.max(value, frame)
    window = SkewAwareWindow.sampled_from(
        build_timeline(readings), partition_keys, ["at", "is_copy"]
    )
    centred = window.running(
        build_timeline(deduplicate_readings(readings)), **centre_aggs
    )
    return (
        window.running(centred, **scan_aggs)
        .filter(~F.col("is_copy"))
        .select(
            "city",
            F.timestamp_micros("at").alias("ts"),
            "hours",
            *named(_merge_moments()),
            F.greatest("peak_start", "peak_rest").alias("peak"),
        )
    )


def _merge_moments() -> dict[str, Column]:
    """Merge the two scans using the parallel variance formula of Chan, Golub and LeVeque."""

    def compute_moments(side: str) -> tuple[Column, Column, Column]:
        count = null_to_zero(F.col(f"count_{side}"))
        total = F.col(f"total_{side}")
        mean_offset = F.try_divide(total, count)
        m2 = F.col(f"squares_{side}") - total * mean_offset
        return (
            count,
            null_to_zero(F.col(f"centre_{side}.aqi") + mean_offset),
            null_to_zero(m2),
        )

    (n_a, mean_a, m2_a), (n_b, mean_b, m2_b) = map(compute_moments, ("start", "rest"))
    count = n_a + n_b
    m2_between = F.try_divide(n_a * n_b, count) * (mean_a - mean_b) * (mean_a - mean_b)
    return {
        "count": count,
        "mean": F.try_divide(n_a * mean_a + n_b * mean_b, count),
        "variance": F.try_divide(m2_a + m2_b + m2_between, count),
    }
