"""Row-based lag, rolling and rate-of-change features, partitioned by city.

A row's *history* is the AQI of the 48 preceding rows, with nulls dropped after that limit is
applied. Offsets are in rows, not hours; see :mod:`airloom.features.clock_history` for the
time-based features.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airloom.functions.numeric import round_half_up
from airloom.operators.frames import named
from airloom.operators.ordered import SkewAwareWindow
from airloom.operators.ranking import newest, top_n_per_key
from airloom.sources.tables import READING_ORDER, clean_readings

HISTORY_ROWS = 48
LAGS = (1, 3, 6, 24)
LAG_NAMES = tuple(f"aqi_lag_{steps}h" for steps in LAGS)
AFFECTED = "_affected"

_HISTORY_LENGTH = "_history_length"


def build_city_order(
    rows: DataFrame, order_by: Sequence[str] = READING_ORDER
) -> SkewAwareWindow:
    """Build an ordered per-city window that splits cities that are hot keys in ``rows``."""
    return SkewAwareWindow.sampled_from(rows, ["city"], order_by)


def with_history(
    rows: DataFrame, cities: SkewAwareWindow | None = None, of: str = "aqi"
) -> DataFrame:
    """Add the intermediate columns required by the history features, using a single window."""
    return (cities or build_city_order(rows)).looking_back(
        rows, of, HISTORY_ROWS, partial(_lookback_columns, of)
    )


def select_history_context(
    rows: DataFrame, new_rows: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Select the ``rows`` needed to recompute features, only for the cities in ``new_rows``.

    ``AFFECTED`` flags rows whose history may have changed: from a city's first new row to 48 rows
    after its last. The 48 preceding rows are included only as lookback context.
    """
    event_time = F.col(order_by[0])
    side = F.col("_side")
    bounds = new_rows.groupBy("city").agg(
        F.min(event_time).alias("_first"), F.max(event_time).alias("_last")
    )
    tagged = rows.join(bounds, "city").withColumn(
        "_side",
        F.when(event_time < F.col("_first"), -1)
        .when(event_time > F.col("_last"), 1)
        .otherwise(0),
    )
    # Give each row within the bounds its own group key so the top-N filter keeps them all.
    grouped = tagged.withColumn("_own", F.when(side == 0, F.xxhash64(*order_by)))
    nearest_first = [
        *[F.when(side < 0, F.col(name)).desc() for name in order_by],
        *map(F.asc, order_by),
    ]
    context = top_n_per_key(
        grouped, ["_own", "city", "_side"], nearest_first, HISTORY_ROWS, "_distance"
    )
    return context.select(*rows.columns, (side >= 0).alias(AFFECTED))


def lag_columns() -> dict[str, Column]:
    """Return the AQI lagged by 1, 3, 6 and 24 non-null values."""
    return {
        name: _lag_value(steps) for name, steps in zip(LAG_NAMES, LAGS, strict=True)
    }


def rolling_columns() -> dict[str, Column]:
    """Return the rolling mean, standard deviation and max, each null until its window is full."""
    mean_of_3 = _mean(_last(3))
    statistics = {
        "aqi_rolling_3h_mean": (3, mean_of_3),
        "aqi_rolling_3h_std": (
            3,
            F.sqrt(_mean([(value - mean_of_3) ** 2 for value in _last(3)])),
        ),
        "aqi_rolling_6h_mean": (6, _mean(_last(6))),
        "aqi_rolling_24h_mean": (24, _mean(_last(24))),
        "aqi_rolling_24h_max": (24, F.greatest(*_last(24))),
    }
    return {
        name: _when_enough_history(count, round_half_up(value, 2))
        for name, (count, value) in statistics.items()
    }


def change_columns() -> dict[str, Column]:
    """Return AQI rates of change over the history, excluding the current row."""
    return {
        "aqi_change_rate_1h": _rate_of_change(_lag_value(1), _lag_value(2), 1),
        "aqi_change_rate_6h": _rate_of_change(_lag_value(1), _lag_value(6), 6),
        "aqi_change_rate_24h": _rate_of_change(_lag_value(1), _lag_value(24), 24),
    }


def current_change_columns() -> dict[str, Column]:
    """Return AQI rates of change including the current row. These are not in the feature schema."""
    return {
        f"aqi_change_rate_{steps}h_incl_now": _rate_of_change(
            F.col("aqi"), _lag_value(steps), steps
        )
        for steps in (1, 6)
    }


def history_columns() -> dict[str, Column]:
    """Return the 12 history columns of a feature row."""
    return dict(_cached_history_columns())


def lag_features(readings: DataFrame) -> DataFrame:
    """Compute AQI lags for each reading."""
    rows = with_history(clean_readings(readings))
    return rows.select("reading_id", "city", "ts", *named(lag_columns()))


def rolling_features(readings: DataFrame) -> DataFrame:
    """Compute rolling AQI statistics for each reading."""
    return with_history(clean_readings(readings)).select(
        "reading_id", *named(rolling_columns())
    )


def change_rates(readings: DataFrame) -> DataFrame:
    """Compute AQI rates of change for each reading, excluding and including the current row."""
    columns = change_columns() | current_change_columns()
    return with_history(clean_readings(readings)).select("reading_id", *named(columns))


def recent_history(readings: DataFrame) -> DataFrame:
    """Return each city's 48 latest readings, which is all the history that later rows need."""
    recent = newest(clean_readings(readings), ["city"], READING_ORDER, HISTORY_ROWS)
    return recent.select("reading_id", "city", "recency", "ts", "aqi")


@cache
def _cached_history_columns() -> dict[str, Column]:
    """Build the history columns once, since they take many JVM calls and every batch uses them."""
    return lag_columns() | rolling_columns() | change_columns()


def _lookback_columns(value: str, city: WindowSpec) -> dict[str, Column]:
    """Return the lagged values and the non-null count over the 48 preceding rows.

    A sliding frame would be re-aggregated for every row. Lags and expanding frames cost O(1) per
    row, and Spark prunes the lag columns that no feature uses.
    """

    def cumulative_count(offset: int) -> Column:
        return F.count(value).over(city.rowsBetween(Window.unboundedPreceding, offset))

    lags = {
        f"_back_{steps}": F.expr(f"lag({value}, {steps}) IGNORE NULLS").over(city)
        for steps in range(1, max(LAGS) + 1)
    }
    return {
        _HISTORY_LENGTH: cumulative_count(-1) - cumulative_count(-1 - HISTORY_ROWS),
        **lags,
    }


def _when_enough_history(count: int, value: Column) -> Column:
    return F.when(F.col(_HISTORY_LENGTH) >= count, value)


def _lag_value(steps: int) -> Column:
    return _when_enough_history(steps, F.col(f"_back_{steps}"))


def _last(count: int) -> list[Column]:
    return [F.col(f"_back_{steps}") for steps in range(count, 0, -1)]


def _mean(values: Sequence[Column]) -> Column:
    return reduce(add, values) / len(values)


def _rate_of_change(end_value: Column, start_value: Column, steps: int) -> Column:
    return round_half_up((end_value - start_value) / steps, 4)
