"""Health categories and trends for the air quality index (AQI)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airloom.functions.numeric import nan_to_null

# US EPA health categories from best to worst, each with its inclusive integer upper bound.
CATEGORIES = (
    ("Good", 50),
    ("Moderate", 100),
    ("Unhealthy for Sensitive Groups", 150),
    ("Unhealthy", 200),
    ("Very Unhealthy", 300),
    ("Hazardous", 500),
)
UNKNOWN_CATEGORY = -1
UNKNOWN_LABEL = "Unknown"
MAX_AQI = 500.0
UNHEALTHY_MIN_AQI = 151
# A change of at most this many AQI points counts as stable.
STABLE_BAND = 5


def category(index: Column) -> Column:
    """Map an AQI to a category from 0 to 5, ignoring its fractional part.

    Null and NaN return null. Out-of-range values, at either end, map to the worst category.
    """
    worst_category = len(CATEGORIES) - 1
    category_expr = F.when(index <= -1, worst_category)
    for ordinal, (_, upper_bound) in enumerate(CATEGORIES[:-1]):
        category_expr = category_expr.when(index < upper_bound + 1, ordinal)
    return category_expr.when(nan_to_null(index).isNotNull(), worst_category)


def category_or_unknown(index: Column) -> Column:
    """Like :func:`category`, but return -1 for a missing AQI."""
    return F.coalesce(category(index), F.lit(UNKNOWN_CATEGORY))


def category_label(index: Column) -> Column:
    """Return the category label for an AQI."""
    labels = F.lit([label for label, _ in CATEGORIES])
    return F.coalesce(F.get(labels, category(index)), F.lit(UNKNOWN_LABEL))


def trend_direction(change: Column) -> Column:
    """Classify an AQI change as -1 (improving), 0 (stable) or 1 (worsening), preserving nulls."""
    return (change > STABLE_BAND).cast("int") - (change < -STABLE_BAND).cast("int")


def clip_aqi(index: Column) -> Column:
    """Clip an AQI to the range 0 to 500, preserving nulls."""
    return F.when(index < 0, 0.0).when(index > MAX_AQI, MAX_AQI).otherwise(index)
