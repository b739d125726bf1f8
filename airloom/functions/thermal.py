"""Apparent temperature formulas: heat index and wind chill."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Rothfusz heat index regression (US National Weather Service, SR 90-23). The entry in
# row i and column j multiplies humidity^i * Fahrenheit^j.
HEAT_INDEX_COEFFICIENTS = (
    (-42.379, 2.04901523, -0.00683783),
    (10.14333127, -0.22475541, 0.00122874),
    (-0.05481717, 0.00085282, -0.00000199),
)
HEAT_INDEX_THRESHOLD_C = 27

# The North American wind chill index of 2001. The entry in row i and column j multiplies
# (wind^0.16)^i * Celsius^j.
WIND_CHILL_COEFFICIENTS = (
    (13.12, 0.6215),
    (-11.37, 0.3965),
)
WIND_CHILL_EXPONENT = 0.16
WIND_CHILL_THRESHOLD_C = 10
WIND_CHILL_THRESHOLD_KMH = 4.8


def heat_index(temp_c: Column, humidity_pct: Column) -> Column:
    """Compute the heat index in Celsius, or null at or below ``HEAT_INDEX_THRESHOLD_C``."""
    heat_index_f = _evaluate_polynomial_2d(
        HEAT_INDEX_COEFFICIENTS, humidity_pct, temp_c * 9 / 5 + 32
    )
    return F.when(temp_c > HEAT_INDEX_THRESHOLD_C, (heat_index_f - 32) * 5 / 9)


def wind_chill(temp_c: Column, wind_kmh: Column) -> Column:
    """Compute wind chill in Celsius, or null outside the formula's temperature and wind range."""
    wind_chill_c = _evaluate_polynomial_2d(
        WIND_CHILL_COEFFICIENTS, F.pow(wind_kmh, WIND_CHILL_EXPONENT), temp_c
    )
    return F.when(
        (temp_c < WIND_CHILL_THRESHOLD_C) & (wind_kmh > WIND_CHILL_THRESHOLD_KMH),
        wind_chill_c,
    )


def _evaluate_polynomial_2d(
    coefficients: Sequence[Sequence[float]], x: Column, y: Column
) -> Column:
    return _evaluate_polynomial(
        [_evaluate_polynomial(row, y) for row in coefficients], x
    )


def _evaluate_polynomial(coefficients: Sequence[Column | float], x: Column) -> Column:
    return reduce(
        lambda acc, coefficient: x * acc + coefficient, reversed(coefficients)
    )
