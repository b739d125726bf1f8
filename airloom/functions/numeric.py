"""Rounding, null handling, number parsing and statistics for small arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from airloom.functions.binding import let

# Slightly above 0.5 so floating-point summation order cannot change how a tie rounds.
_ROUNDING_OFFSET = 0.500001
# Doubles of at least this magnitude are already integers, and larger ones risk overflowing the
# bigint returned by floor().
_EXACT_INTEGER_LIMIT = 2.0**53
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half up, giving the same result regardless of input partitioning."""
    scale = 10.0**decimals
    shifted = value * scale + _ROUNDING_OFFSET
    return (
        F.when(F.abs(shifted) < _EXACT_INTEGER_LIMIT, F.floor(shifted)).otherwise(
            shifted
        )
        / scale
    )


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def zero_to_null(value: Column) -> Column:
    """Replace zero with null, for feeds that report missing values as 0."""
    return F.when(value != 0, value)


def null_to_zero(value: Column) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0.0))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. Return null for anything else, such as ``nan`` or ``64%``."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def whole(number: Column, data_type: DataType) -> Column:
    """Cast to an integer type, or return null if the cast would be lossy."""
    return F.when(number % 1 == 0, number.try_cast(data_type))


def has_no_nulls(values: Column) -> Column:
    """Check that an array is non-empty and has no nulls. Relies on nulls sorting first."""
    return F.get(F.sort_array(values), 0).isNotNull()


def array_variance(values: Column) -> Column:
    """Compute an array's two-pass population variance, or null if it is empty or contains a null."""

    def compute_mean(term_fn: Callable[[Column], Column]) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + term_fn(value))
        return F.try_divide(total, F.array_size(values))

    def compute_variance(mean: Column) -> Column:
        return compute_mean(lambda value: (value - mean) ** 2)

    return let(compute_mean(lambda value: value), compute_variance)
