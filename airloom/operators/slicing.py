"""Compute the time range of a table, or split it into consecutive time slices."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.clock import utc_date

_QUANTILE_ACCURACY = 100


@dataclass(frozen=True)
class TimeSpan:
    """A DataFrame's min and max timestamps (null if it is empty) and its distinct UTC dates.

    The timestamps are literals, so filters on them are pushed down to the file scan.
    """

    start: Column
    end: Column
    dates: frozenset[date]
    middle_date: date | None

    @classmethod
    def of(cls, df: DataFrame, time_column: str) -> TimeSpan:
        """Compute the span of ``df`` in one pass. Distinct dates are few enough to collect."""
        micros = F.unix_micros(time_column)
        day = utc_date(time_column)
        median = F.percentile_approx(day, 0.5, _QUANTILE_ACCURACY)
        stats_df = df.agg(F.min(micros), F.max(micros), F.collect_set(day), median)
        start, end, dates, median_date = stats_df.first()
        return cls(
            _timestamp_literal(start),
            _timestamp_literal(end),
            frozenset(dates),
            median_date,
        )

    def begins_by(self, day: date) -> bool:
        """Return whether the span starts on or before ``day``."""
        return any(span_date <= day for span_date in self.dates)


def assign_time_slice(df: DataFrame, time_column: str, num_slices: int) -> Column:
    """Return a zero-based index into ``num_slices`` time slices with roughly equal row counts."""
    micros = F.unix_micros(time_column)
    quantiles = [i / num_slices for i in range(num_slices)]
    slice_starts = (
        df.agg(F.percentile_approx(micros, quantiles, _QUANTILE_ACCURACY)).first()[0]
        or []
    )
    return sum([(micros >= start).cast("int") for start in slice_starts[1:]], F.lit(0))


def _timestamp_literal(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))
