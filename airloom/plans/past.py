"""Read the minimum lookback history needed to compute new feature rows.

Data before a recent cutoff date is compacted into each city's *tail*, its last 48 rows. The cutoff
advances daily, so a run reads only the tails and the last two date partitions, regardless of the
lake's age. Older history is read only for cities with a late snapshot from before the cutoff.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.features.history import HISTORY_ROWS
from airloom.features.rows import (
    ORIGIN,
    HISTORY_ROW_SCHEMA,
    TIME_ORDER,
    Origin,
    to_history_rows,
)
from airloom.functions.clock import utc_date
from airloom.operators.ranking import newest
from airloom.operators.slicing import TimeSpan
from airloom.plans.lake import Lake


def get_lookback_rows(
    lake: Lake, readings: DataFrame, incoming_df: DataFrame, span: TimeSpan
) -> DataFrame:
    """Return readings and stored features, from at least 48 rows before each city's first new row.

    Rows dated before ``span`` cannot change, so only their ``HISTORY_ROW_SCHEMA`` columns are read.
    """
    history = lake.history
    reading_history_df = to_history_rows(readings)
    if not span.dates:
        return history.read(())

    def read_partitions(dates: set[date], readings_filter: Column) -> DataFrame:
        mutable_dates = set(filter(span.begins_by, dates))
        immutable_df = (
            history.read(dates - mutable_dates)
            .select(*HISTORY_ROW_SCHEMA.names)
            .union(reading_history_df.filter(readings_filter))
        )
        return history.read(mutable_dates).unionByName(
            immutable_df, allowMissingColumns=True
        )

    # Use the median date so that a stale or future-dated row cannot move the cutoff.
    target_cutoff = min(span.middle_date, datetime.now(UTC).date()) - timedelta(days=1)
    cutoff = _advance_history_tails(lake, reading_history_df, target_cutoff)
    tails_df = lake.history_tails.read()
    dates = history.dates()
    compacted_dates = {day for day in dates if day < cutoff}
    lookback_df = read_partitions(dates - compacted_dates, ~_is_before_date(cutoff))
    if min(span.dates) < cutoff:
        late_cities_df = (
            incoming_df.filter(_is_before_date(cutoff)).select("city").distinct()
        )
        tails_df = tails_df.join(late_cities_df, "city", "left_anti")
        lookback_df = lookback_df.unionByName(
            read_partitions(compacted_dates, _is_before_date(cutoff)).join(
                late_cities_df, "city", "left_semi"
            )
        )
    return lookback_df.unionByName(tails_df, allowMissingColumns=True)


def _advance_history_tails(
    lake: Lake, reading_history_df: DataFrame, target_cutoff: date
) -> date:
    """Advance the tails to at least ``target_cutoff`` (exclusive) and return the actual cutoff.

    The tails' load name records the cutoff and history version they were built from. Partitions
    changed since then are read again. Readings that are already compacted are assumed to be final.
    """
    history, tails = lake.history, lake.history_tails
    previous_cutoff, version = date.min, 0
    if loads := tails.loads():
        _, cutoff_text, version_text = loads[-1].name.split("_")
        previous_cutoff, version = date.fromisoformat(cutoff_text), int(version_text)
        reading_history_df = reading_history_df.filter(
            ~_is_before_date(previous_cutoff)
        )
    cutoff = max(previous_cutoff, target_cutoff)
    changed_dates = history.dates_changed_since(version)
    pending_dates = {
        day
        for day in history.dates()
        if day < cutoff and (day >= previous_cutoff or day in changed_dates)
    }
    if pending_dates or cutoff > previous_cutoff:
        is_current = (F.col(ORIGIN) == Origin.READING) | ~utc_date("timestamp").isin(
            *pending_dates
        )
        candidates_df = (
            tails.read()
            .filter(is_current)
            .union(history.read(pending_dates).select(*HISTORY_ROW_SCHEMA.names))
            .union(reading_history_df.filter(_is_before_date(cutoff)))
        )
        load_name = f"before_{cutoff}_{history.version()}"
        tails.replace(
            newest(candidates_df, ["city"], TIME_ORDER, HISTORY_ROWS), load_name
        )
    return cutoff


def _is_before_date(day: date) -> Column:
    return F.col("timestamp") < F.lit(f"{day}T00:00:00Z").cast("timestamp")
