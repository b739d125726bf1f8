"""Assemble the 68-column feature row for each snapshot.

Snapshots come from runs, files or a typed table. The ``origin`` and ``source_id`` columns record
the source type and the snapshot's id in that source.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom import catalog
from airloom.features import history
from airloom.features.air import interaction_columns, pollutant_columns
from airloom.features.calendar import calendar_columns
from airloom.features.targets import target_columns
from airloom.features.weather import (
    Weather,
    diurnal_columns,
    measured_columns,
    thermal_columns,
)
from airloom.operators.frames import named
from airloom.operators.ranking import latest
from airloom.operators.slicing import TimeSpan
from airloom.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, record
from airloom.sources.snapshot_files import ABSENT_KEYS
from airloom.sources.tables import clean_readings

ORIGIN = "origin"
SOURCE_ID = "source_id"
TIME_ORDER = ("timestamp", ORIGIN, SOURCE_ID)
# Composite key that uniquely identifies a history row.
ROW_KEY_COLUMNS = (*TIME_ORDER, "city")
IS_NEW = "is_new"
IS_CHANGE = "is_change"
# The columns of a feature row or reading needed to compute history features for later rows.
HISTORY_ROW_SCHEMA = record(
    city=STRING, timestamp=TIMESTAMP, origin=INT, source_id=LONG, aqi=DOUBLE
)


class Origin:
    """Source type of a row. This order breaks ties between rows with the same city and timestamp."""

    BACKUP, ARCHIVE, READING, FILE, RUN = range(5)


_ORIGIN_BY_ID_COLUMN = {
    "snapshot_id": Origin.ARCHIVE,
    "file_id": Origin.FILE,
    "run_id": Origin.RUN,
}
_OUTPUT_COLUMNS = (*catalog.FEATURE_SCHEMA.names, SOURCE_ID)


def compute_snapshot_features(snapshots: DataFrame, id_column: str) -> DataFrame:
    """Compute the row key and the 54 columns that do not depend on history."""
    columns = _snapshot_feature_columns(from_files=ABSENT_KEYS in snapshots.columns)
    origin = F.lit(_ORIGIN_BY_ID_COLUMN[id_column]).alias(ORIGIN)
    return snapshots.select(origin, F.col(id_column).alias(SOURCE_ID), *columns)


def build_features_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Build one feature row per city and timestamp, using the city's earlier snapshots as history."""
    # Compute features before deduplicating so the snapshot's array columns are never shuffled.
    snapshot_features = compute_snapshot_features(snapshots, "snapshot_id")
    deduplicated = latest(snapshot_features, catalog.KEY_COLUMNS, [SOURCE_ID])
    timeline = history.with_history(
        deduplicated, history.build_city_order(snapshot_features, ["timestamp"])
    )
    return timeline.withColumns(history.history_columns()).select(*_OUTPUT_COLUMNS)


def to_history_rows(readings: DataFrame) -> DataFrame:
    """Clean the readings and project them to ``HISTORY_ROW_SCHEMA``."""
    return (
        clean_readings(readings)
        .withColumnsRenamed({"ts": "timestamp", "reading_id": SOURCE_ID})
        .withColumn(ORIGIN, F.lit(Origin.READING))
        .select(*HISTORY_ROW_SCHEMA.names)
    )


def compute_incremental_history_features(
    incoming: DataFrame, span: TimeSpan, existing: DataFrame
) -> DataFrame:
    """Compute history features for ``incoming`` rows and the ``existing`` feature rows they affect.

    ``existing`` holds readings and stored feature rows. Only those near a city's incoming rows
    enter the window. ``incoming`` must fall within ``span`` and should be cached, since it is read
    several times.

    The output has only the twelve features, ``ROW_KEY_COLUMNS``, ``IS_NEW`` (true for incoming
    rows) and ``IS_CHANGE`` (true unless the row is already stored with the same values).
    :func:`assemble_feature_rows` adds the remaining columns.
    """
    columns = history.history_columns()
    new_rows = incoming.select(*HISTORY_ROW_SCHEMA.names, F.lit(True).alias(IS_NEW))
    stored_rows = existing.select(
        *HISTORY_ROW_SCHEMA.names, F.lit(False).alias(IS_NEW), *columns
    )
    existing_in_span = existing.filter(F.col("timestamp").between(span.start, span.end))
    keys_in_span = existing_in_span.select(*ROW_KEY_COLUMNS).union(
        incoming.select(*ROW_KEY_COLUMNS)
    )
    rows = new_rows.unionByName(
        history.select_history_context(stored_rows, incoming, TIME_ORDER),
        allowMissingColumns=True,
    )
    needs_recompute = F.col(history.AFFECTED) & (F.col(ORIGIN) != Origin.READING)
    is_change = F.col(IS_NEW) | (F.struct(*columns) != F.col("stored"))
    return (
        history.with_history(rows, history.build_city_order(keys_in_span, TIME_ORDER))
        .filter(F.col(IS_NEW) | needs_recompute)
        .select(
            *ROW_KEY_COLUMNS,
            IS_NEW,
            F.struct(*columns).alias("stored"),
            *named(columns),
        )
        .select(*ROW_KEY_COLUMNS, IS_NEW, is_change.alias(IS_CHANGE), *columns)
    )


def assemble_feature_rows(
    snapshot_features: DataFrame, history_features: DataFrame
) -> DataFrame:
    """Build full feature rows for the new rows from :func:`compute_incremental_history_features`."""
    joined = join_as_struct(
        snapshot_features, history_features.filter(IS_NEW), "features", "inner"
    )
    columns = {name: F.col("features")[name] for name in history.history_columns()}
    return joined.withColumns(columns).select(*_OUTPUT_COLUMNS, ORIGIN)


def join_as_struct(
    left: DataFrame, right: DataFrame, struct_name: str, how: str
) -> DataFrame:
    """Null-safe join on ``ROW_KEY_COLUMNS``, nesting the other ``right`` columns in ``struct_name``."""
    join_keys = {f"_other_{key}": F.col(key) for key in ROW_KEY_COLUMNS}
    nested_right = right.select(
        *named(join_keys),
        F.struct(*right.drop(*ROW_KEY_COLUMNS).columns).alias(struct_name),
    )
    join_conditions = [key.eqNullSafe(F.col(alias)) for alias, key in join_keys.items()]
    return left.join(nested_right, join_conditions, how).drop(*join_keys)


@cache
def _snapshot_feature_columns(from_files: bool) -> tuple[Column, ...]:
    """Build the feature expressions, cached to avoid thousands of JVM calls per micro-batch."""
    air, weather = F.col("aqicn"), Weather(from_files)
    columns = {
        "timestamp": F.col("fetched_at_utc"),
        "city": F.col("city"),
        **calendar_columns("fetched_at_utc"),
        **measured_columns(weather),
        **thermal_columns(weather),
        **pollutant_columns(air),
        **interaction_columns(air, weather),
        **diurnal_columns(weather),
        **target_columns(air),
    }
    return tuple(named(columns))
