"""Repair stored lag features affected by late-arriving readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.features import history
from airloom.functions.clock import MICROS_PER_HOUR
from airloom.operators.frames import named
from airloom.schemas import DOUBLE, LONG, STRING, TIMESTAMP, record
from airloom.session import materialize
from airloom.sources.tables import READING_ORDER, clean_readings
from airloom.storage.table import Table

LATE_AFTER_HOURS = 3

LAG_SCHEMA = record(
    reading_id=LONG,
    city=STRING,
    ts=TIMESTAMP,
    **dict.fromkeys(history.LAG_NAMES, DOUBLE),
)


def is_late(hours: int = LATE_AFTER_HOURS) -> Column:
    """Check whether a reading was stored more than ``hours`` after its event time."""
    return F.unix_micros("stored_at") - F.unix_micros("ts") > hours * MICROS_PER_HOUR


def get_lag_table(spark: SparkSession, path: str) -> Table:
    """Return the table of lag features per reading, partitioned by UTC date."""
    return Table(spark, path, LAG_SCHEMA, ["reading_id"], dated_by="ts")


def recompute_lags(readings: DataFrame, late_readings: DataFrame) -> DataFrame:
    """Recompute each city's lags from its first late reading to 48 rows after its last late one."""
    aqi_readings = clean_readings(readings).select("reading_id", "city", "ts", "aqi")
    context = materialize(
        history.select_history_context(aqi_readings, late_readings, READING_ORDER),
        "near-late-readings",
    )
    affected = history.with_history(context).filter(history.AFFECTED)
    return affected.select("reading_id", "city", "ts", *named(history.lag_columns()))


def repair_lags(
    table: Table, readings: DataFrame, late_readings: DataFrame
) -> DataFrame:
    """Reconcile ``table``, which may be missing ``late_readings``, with the full ``readings``.

    Reads only the date partitions covered by :func:`recompute_lags`, and rewrites only those that
    changed. Returns the changed rows with an ``action`` of ``inserted`` or ``updated``.
    """
    recomputed = recompute_lags(readings, late_readings)
    lags = F.struct(*history.LAG_NAMES)
    stored = table.read(table.dates_of(recomputed)).select(
        "reading_id", lags.alias("stored_lags")
    )
    action = F.when(F.col("stored_lags").isNull(), "inserted").otherwise("updated")
    changes = materialize(
        recomputed.join(stored, "reading_id", "left")
        .filter(~lags.eqNullSafe(F.col("stored_lags")))
        .select("reading_id", "city", "ts", action.alias("action"), *history.LAG_NAMES),
        "lag-repairs",
    )
    table.upsert(changes)
    return changes
