"""Streaming jobs that deduplicate readings and quarantine late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.clock import MICROS_PER_HOUR, MICROS_PER_MINUTE
from airloom.operators.ordered import SkewAwareWindow, MergeableAggregate, WindowFrame
from airloom.operators.ranking import first_row_per_key
from airloom.schemas import (
    LONG,
    READINGS_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
    get_field_types,
)
from airloom.session import cached
from airloom.sources.tables import READING_KEY, READING_VERSION, clean_readings
from airloom.streaming.job import StreamJob

MAX_HOURS_BEHIND = 3

_LATE_READING_SCHEMA = record(
    **get_field_types(READINGS_SCHEMA), newest_ts=TIMESTAMP, minutes_behind=LONG
)
_CITY_WATERMARK_SCHEMA = record(city=STRING, ts=TIMESTAMP)


class FirstArrivalDeduplication(StreamJob):
    """Keep the first reading per city and timestamp, using the sink as deduplication state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.readings = self.table(
            "readings", READINGS_SCHEMA, READING_KEY, dated_by="ts"
        )

    def process(self, batch_df: DataFrame, name: str) -> None:
        """Append readings with new keys, scanning only the date partitions in the batch."""
        deduplicated_df = first_row_per_key(
            clean_readings(batch_df), READING_KEY, READING_VERSION
        )
        self.readings.append_new(
            deduplicated_df, name, self.readings.dates_of(batch_df)
        )


class LateQuarantine(StreamJob):
    """Quarantine readings that lag too far behind the latest event time seen for their city.

    Watermarks are tracked per city. Spark's built-in watermark is global, so one city whose clock
    runs ahead would make readings from all other cities late.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_hours_behind: int = MAX_HOURS_BEHIND
    ) -> None:
        super().__init__(spark, folder)
        self.max_hours_behind = max_hours_behind
        self.history = self.table("history", READINGS_SCHEMA)
        self.quarantine = self.table("quarantine", _LATE_READING_SCHEMA)
        self.clocks = self.table("clocks", _CITY_WATERMARK_SCHEMA, ["city"])

    def process(self, batch_df: DataFrame, name: str) -> None:
        """Route each reading to the history or quarantine table, then advance the watermarks."""
        # Watermark rows have a null arrival time, so they sort before their city's readings.
        combined_df = batch_df.unionByName(self.clocks.read(), allowMissingColumns=True)
        window = SkewAwareWindow.sampled_from(batch_df, ["city"], READING_VERSION)
        lag_micros = F.unix_micros("newest_ts") - F.unix_micros("ts")
        is_late = (lag_micros > self.max_hours_behind * MICROS_PER_HOUR).eqNullSafe(
            True
        )
        with_lag_df = (
            window.running(
                combined_df, newest_ts=MergeableAggregate.max("ts", WindowFrame.BEFORE)
            )
            .filter(F.col("reading_id").isNotNull())
            .withColumn("minutes_behind", F.floor(lag_micros / MICROS_PER_MINUTE))
        )
        with cached(with_lag_df):
            self.history.append(with_lag_df.filter(~is_late), name)
            self.quarantine.append(with_lag_df.filter(is_late), name)
        self.clocks.replace(
            combined_df.groupBy("city").agg(F.max("ts").alias("ts")), name
        )
