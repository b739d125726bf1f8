"""Streaming jobs that compute features incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airloom.features import history
from airloom.plans.computing import compute_files, compute_from_snapshots
from airloom.plans.lake import Lake
from airloom.plans.storing import store_computed
from airloom.schemas import DOUBLE, LONG, STRING, TIMESTAMP, record, get_field_types
from airloom.sources import folders
from airloom.sources.tables import clean_readings
from airloom.streaming.job import StreamJob
from airloom.streaming.state import KeyedState

_RECENT_READING_SCHEMA = record(reading_id=LONG, city=STRING, ts=TIMESTAMP, aqi=DOUBLE)


class HistoryFeatures(StreamJob):
    """Compute the twelve lag, rolling and change features for each incoming reading.

    State holds only the last 48 readings per city, and each batch uses only the state of its own
    cities. If readings arrive in event-time order, the result matches a single batch job.
    """

    reads = tuple(_RECENT_READING_SCHEMA.names)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._columns = history.history_columns()
        schema = record(
            **get_field_types(_RECENT_READING_SCHEMA),
            **dict.fromkeys(self._columns, DOUBLE),
        )
        self.features = self.table("features", schema, ["reading_id"])
        changelog = self.table("recent", _RECENT_READING_SCHEMA, ["city"])
        self.recent = KeyedState(changelog, history.recent_history)

    def process(self, batch_df: DataFrame, name: str) -> None:
        """Append the batch's features, then update each city's recent history."""
        new_df = clean_readings(batch_df).select(
            *self.reads, F.lit(True).alias("is_new")
        )
        combined_df = new_df.unionByName(
            self.recent.of(batch_df), allowMissingColumns=True
        )
        features_df = history.with_history(
            combined_df, history.build_city_order(batch_df)
        ).filter("is_new")
        self.features.append(features_df.withColumns(self._columns), name)
        self.recent.add(history.recent_history(batch_df), name)


class SnapshotFeatures(StreamJob):
    """Run stages 2 and 3 as a stream: compute and store features for incoming snapshots.

    ``folder`` is the lake root, and ``readings`` is the history that predates the lake. Snapshots
    may be late or revised: the feature store always matches a batch run over all snapshots so far.
    """

    def __init__(self, spark: SparkSession, folder: str, readings: DataFrame) -> None:
        super().__init__(spark, folder)
        self.lake = Lake(spark, folder)
        self.readings = readings

    def process(self, batch_df: DataFrame, name: str) -> None:
        """Compute and store features for one snapshot per city and timestamp."""
        compute_from_snapshots(self.lake, batch_df, self.readings, name)
        store_computed(self.lake)


class SnapshotFileFeatures(SnapshotFeatures):
    """Compute and store features from a stream of snapshot files."""

    _inbox: str | None = None

    def watch(
        self, input_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the job on the snapshot files that arrive in ``input_dir``. See :meth:`start`."""
        self._inbox = input_dir
        return self.start(
            folders.read_folder_stream(self.spark, input_dir, folders.SNAPSHOT_PATTERN),
            trigger_interval,
        )

    def process(self, batch_df: DataFrame, name: str) -> None:
        """Quarantine invalid files, then compute and store features for the rest."""
        if self._inbox:
            empty_files_df = folders.list_empty_files(
                self.spark, self._inbox, folders.SNAPSHOT_PATTERN
            )
            batch_df = batch_df.union(empty_files_df)
        compute_files(self.lake, batch_df, self.readings)
        store_computed(self.lake)
