"""Streaming ingestion of snapshot files and responses from the air and weather feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.schemas import DOUBLE, LONG, STRING, TIMESTAMP, record, get_field_types
from airloom.session import cached
from airloom.sources import responses, snapshot_files
from airloom.sources.responses import AIR, WEATHER
from airloom.sources.tables import SNAPSHOT_KEY
from airloom.streaming.job import StreamJob
from airloom.streaming.state import KeyedState

_COUNTED_SNAPSHOT_SCHEMA = record(
    **get_field_types(snapshot_files.TYPED_SNAPSHOT_SCHEMA), n_files=LONG
)
_RESPONSE_SCHEMA = record(city=STRING, fetched_at=TIMESTAMP, value=DOUBLE)
_RUN_SCHEMA = record(
    run_id=LONG, air=_RESPONSE_SCHEMA, weather=_RESPONSE_SCHEMA, last_at=TIMESTAMP
)


class SnapshotIngestion(StreamJob):
    """Keep one typed snapshot per city and timestamp from files that arrive in any order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.snapshots = self.table(
            "snapshots", _COUNTED_SNAPSHOT_SCHEMA, SNAPSHOT_KEY, "fetched_at_utc"
        )
        self.rejected = self.table("rejected", snapshot_files.REJECTED_FILE_SCHEMA)

    def process(self, batch_df: DataFrame, name: str) -> None:
        """Quarantine invalid files and merge the rest, keeping the highest ``file_id`` per key."""
        with cached(snapshot_files.parse_snapshot_files(batch_df)) as parsed_df:
            self.rejected.append(snapshot_files.rejected(parsed_df), name)
            valid_df = snapshot_files.accepted(parsed_df).withColumn(
                "n_files", F.lit(1)
            )
            self.snapshots.merge(valid_df, _deduplicate_snapshot_files, name)


class SourcePairing(StreamJob):
    """Pair the air and weather responses of each run, regardless of the delay between them.

    Completed pairs are immutable and append-only. State holds only unmatched responses, and each
    batch uses only the state of its own runs.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.paired = self.table("paired", _RUN_SCHEMA, ["run_id"], dated_by="last_at")
        self.waiting = KeyedState(
            self.table("waiting", _RUN_SCHEMA, ["run_id"]), _get_unpaired_runs
        )

    @staticmethod
    def answers(air_responses: DataFrame, weather_responses: DataFrame) -> DataFrame:
        """Build the job's input stream by extracting AQI and temperature and unioning the feeds."""
        air_df = responses.parse_bodies(air_responses, responses.AIR_MINIMAL_SCHEMA)
        weather_df = responses.parse_bodies(
            weather_responses, responses.WEATHER_MINIMAL_SCHEMA
        )
        aqi = F.when(responses.is_air_status_ok(), responses.reported_aqi())

        def select_response(
            parsed_df: DataFrame, source: str, value: Column
        ) -> DataFrame:
            response = F.struct("city", "fetched_at", value.alias("value")).alias(
                source
            )
            return parsed_df.select(
                "run_id", response, F.col("fetched_at").alias("last_at")
            )

        return select_response(air_df, AIR, aqi).unionByName(
            select_response(weather_df, WEATHER, responses.reported_temperature()),
            allowMissingColumns=True,
        )

    def process(self, batch_df: DataFrame, name: str) -> None:
        """Pair new responses with each other and with the unmatched responses in state."""
        with cached(batch_df):
            batch_dates = self.paired.dates_of(batch_df)
            if not batch_dates:
                return
            # Pairs are partitioned by their later response, so duplicates never have a later date.
            dates = {day for day in self.paired.dates() if day >= min(batch_dates)}
            unmatched_df = self.waiting.of(batch_df)
            with cached(_aggregate_runs(batch_df.unionByName(unmatched_df))) as runs_df:
                new_runs_df = runs_df.join(
                    self.paired.read(dates), "run_id", "left_anti"
                )
                self.paired.append(new_runs_df.filter(_is_pair()), name, batch_dates)
                # Adding a completed pair to the state evicts that run's unmatched response.
                completed_df = runs_df.filter(_is_pair()).join(
                    unmatched_df, "run_id", "left_semi"
                )
                self.waiting.add(
                    new_runs_df.filter(~_is_pair()).unionByName(completed_df), name
                )

    def runs(self) -> DataFrame:
        """Return all runs with their ``state``: ``paired``, ``air_only`` or ``weather_only``."""
        state = (
            F.when(F.col(WEATHER).isNull(), "air_only")
            .when(F.col(AIR).isNull(), "weather_only")
            .otherwise("paired")
        )
        return (
            self.paired.read()
            .union(self.waiting.read())
            .select(
                "run_id",
                state.alias("state"),
                F.coalesce("weather.city", "air.city").alias("city"),
                F.col("air.fetched_at").alias("air_at"),
                F.col("weather.fetched_at").alias("weather_at"),
                F.col("air.value").alias("aqi"),
                F.col("weather.value").alias("current_temp_c"),
            )
        )


def _is_pair() -> Column:
    return F.col(AIR).isNotNull() & F.col(WEATHER).isNotNull()


def _aggregate_runs(answers: DataFrame) -> DataFrame:
    last_at = F.greatest("air.fetched_at", "weather.fetched_at")
    return responses.aggregate_responses_by_run(answers).withColumn("last_at", last_at)


def _get_unpaired_runs(answers: DataFrame) -> DataFrame:
    return _aggregate_runs(answers).filter(~_is_pair())


def _deduplicate_snapshot_files(snapshots: DataFrame) -> DataFrame:
    value_columns = [
        name for name in snapshots.columns if name not in (*SNAPSHOT_KEY, "n_files")
    ]
    latest_values = F.max_by(F.struct(*value_columns), "file_id")
    return (
        snapshots.groupBy(*SNAPSHOT_KEY)
        .agg(latest_values.alias("winner"), F.sum("n_files").alias("n_files"))
        .select(*SNAPSHOT_KEY, "winner.*", "n_files")
    )
