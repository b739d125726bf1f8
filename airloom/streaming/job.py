"""Base class for streaming jobs.

Results must be exact for arbitrarily late data, which rules out watermark-based state eviction,
and a per-key stateful function would send all rows of a hot city to one task. The jobs therefore
keep their state in tables and process each micro-batch with the batch operators.

Writes are idempotent: each is named after its micro-batch, so a batch retried after a failure
performs only the missing writes. For this to hold, a job must write its state table last.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airloom.storage.table import Table


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``.

    ``reads`` lists the input columns that the job uses.
    """

    reads: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def process(self, batch_df: DataFrame, name: str) -> None:
        """Process one micro-batch, using ``name`` as the load name for every write."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process available data and stop, or run at a trigger interval like ``"5 minutes"``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(
                lambda df, batch_id: self.process(df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream_df).awaitTermination()

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        dated_by: str | None = None,
    ) -> Table:
        """Return a table stored under the job's directory."""
        return Table(self.spark, f"{self.folder}/{name}", schema, key, dated_by)
