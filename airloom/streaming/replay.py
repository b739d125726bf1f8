"""Replay stored tables through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airloom.operators.slicing import assign_time_slice
from airloom.session import new_shared_path, tuned
from airloom.storage.files import escape_glob
from airloom.streaming.job import StreamJob

NUM_BATCHES = 3


@dataclass(frozen=True)
class ReplaySource:
    """A table staged for replay, with one partition directory per batch."""

    spark: SparkSession
    path: str
    schema: StructType

    @classmethod
    def of(cls, df: DataFrame, batch_id: Column, *columns: str) -> ReplaySource:
        """Stage ``columns`` in a single pass. Other columns in the schema are read as null."""
        spark = df.sparkSession
        path = new_shared_path(spark, "recording")
        with tuned(spark):
            batched_df = df.select(*columns, batch_id.alias("delivery"))
            batched_df.write.parquet(path, partitionBy="delivery")
        return cls(spark, path, df.schema)

    def stream(self, num_batches: int) -> DataFrame:
        """Return a streaming DataFrame over the first ``num_batches`` batches."""
        batch_ids = ",".join(map(str, range(num_batches)))
        path_glob = f"{escape_glob(self.path)}/delivery={{{batch_ids}}}"
        return self.spark.readStream.schema(self.schema).parquet(path_glob)


def replay(
    job: StreamJob,
    *tables: DataFrame,
    in_order_of: str | None = None,
    deliveries: int = NUM_BATCHES,
    combine: Callable[..., DataFrame] = lambda stream_df: stream_df,
) -> None:
    """Replay tables in ``deliveries`` batches, restarting the job from its checkpoint for each.

    Rows are split by the timestamp column ``in_order_of``, or by hash if it is omitted. Each batch
    runs as one micro-batch regardless of its file count. With multiple tables, ``combine`` merges
    their streams into one.
    """

    def assign_batch_id(df: DataFrame) -> Column:
        if in_order_of:
            return assign_time_slice(df, in_order_of, deliveries)
        return F.pmod(F.xxhash64("*"), F.lit(deliveries))

    sources = [ReplaySource.of(df, assign_batch_id(df), *job.reads) for df in tables]
    for num_batches in range(1, deliveries + 1):
        job.catch_up(combine(*[source.stream(num_batches) for source in sources]))
