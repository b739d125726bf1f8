"""Spark session settings and the shared directory for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Performance tuning only. None of these settings affect results.
TUNING_SETTINGS = {
    # Small partitions can still be expensive, e.g. when writing one file for each of many dates.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and codegen for 68 columns easily exceeds this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default type (INT96) lacks the statistics needed for predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # By default, file listing launches one task per date partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}
SESSION_SETTINGS = {
    **TUNING_SETTINGS,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, defer to spark-submit."""
    builder = SparkSession.builder.appName("airloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def tuned(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the ``TUNING_SETTINGS`` that are not already set on the session."""
    unset_keys = [key for key in TUNING_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, TUNING_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path accessible to all executors."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder shared by the cluster."
            )
        shared_dir = tempfile.mkdtemp(prefix="airloom-")
        spark.sparkContext.setCheckpointDir(shared_dir)
    return f"{shared_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back to truncate lineage."""
    spark = rows.sparkSession
    path = new_shared_path(spark, prefix)
    with tuned(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for multiple actions. Blocks lost to executor failure are recomputed."""
    if rows.is_cached:
        yield rows
        return
    with tuned(rows.sparkSession):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently, and wait for all of them even if one fails."""
    with tuned(spark), ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
