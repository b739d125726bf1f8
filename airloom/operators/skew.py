"""Detect hot keys, which have too many rows for one task.

A *block* is the set of rows that one task should process. Block size grows with the table, which
bounds the number of blocks and therefore the size of anything collected or broadcast.
Sampling only affects how work is partitioned, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_BLOCK_ROWS_SETTING = "spark.airloom.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 100_000
BLOCKS_PER_PARTITION = 4
MAX_BLOCKS = 20_000
SAMPLES_PER_BLOCK = 32
HOT_KEY_MIN_BLOCKS = 2

KEY_HASH_COLUMN = "_key_hash"


def key_hash(keys: Sequence[str]) -> Column:
    """Return a fixed-width hash of the key. A collision only causes an unnecessary split."""
    return F.xxhash64(*keys).alias(KEY_HASH_COLUMN)


def sample_hot_keys(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame | None:
    """Sample the rows of hot keys, at about ``SAMPLES_PER_BLOCK`` rows per block.

    Returns a DataFrame with ``KEY_HASH_COLUMN`` and ``columns``, or None if the table is too
    small to contain a hot key.
    """
    conf = df.sparkSession.conf
    total_rows = df.count()
    shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    block_rows = max(
        int(conf.get(MIN_BLOCK_ROWS_SETTING, str(DEFAULT_MIN_BLOCK_ROWS))),
        total_rows / min(BLOCKS_PER_PARTITION * shuffle_partitions, MAX_BLOCKS),
        SAMPLES_PER_BLOCK,
    )
    if total_rows < HOT_KEY_MIN_BLOCKS * block_rows:
        return None
    return (
        df.select(key_hash(keys), *columns)
        .sample(fraction=SAMPLES_PER_BLOCK / block_rows, seed=0)
        .withColumn("_sampled", F.count("*").over(Window.partitionBy(KEY_HASH_COLUMN)))
        .filter(F.col("_sampled") >= HOT_KEY_MIN_BLOCKS * SAMPLES_PER_BLOCK)
        .drop("_sampled")
    )
