"""Readers for corpus tables, and settings shared by the corpus reports and pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.sources.tables import repartition_for_parsing

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (1, 2, 3)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` into enough partitions to use every core."""
    path = f"{data_dir}/{name}.parquet"
    return repartition_for_parsing(spark.read.parquet(path), path)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% held out for evaluation. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the held-out evaluation split."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())
