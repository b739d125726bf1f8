"""Helpers for passing input columns through operators and materializing intermediate rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from airloom.llm.arrays import rebatch_by_size
from airloom.operators.frames import named
from airloom.session import new_shared_path

ROW_STRUCT = "row"
BLOCK_BYTES = 8 << 20

# Spark's default maximum number of buckets per table.
_MAX_BUCKETS = 100_000


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def map_texts(func: Callable[[bytes], object], column: str, result_type: str) -> Column:
    """Apply ``func`` to the bytes of each text, one Arrow batch at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return map_batch(to_utf8_bytes(column))


def pack_rows(df: DataFrame, without: str = "", **columns: Column) -> DataFrame:
    """Nest the input columns in ``ROW_STRUCT`` to avoid name collisions, and add ``columns``."""
    input_cols = [
        f"`{name.replace('`', '``')}`" for name in df.columns if name != without
    ]
    return df.select(F.struct(*input_cols).alias(ROW_STRUCT), *named(columns))


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append ``result_cols``, replacing any of the same name."""
    input_cols = [
        name
        for name in df.schema[ROW_STRUCT].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *[F.col(ROW_STRUCT)[name].alias(name) for name in input_cols], *result_cols
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def iter_numbered_blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition into size-bounded blocks with ids that are unique across partitions."""
    first_block_id = TaskContext.get().partitionId() << 32
    return enumerate(rebatch_by_size(batches, column, block_bytes), first_block_id)


def materialize_blocks(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage, bucketed by its ``block`` column.

    This keeps block assignments stable across executor failures. Results computed elsewhere can
    then be joined back to their block without shuffling its large rows.
    """
    spark = df.sparkSession
    table_name = f"{label}_{uuid.uuid4().hex}"
    df.write.bucketBy(
        min(get_shuffle_partitions(df), _MAX_BUCKETS), "block"
    ).saveAsTable(
        table_name, "parquet", path=new_shared_path(spark, label), compression="zstd"
    )
    bucketed = spark.table(table_name)
    # Dropping an external table only removes its catalog entry, so the DataFrame stays readable.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed
