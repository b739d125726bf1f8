"""A compressed stream of token ids, stored in blocks that can be decoded in parallel.

A token directory contains three tables. Parquet is used only as a container, so that Spark's commit
protocol prevents retried tasks from leaving duplicates on any file system.

* ``frequencies``: the rANS frequency table, computed over all ids and shared by all blocks.
* ``blocks``: whole documents sorted by id. Each block stores the document ids and lengths, the
  :mod:`airloom.llm.rans` checkpoint and payload, a CRC-32, and its offset within its partition.
* ``parts``: the start offset of each partition's blocks in the stream. It is written last.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airloom.llm import arrays, rans
from airloom.llm.arrays import Batches
from airloom.llm.rows import to_utf8_bytes
from airloom.session import new_shared_path

TOKENS_PER_BLOCK = 1 << 16

_PACKED_SCHEMA = "doc_id long, n_tokens long, token_ids binary"
_BLOCKS_SCHEMA = (
    "part long, offset long, doc_ids array<long>, lengths array<long>, tokens long, "
    "checkpoint binary, payload binary, crc32 long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
# Batch size for encoding and decoding: enough rANS lanes to benefit from vectorization.
_CODEC_BATCH_BYTES = 8 << 20
_ROW_GROUP_BYTES = 16 << 20


class ChecksumError(ValueError):
    """Raised when a decoded block does not match its stored checksum."""


def write_tokens(
    docs: DataFrame, path: str, block_tokens: int = TOKENS_PER_BLOCK
) -> None:
    """Write the non-negative ``token_ids`` of all rows to a new directory, sorted by ``doc_id``.

    The ids are either an array, or binary with an ``n_tokens`` column as from :func:`tokenize`.

    Every row is written as a document, including duplicates. Null ids sort last, and rows that
    share an id are ordered by content hash. A null array is treated as empty, null tokens are
    skipped, and other columns are ignored. Documents are never split, so a block can exceed
    ``block_tokens``.
    """
    spark = docs.sparkSession
    staging_path = new_shared_path(spark, "tokens")
    _pack_token_ids(docs).write.parquet(staging_path, compression="zstd")
    packed = spark.read.schema(_PACKED_SCHEMA).parquet(staging_path)

    frequencies = rans.normalize_frequencies(_count_tokens(packed))
    table = pa.table(
        {"token_id": np.arange(len(frequencies)), "frequency": frequencies}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/frequencies")

    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("token_ids")]
    blocks = (
        packed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _encode_batches(batches, frequencies, block_tokens),
            _BLOCKS_SCHEMA,
        )
    )
    writer = blocks.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(f"{path}/blocks", compression="none")

    # There is only one row per task, so this single-partition window is small.
    running_total = F.sum("tokens").over(Window.partitionBy(F.lit(0)).orderBy("part"))
    parts = (
        _read_blocks(spark, path).groupBy("part").agg(F.sum("tokens").alias("tokens"))
    )
    parts.withColumn("start", running_total - F.col("tokens")).write.parquet(
        f"{path}/parts"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's doc_id, ``start`` (token offset in the stream), n_tokens and token_ids.

    The ids are packed as binary little-endian unsigned 32-bit integers, as trainers expect.
    A task fails with :class:`ChecksumError` if one of its blocks is corrupt.
    """
    frequencies = _collect_by_token_id(
        spark.read.parquet(f"{path}/frequencies"), "frequency"
    )
    part_starts = spark.read.parquet(f"{path}/parts").select("part", "start")
    blocks = _read_blocks(spark, path).join(F.broadcast(part_starts), "part")
    return blocks.mapInArrow(
        lambda batches: _decode_batches(batches, frequencies), _DOCUMENTS_SCHEMA
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")


def _pack_token_ids(docs: DataFrame) -> DataFrame:
    """Pack token ids as binary, which is much cheaper to shuffle and sort than an array."""
    doc_id = F.col("doc_id").cast("long")
    if dict(docs.dtypes)["token_ids"] == "binary":
        length = (
            F.when(F.isnotnull("token_ids"), F.col("n_tokens"))
            .otherwise(0)
            .cast("long")
        )
        return docs.select(
            doc_id,
            length.alias("n_tokens"),
            to_utf8_bytes("token_ids").alias("token_ids"),
        )

    def pack_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch["token_ids"].flatten().to_numpy()
            offsets = arrays.lengths_to_offsets(batch["token_ids"].value_lengths())
            packed_ids = arrays.binary_array(
                ids.astype(arrays.token_id_dtype(ids.max(initial=0))), offsets
            )
            columns = [batch["doc_id"], np.diff(offsets), packed_ids]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "token_ids"])

    non_null_ids = F.coalesce(F.array_compact("token_ids"), F.array())
    return docs.select(doc_id, non_null_ids.alias("token_ids")).mapInArrow(
        pack_batches, _PACKED_SCHEMA
    )


def _unpack_token_ids(batch: pa.RecordBatch) -> np.ndarray:
    documents = zip(
        batch["token_ids"].to_pylist(), batch["n_tokens"].to_pylist(), strict=True
    )
    return np.concatenate(
        [
            np.frombuffer(ids, "<u2" if len(ids) == 2 * n else "<u4")
            for ids, n in documents
        ]
    )


def _count_tokens(packed: DataFrame) -> np.ndarray:
    def count_per_batch(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_size(batches, "token_ids", _CODEC_BATCH_BYTES):
            counts = np.bincount(_unpack_token_ids(batch))
            yield pa.record_batch(
                {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

    counts = packed.mapInArrow(count_per_batch, "token_id long, count long")
    return _collect_by_token_id(
        counts.groupBy("token_id").agg(F.sum("count").alias("count")), "count"
    )


def _collect_by_token_id(df: DataFrame, column: str) -> np.ndarray:
    """Collect ``column`` to the driver as a dense array indexed by token id."""
    table = df.toArrow()
    token_ids = table["token_id"].to_numpy()
    values = np.zeros(token_ids.max(initial=0) + 1, np.int64)
    values[token_ids] = table[column]
    return values


def _encode_batches(
    batches: Batches, frequencies: np.ndarray, block_tokens: int
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in arrays.rebatch_by_size(batches, "token_ids", _CODEC_BATCH_BYTES):
        ids, starts = _unpack_token_ids(batch), arrays.lengths_to_offsets(
            batch["n_tokens"]
        )
        bounds = np.append(
            arrays.find_run_starts(starts[:-1] // block_tokens), len(batch)
        )
        blocks = [ids[first:stop] for first, stop in pairwise(starts[bounds])]
        doc_ids = arrays.list_array(batch["doc_id"], bounds)
        lengths = arrays.list_array(batch["n_tokens"], bounds)
        token_counts, checkpoints, payloads = zip(
            *rans.encode(blocks, frequencies), strict=True
        )
        yield pa.record_batch(
            {
                "part": [partition_id] * len(blocks),
                "offset": tokens_written + starts[bounds[:-1]],
                "doc_ids": doc_ids,
                "lengths": lengths,
                "tokens": token_counts,
                "checkpoint": checkpoints,
                "payload": payloads,
                "crc32": list(map(_checksum, blocks, doc_ids, lengths)),
            }
        )
        tokens_written += len(ids)


def _decode_batches(batches: Batches, frequencies: np.ndarray) -> Batches:
    def estimate_packed_bytes(blocks: pa.RecordBatch) -> np.ndarray:
        return 2 * blocks["tokens"].to_numpy()

    for batch in arrays.rebatch_by_weight(
        batches, estimate_packed_bytes, _CODEC_BATCH_BYTES
    ):
        fields = (
            batch[name].to_pylist() for name in ("tokens", "checkpoint", "payload")
        )
        blocks = rans.decode(list(map(rans.EncodedBlock, *fields)), frequencies)
        block_starts = batch["start"].to_numpy() + batch["offset"].to_numpy()
        checksums = list(map(_checksum, blocks, batch["doc_ids"], batch["lengths"]))
        if len(corrupt_starts := block_starts[batch["crc32"].to_numpy() != checksums]):
            raise ChecksumError(
                f"The block that starts at token {corrupt_starts[0]} is damaged."
            )
        offsets = arrays.lengths_to_offsets(batch["lengths"].flatten())
        offset_deltas = block_starts - arrays.lengths_to_offsets(batch["tokens"])[:-1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": offsets[:-1]
                + np.repeat(offset_deltas, batch["lengths"].value_lengths()),
                "n_tokens": np.diff(offsets),
                "token_ids": arrays.binary_array(
                    np.concatenate(blocks, dtype="<u4"), offsets
                ),
            }
        )


def _checksum(ids: np.ndarray, doc_ids: pa.ListScalar, lengths: pa.ListScalar) -> int:
    metadata = np.concatenate(
        [doc_ids.values.fill_null(0), lengths.values], dtype="<i8"
    )
    return zlib.crc32(ids.astype("<u4"), zlib.crc32(metadata))
