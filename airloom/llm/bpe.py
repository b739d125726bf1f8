"""Byte-level BPE encoding and decoding. Merges run once per distinct word in the corpus.

Encoding has three steps:

1. Texts are split into pre-tokens (*words*). Each block of documents is dictionary-encoded: every
   distinct word gets an index (*slot*), and every document is stored as a sequence of slots.
2. Words are hash-partitioned into *shards*, so copies from all blocks are co-located and encoded
   once. A block emits each word once regardless of its frequency, and packs all of its words for
   the same shard into one row.
3. The token ids are joined back to their block, and the documents are reassembled by position.
   Blocks are stored bucketed, so the slot sequences are never shuffled.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Mapping
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from airloom.llm import arrays
from airloom.llm.arrays import Batches
from airloom.llm.rows import (
    BLOCK_BYTES,
    ROW_STRUCT,
    iter_numbered_blocks,
    pack_rows,
    get_shuffle_partitions,
    materialize_blocks,
    unpack_rows,
    to_utf8_bytes,
)
from airloom.llm.vocabulary import SPLIT_PATTERN, merge

_SHARDS_PER_PARTITION = 4
# Delimiter between the words in a row. This byte never occurs in valid UTF-8.
_WORD_END = b"\xff"
_SLOT_DTYPE = np.dtype("<u4")
_REASSEMBLY_BYTES = 1 << 20
_DECODE_BATCH_SIZE = 256


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace ``text`` with its ``token_ids``, overwriting any existing column of that name.

    Each match of ``pattern``, which must have no capturing groups, is encoded separately, without
    special tokens. Null and empty texts produce no ids. Duplicate rows and nulls in any column are
    allowed. ``block_bytes`` limits task memory, beyond what the longest text needs, and does not
    affect the result.
    """
    rows = pack_rows(
        docs.withColumn("token_ids", F.lit(0)),
        without="text",
        data=to_utf8_bytes("text"),
    )
    num_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(docs)
    # The dtype's maximum value is never a token id, so it can terminate each word's ids.
    id_dtype = np.min_scalar_type(max(ranks.values()) + 1)
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(dict(ranks))

    def pretokenize(batches: Batches) -> Batches:
        split_regex = regex.compile(pattern)
        for block_id, batch in iter_numbered_blocks(batches, "data", block_bytes):
            table = _shard_words(batch, split_regex, num_shards)
            yield from table.append_column(
                "block", pa.repeat(block_id, len(table))
            ).to_batches()

    def encode_shard(batches: Batches) -> Batches:
        return _encoded(batches, broadcast_ranks.value, id_dtype)

    block_schema = StructType.fromDDL(
        "slots binary, shard long, words binary, block long"
    )
    blocks = materialize_blocks(
        rows.mapInArrow(
            pretokenize, StructType([_nullable_row_field(rows), *block_schema])
        ),
        "words",
    )
    encoded_words = (
        blocks.filter(F.col("shard").isNotNull())
        .select("block", "shard", "words")
        .groupBy("shard")
        .applyInArrow(encode_shard, "block long, shard long, ids binary")
    )
    encoded_docs = (
        blocks.filter(F.col("shard").isNull())
        .select("block", ROW_STRUCT, "slots")
        .groupBy("block")
        .cogroup(encoded_words.groupBy("block"))
        .applyInArrow(
            lambda block, block_token_ids: _reassemble_documents(
                block, block_token_ids, id_dtype
            ),
            StructType(
                [_nullable_row_field(rows), *StructType.fromDDL("token_ids array<int>")]
            ),
        )
    )
    return unpack_rows(encoded_docs, "token_ids")


def build_token_table(ranks: Mapping[bytes, int]) -> pa.RecordBatch:
    """Build a vocabulary lookup table with ``token_id`` and ``bytes`` columns."""
    return pa.record_batch(
        {"token_id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )


def decode(encoded_docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Replace ``token_ids`` with binary ``decoded``, overwriting any existing column of that name.

    The ids are joined to a broadcast token table, which is no larger than ``ranks``. Each task
    hash-joins the flattened ids of a whole batch, so tokens are never exploded or shuffled.
    Null and empty arrays decode to empty bytes, as do null and unknown ids.
    """
    broadcast_tokens = encoded_docs.sparkSession.sparkContext.broadcast(
        build_token_table(ranks)
    )

    @F.arrow_udf("binary")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        chunk_starts = range(0, len(token_ids), _DECODE_BATCH_SIZE)
        chunks = (token_ids.slice(start, _DECODE_BATCH_SIZE) for start in chunk_starts)
        return pa.concat_arrays(
            [_concat_token_bytes(chunk, broadcast_tokens.value) for chunk in chunks]
        )

    return encoded_docs.withColumn("decoded", decode_batch("token_ids")).drop(
        "token_ids"
    )


def _nullable_row_field(rows: DataFrame) -> StructField:
    return rows.schema.toNullable()[ROW_STRUCT]


def _shard_words(
    docs: pa.RecordBatch, split_regex: regex.Pattern, num_shards: int
) -> pa.Table:
    """Return one ``slots`` row per document, followed by one ``words`` row per non-empty shard.

    Slots number the words in shard order, so they do not need to be shuffled with the words.
    """
    word_to_index: dict[str, int] = defaultdict(count().__next__)
    texts = (data.as_py().decode(errors="replace") for data in docs["data"])
    indices_by_doc = [
        np.fromiter(
            map(word_to_index.__getitem__, split_regex.findall(text)), _SLOT_DTYPE
        )
        for text in texts
    ]
    words = list(map(str.encode, word_to_index))
    hashes = np.fromiter(map(zlib.crc32, words), np.int64)
    dictionary = pa.record_batch(
        {"shard": hashes % num_shards, "word": pa.array(words, pa.binary())}
    )
    # Sorting words within each shard improves compression of both the words and their ids.
    sort_indices = pc.sort_indices(
        dictionary, [("shard", "ascending"), ("word", "ascending")]
    )
    dictionary = dictionary.take(sort_indices)
    index_to_slot = np.argsort(sort_indices).astype(_SLOT_DTYPE)
    shard_starts = arrays.find_run_starts(dictionary["shard"].to_numpy())
    words_by_shard = arrays.list_array(
        dictionary["word"], np.append(shard_starts, len(dictionary))
    )
    packed_words = pc.binary_join(words_by_shard, _WORD_END)
    shard_columns = {
        "shard": dictionary["shard"].take(shard_starts),
        "words": packed_words,
    }
    doc_columns = {
        ROW_STRUCT: docs[ROW_STRUCT],
        "slots": [index_to_slot[indices].tobytes() for indices in indices_by_doc],
    }
    return pa.concat_tables(
        [pa.table(doc_columns), pa.table(shard_columns)], promote_options="default"
    )


def _encoded(
    batches: Batches, ranks: Mapping[bytes, int], id_dtype: np.dtype
) -> Batches:
    """Encode the rows of one shard, replacing ``words`` with their token ``ids``."""
    terminator = np.iinfo(id_dtype).max

    @cache
    def encode_word(word: bytes) -> bytes:
        return np.array([*merge(word, ranks), terminator], id_dtype).tobytes()

    for batch in batches:
        ids = [
            b"".join(map(encode_word, words.as_py().split(_WORD_END)))
            for words in batch["words"]
        ]
        yield batch.select(["block", "shard"]).append_column(
            "ids", pa.array(ids, pa.binary())
        )


def _reassemble_documents(
    block: pa.Table, block_token_ids: pa.Table, id_dtype: np.dtype
) -> pa.Table:
    """Build ``token_ids`` for each document in a block by concatenating its words' ids in order."""
    flat_ids = np.frombuffer(
        b"".join(block_token_ids.sort_by("shard")["ids"].to_pylist()), id_dtype
    )
    ids_by_slot = arrays.split_on_terminator(flat_ids, np.iinfo(id_dtype).max)

    def reassemble(docs: pa.RecordBatch) -> pa.RecordBatch:
        slot_bytes, byte_offsets = arrays.flatten_binary(docs["slots"])
        ids_by_position = ids_by_slot.take(slot_bytes.view(_SLOT_DTYPE))
        doc_offsets = ids_by_position.offsets.to_numpy()[
            byte_offsets // _SLOT_DTYPE.itemsize
        ]
        token_ids = arrays.list_array(ids_by_position.values, doc_offsets)
        return pa.record_batch({ROW_STRUCT: docs[ROW_STRUCT], "token_ids": token_ids})

    batches = arrays.rebatch_by_size(block.to_batches(), "slots", _REASSEMBLY_BYTES)
    return pa.Table.from_batches(map(reassemble, batches))


def _concat_token_bytes(token_ids: pa.Array, token_table: pa.RecordBatch) -> pa.Array:
    token_indices = pc.index_in(token_ids.flatten(), token_table["token_id"])
    data, offsets = arrays.flatten_binary(
        token_table["bytes"].take(token_indices).fill_null(b"")
    )
    lengths = token_ids.value_lengths().fill_null(0)
    return arrays.binary_array(data, offsets[arrays.lengths_to_offsets(lengths)])
