"""Exact substring deduplication using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within one document. A suffix array of the whole
corpus would make equal windows adjacent, but it would not fit on one machine, so it is built in
independent partitions:

1. Split texts into segments (*pieces*) such that equal windows share an anchor; see
   :mod:`minimizers`. Only the pieces' hashes and positions are shuffled.
2. Deduplicate identical pieces, keeping the first, so that heavily duplicated text counts once.
   A piece needs no sorting if it is the only one left for its anchor and cannot repeat internally.
3. Fetch the remaining pieces of each anchor and suffix-sort them to find repeated windows.
4. Group the repeated windows by their source block of documents and remove them from the text.

The pieces of a hot anchor (one too frequent for a single task) are split again with longer anchors
and return to step 2. The longest anchor is the window itself, which few distinct pieces can share.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airloom.llm import arrays, minimizers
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
from airloom.llm.suffix_array import suffix_array
from airloom.session import materialize

MAX_ANCHOR_PIECES = 1_000

_CORPUS_ORDER = ["doc_id", "block", "start"]
_PIECES_SCHEMA = (
    "anchor long, digest long, doc_id long, block long, start int, windows int, "
    "copy boolean, periodic boolean"
)
_REPEATS_SCHEMA = "block long, start int, windows int"
_RESULTS_SCHEMA = "text string, kept binary, n_bytes long, spans array<struct<start: long, stop: long>>"

# Values of the ``fate`` column: duplicate, needs suffix sorting, or belongs to a hot anchor.
_COPY, _SORTED, _CROWDED = range(3)

_SAMPLES_PER_HOT_ANCHOR = 10
_MAX_HOT_ANCHORS = 1_000_000
# Anchors are batched into one suffix sort until they reach this many pieces.
_PIECES_PER_SORT = 64
# Batch size for re-splitting the pieces of hot anchors.
_RESPLIT_BYTES = 2 << 20

# Splits texts, or fetched pieces, into ``_PIECES_SCHEMA`` rows.
_SplitFn = Callable[[DataFrame], DataFrame]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    block_bytes: int = BLOCK_BYTES,
    max_anchor_pieces: int = MAX_ANCHOR_PIECES,
) -> DataFrame:
    """Remove from each ``text`` all bytes covered by a window that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Windows are compared on the input text. Every row is returned, with these columns replaced or
    added:

    * ``spans``: the maximal removed ranges, as byte offsets into the input
    * ``n_bytes``: the size of the input
    * ``kept``: the remaining bytes
    * ``text``: the remaining bytes decoded, dropping any character split by a removal

    Null, empty and short texts are unchanged. Null ids sort last. Rows that share an id are taken
    in read order, so a duplicate row loses its text like any other repeat. Two pieces with the
    same anchor are treated as identical if their 64-bit hashes match.

    ``block_bytes`` and ``max_anchor_pieces`` bound task memory and never affect the result.
    """
    cleaned = _deduplicate_substrings(docs, min_bytes, block_bytes, max_anchor_pieces)
    return unpack_rows(cleaned, "text", "kept", "n_bytes", "spans")


def drop_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Like :func:`remove_repeats`, but replace only ``text`` and drop rows that become empty."""
    cleaned = _deduplicate_substrings(docs, min_bytes, BLOCK_BYTES, MAX_ANCHOR_PIECES)
    return unpack_rows(
        cleaned.where((F.size("spans") == 0) | (F.col("text") != "")), "text"
    )


def find_repeated_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the windows at ``starts`` (ascending) that duplicate an earlier one."""
    window_ids = np.full(len(data), -1)
    window_ids[starts] = np.arange(len(starts))
    sorted_ids = window_ids[suffix_array(data.tobytes())]
    sorted_ids = sorted_ids[sorted_ids >= 0]
    windows = sliding_window_view(data, width)[starts[sorted_ids]]
    is_group_start = np.append(True, (windows[1:] != windows[:-1]).any(axis=1))
    is_repeated = np.ones(len(starts), bool)
    is_repeated[np.minimum.reduceat(sorted_ids, np.flatnonzero(is_group_start))] = False
    return is_repeated


def _deduplicate_substrings(
    docs: DataFrame, min_bytes: int, block_bytes: int, max_anchor_pieces: int
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    blocks = _materialize_text_blocks(docs, block_bytes)
    texts = blocks.select("block", "place", "doc_id", "data")
    split_fn = partial(_split_texts, width=min_bytes)
    pieces = materialize(
        _find_shared_pieces(texts, split_fn, max_anchor_pieces), "pieces"
    )
    is_duplicate = F.col("fate") == _COPY
    fetched = materialize(
        _with_segment_bytes(pieces.where(~is_duplicate), texts, min_bytes), "fetched"
    )
    refined = _split_hot_anchors(fetched, min_bytes, max_anchor_pieces)
    repeats = (
        pieces.unionByName(refined.drop("data"))
        .where(is_duplicate)
        .select("block", "start", "windows")
        .union(_find_repeats_by_sorting(refined.where(~is_duplicate), min_bytes))
    )
    return (
        blocks.groupBy("block")
        .cogroup(repeats.groupBy("block"))
        .applyInArrow(
            lambda block, block_repeats: _remove_repeats(
                block, block_repeats, min_bytes
            ),
            StructType(
                [blocks.schema[ROW_STRUCT], *StructType.fromDDL(_RESULTS_SCHEMA)]
            ),
        )
    )


def _materialize_text_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    def add_block_positions(batches: Batches) -> Batches:
        for block_id, batch in iter_numbered_blocks(batches, "data", block_bytes):
            with_block_id = batch.append_column(
                "block", pa.repeat(block_id, len(batch))
            )
            yield with_block_id.append_column("place", pa.array(np.arange(len(batch))))

    rows = pack_rows(
        docs,
        without="text",
        doc_id=F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max)),
        data=to_utf8_bytes("text"),
        is_null=F.col("text").isNull(),
    )
    schema = StructType([*rows.schema]).add("block", "long").add("place", "long")
    return materialize_blocks(rows.mapInArrow(add_block_positions, schema), "texts")


def _find_shared_pieces(
    texts: DataFrame, split_fn: _SplitFn, max_pieces: int
) -> DataFrame:
    """Return pieces that may contain a repeated window or its original, classified in ``fate``."""
    pieces = split_fn(texts)
    salt = F.when(F.col("copy"), F.xxhash64("block", "start")).when(
        F.col("hot"), F.col("digest")
    )
    salted = pieces.join(
        _find_hot_anchors(texts, split_fn, max_pieces), "anchor", "left"
    ).select(*pieces.columns, salt.alias("salt"))
    window_spec = Window.partitionBy("anchor", "salt").orderBy("digest", *_CORPUS_ORDER)
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    digest = F.col("digest")
    has_multiple_digests = F.min(digest).over(full_frame) != F.max(digest).over(
        full_frame
    )
    status = (
        F.when(F.col("copy") | (F.lag(digest).over(window_spec) == digest), _COPY)
        .when(
            F.col("salt").isNotNull() | (F.count("*").over(full_frame) > max_pieces),
            _CROWDED,
        )
        .when(has_multiple_digests | F.col("periodic"), _SORTED)
    )
    classified = salted.withColumn("fate", status).drop(
        "digest", "copy", "periodic", "salt"
    )
    return classified.where(F.col("fate").isNotNull())


def _split_hot_anchors(pieces: DataFrame, width: int, max_pieces: int) -> DataFrame:
    """Re-split the fetched pieces of hot anchors into shared sub-pieces until all can be sorted.

    Most sub-pieces are duplicates or the only piece for their anchor. Only those at the boundary
    of a common passage need further processing.
    """
    is_hot, resolved = F.col("fate") == _CROWDED, []
    for gram in minimizers.anchor_lengths(width)[1:]:
        hot_pieces = pieces.where(is_hot)
        if hot_pieces.isEmpty():
            break
        resolved.append(pieces.where(~is_hot))
        split_fn = partial(_split_pieces, width=width, gram=gram)
        pieces = materialize(
            _find_shared_pieces(hot_pieces, split_fn, max_pieces), "pieces"
        )
    return reduce(DataFrame.unionByName, resolved, pieces)


def _find_hot_anchors(
    texts: DataFrame, split_fn: _SplitFn, max_pieces: int
) -> DataFrame:
    """Return a broadcast table of anchors estimated from a sample to exceed ``max_pieces``."""
    fraction = min(1.0, _SAMPLES_PER_HOT_ANCHOR / max_pieces)
    return F.broadcast(
        split_fn(texts.sample(fraction=fraction, seed=0))
        .where(~F.col("copy"))
        .groupBy("anchor")
        .agg(F.count_distinct("digest").alias("pieces"))
        .where(F.col("pieces") > fraction * max_pieces)
        .orderBy(F.desc("pieces"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
        .select("anchor", F.lit(True).alias("hot"))
    )


def _split_texts(texts: DataFrame, width: int) -> DataFrame:
    def split_block(block: pa.Table) -> pa.Table:
        block, data, offsets = _flatten_block(block)
        return _extract_segments(block, data, offsets, offsets[:-1], width)[0]

    return texts.groupBy("block").applyInArrow(split_block, _PIECES_SCHEMA)


def _split_pieces(pieces: DataFrame, width: int, gram: int) -> DataFrame:
    def split_batches(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_size(batches, "data", _RESPLIT_BYTES):
            rows = pa.table(batch).sort_by(
                [(name, "ascending") for name in _CORPUS_ORDER]
            )
            data, offsets = arrays.flatten_binary(rows["data"].combine_chunks())
            sub_pieces, spans = _extract_segments(
                rows, data, offsets, rows["start"].to_numpy(), width, gram
            )
            contents = [data[start:stop].tobytes() for start, stop in spans.tolist()]
            yield from sub_pieces.append_column(
                "data", pa.array(contents, pa.binary())
            ).to_batches()

    return pieces.mapInArrow(split_batches, f"{_PIECES_SCHEMA}, data binary")


def _extract_segments(
    rows: pa.Table,
    data: np.ndarray,
    offsets: np.ndarray,
    row_starts: np.ndarray,
    width: int,
    gram: int | None = None,
) -> tuple[pa.Table, np.ndarray]:
    """Split rows into a ``_PIECES_SCHEMA`` table and return it with each piece's span in ``data``.

    ``rows`` must be in corpus order, and ``row_starts`` gives each row's offset within its block.
    The ``copy`` column flags pieces that duplicate an earlier one in the same call.
    """
    anchors, starts, window_counts, is_periodic = minimizers.cut(
        data, offsets, width, gram
    )
    view = memoryview(data)
    stops = starts + window_counts + width - 1
    contents = map(view.__getitem__, map(slice, starts.tolist(), stops.tolist()))
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64).view(
        np.int64
    )
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    source_rows = rows.select(["doc_id", "block"]).take(row_idx)
    pieces = pa.table(
        {
            "anchor": anchors,
            "digest": digests,
            "doc_id": source_rows["doc_id"],
            "block": source_rows["block"],
            "start": (row_starts[row_idx] + starts - offsets[row_idx]).astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "copy": pd.DataFrame({"anchor": anchors, "digest": digests})
            .duplicated()
            .to_numpy(),
            "periodic": is_periodic,
        }
    )
    return pieces, np.column_stack([starts, stops])


def _flatten_block(block: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a block's rows in corpus order, their concatenated bytes, and the row offsets."""
    block = block.sort_by([("doc_id", "ascending"), ("place", "ascending")])
    return block, *arrays.flatten_binary(block["data"].combine_chunks())


def _with_segment_bytes(pieces: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    def fetch_bytes(block: pa.Table, block_pieces: pa.Table) -> pa.Table:
        view = memoryview(_flatten_block(block)[1])
        locations = zip(
            block_pieces["start"].to_pylist(),
            block_pieces["windows"].to_pylist(),
            strict=True,
        )
        contents = [
            bytes(view[start : start + n_windows + width - 1])
            for start, n_windows in locations
        ]
        return block_pieces.append_column("data", pa.array(contents, pa.binary()))

    schema = StructType([*pieces.schema]).add("data", "binary")
    return (
        texts.groupBy("block")
        .cogroup(pieces.groupBy("block"))
        .applyInArrow(fetch_bytes, schema)
    )


def _find_repeats_by_sorting(pieces: DataFrame, width: int) -> DataFrame:
    def find_repeats(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_key(batches, "anchor"):
            data, offsets = arrays.flatten_binary(batch["data"])
            counts = batch["windows"].to_numpy()
            piece_idx = np.repeat(np.arange(len(batch)), counts)
            positions = arrays.segment_positions(counts)
            starts, first_window = offsets[
                piece_idx
            ] + positions, arrays.lengths_to_offsets(counts)
            anchor_starts = arrays.find_run_starts(batch["anchor"].to_numpy())
            sort_bounds = [
                *anchor_starts[
                    arrays.find_run_starts(anchor_starts // _PIECES_PER_SORT)
                ],
                len(batch),
            ]
            repeat_masks = [
                find_repeated_windows(
                    data[offsets[first] : offsets[stop]],
                    starts[first_window[first] : first_window[stop]] - offsets[first],
                    width,
                )
                for first, stop in pairwise(sort_bounds)
            ]
            repeat_idx = np.flatnonzero(np.concatenate(repeat_masks))
            yield _build_repeat_runs(
                batch, piece_idx[repeat_idx], positions[repeat_idx]
            )

    by_anchor = pieces.repartition(get_shuffle_partitions(pieces), "anchor")
    return by_anchor.sortWithinPartitions("anchor", *_CORPUS_ORDER).mapInArrow(
        find_repeats, _REPEATS_SCHEMA
    )


def _build_repeat_runs(
    pieces: pa.RecordBatch, piece_idx: np.ndarray, positions: np.ndarray
) -> pa.RecordBatch:
    """Run-length encode windows, given by piece index and byte position, as ``_REPEATS_SCHEMA``."""
    run_starts = arrays.find_run_starts(
        piece_idx, positions - np.arange(len(positions))
    )
    return pa.record_batch(
        {
            "block": pieces["block"].take(piece_idx[run_starts]),
            "start": (
                pieces["start"].to_numpy()[piece_idx[run_starts]]
                + positions[run_starts]
            ).astype(np.int32),
            "windows": np.diff(run_starts, append=len(piece_idx)).astype(np.int32),
        }
    )


def _remove_repeats(block: pa.Table, repeats: pa.Table, width: int) -> pa.Table:
    """Remove a block's repeats and return the caller's columns plus ``_RESULTS_SCHEMA``."""
    block, data, offsets = _flatten_block(block)
    repeats = repeats.sort_by("start")
    starts = repeats["start"].to_numpy().astype(np.int64)
    stops = starts + repeats["windows"].to_numpy() + width - 1
    row_idx = np.searchsorted(offsets, starts, "right") - 1
    overlap_groups = np.cumsum(starts > np.roll(stops, 1))
    run_starts = arrays.find_run_starts(row_idx, overlap_groups)
    starts = starts[run_starts]
    stops = np.maximum.reduceat(stops, run_starts)
    row_idx = row_idx[run_starts]
    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))

    view, kept_bytes, texts = memoryview(data), [], []
    for (begin, end), (first, stop) in zip(
        pairwise(offsets), pairwise(span_offsets), strict=True
    ):
        kept_ranges = zip(
            [begin, *stops[first:stop]], [*starts[first:stop], end], strict=True
        )
        parts = [view[part_start:part_stop] for part_start, part_stop in kept_ranges]
        kept_bytes.append(b"".join(parts))
        texts.append("".join(str(part, "utf-8", "ignore") for part in parts))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_idx], stops - offsets[row_idx]], ["start", "stop"]
    )
    return pa.table(
        {
            ROW_STRUCT: block[ROW_STRUCT],
            "text": pc.if_else(block["is_null"], None, pa.array(texts, pa.string())),
            "kept": pa.array(kept_bytes, pa.binary()),
            "n_bytes": np.diff(offsets),
            "spans": arrays.list_array(spans, span_offsets),
        }
    )
