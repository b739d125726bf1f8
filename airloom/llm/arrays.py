"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

_ROW_OVERHEAD_BYTES = 32


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """``0 .. length - 1`` for each length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns differs from the position before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array end to end, without a copy, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``items``, cut into values at ``offsets``, which count items."""
    byte_offsets = pa.array(offsets * items.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """``items``, cut into lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def token_id_dtype(greatest: int) -> np.dtype:
    """The little-endian unsigned type, of two or four bytes, for token ids up to ``greatest``."""
    return np.dtype("<u4" if int(greatest) >> 16 else "<u2")


def split_on_terminator(items: np.ndarray, end: int) -> pa.Array:
    """The lists of 32-bit integers in ``items``, each of which is followed by the value ``end``."""
    ends = np.flatnonzero(items == end)
    offsets = np.append(0, ends - np.arange(len(ends)))
    return list_array(items[items != end].astype(np.int32), offsets)


def to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """One row for each list. Shorter lists are filled up with zeros."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Batches:
    """Regroup rows into batches that end with the row that fills ``limit`` bytes of ``column``."""
    return rebatch_by_weight(
        batches, lambda batch: np.diff(flatten_binary(batch[column])[1]), limit
    )


def rebatch_by_weight(
    batches: Iterable[pa.RecordBatch],
    weights: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Batches:
    """Like :func:`by_size`, for any measure of the rows' bytes. Even an empty row counts a few."""
    held, room = [], limit
    for batch in filter(len, batches):
        ends = lengths_to_offsets(weights(batch) + _ROW_OVERHEAD_BYTES)
        first = 0
        while (stop := int(np.searchsorted(ends, ends[first] + room))) <= len(batch):
            yield pa.concat_batches([*held, batch[first:stop]])
            held, room, first = [], limit, stop
        if first < len(batch):
            held.append(batch[first:])
            room -= ends[-1] - ends[first]
    if held:
        yield pa.concat_batches(held)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Regroup rows that are sorted by ``key`` so that no key spans two batches."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = int(find_run_starts(batch[key].to_numpy())[-1])
        if last_group or (held and held[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held, batch = [], batch[last_group:]
        held.append(batch)
    if held:
        yield pa.concat_batches(held)
