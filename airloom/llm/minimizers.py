"""Split texts by minimizer so that identical windows always fall in pieces with the same key.

A window's *anchor* is its minimizer: the minimum hash over its n-grams, where n is a third of the
window length. It depends only on the window's bytes (Roberts et al., 2004). Adjacent windows
usually share an anchor, and a *piece* is a run of such windows. Longer n-grams give shorter pieces
and more selective anchors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from airloom.llm.arrays import segment_positions, find_run_starts

# Small enough to fit in the CPU cache.
_CHUNK_WINDOWS = 1 << 15
# Polynomial hash base: 2^64 divided by the golden ratio. It is odd, so invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
# Each successive anchor length reduces the windows per piece by roughly this factor.
_REFINEMENT_FACTOR = 4


class Pieces(NamedTuple):
    """The anchor, start offset and window count of each piece.

    Only a ``periodic`` piece, in which the anchor occurs twice, can contain duplicate windows.
    """

    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    periodic: np.ndarray


def anchor_lengths(width: int) -> list[int]:
    """Return increasing n-gram lengths for anchors, ending with the full window width."""
    lengths = [max(1, width // 3)]
    while lengths[-1] < width:
        lengths.append(width - (width - lengths[-1] - 1) // _REFINEMENT_FACTOR)
    return lengths


def cut(
    data: np.ndarray, offsets: np.ndarray, width: int, gram: int | None = None
) -> Pieces:
    """Split the texts delimited by ``offsets`` into pieces that cover each window exactly once.

    Windows that cross a text boundary are excluded. Anchors are computed from n-grams of ``gram``
    bytes, which defaults to the first value of :func:`anchor_lengths`.
    """
    changes, anchors, leading = _scan_anchors(
        data, width, gram or anchor_lengths(width)[0]
    )
    window_stops = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([changes, offsets, window_stops]))
    starts, counts = bounds[:-1], np.diff(bounds)
    starts = starts[counts > 0]
    counts = counts[counts > 0]
    within_text = starts < window_stops[np.searchsorted(offsets, starts, "right") - 1]
    starts = starts[within_text]
    counts = counts[within_text]

    # The anchor never changes in periodic text, so split long runs as well.
    num_splits = -(-counts // width)
    split_offsets = segment_positions(num_splits) * width
    starts = np.repeat(starts, num_splits) + split_offsets
    counts = np.minimum(np.repeat(counts, num_splits) - split_offsets, width)
    # If a window starts with its anchor and the next window shares it, the anchor occurs twice.
    periodic = np.searchsorted(leading, starts + counts - 1) > np.searchsorted(
        leading, starts
    )
    return Pieces(
        anchors[np.searchsorted(changes, starts, "right") - 1], starts, counts, periodic
    )


def _scan_anchors(
    data: np.ndarray, width: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return anchor change offsets, the new anchors, and windows that start with their anchor."""
    powers, inverse_powers = (
        np.cumprod(
            np.full(_CHUNK_WINDOWS + width, pow(_HASH_BASE, sign, 1 << 64), np.uint64)
        )
        for sign in (1, -1)
    )
    inverse_powers *= np.uint64(_HASH_BASE)
    positions, values, leading = ([np.empty(0, np.int64)] for _ in range(3))
    for start in range(0, len(data) - width + 1, _CHUNK_WINDOWS):
        chunk = data[start : start + _CHUNK_WINDOWS + width - 1]
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=sums[1:])
        hashes = (
            (sums[gram:] - sums[:-gram]) * inverse_powers[: len(sums) - gram]
        ).view(np.int64)
        anchors = _sliding_minimum(hashes, width - gram + 1)
        changes = find_run_starts(anchors)
        positions.append(changes + start)
        values.append(anchors[changes])
        leading.append(np.flatnonzero(hashes[: len(anchors)] == anchors) + start)
    positions = np.concatenate(positions)
    values = np.concatenate(values)
    changes = find_run_starts(values)
    return positions[changes], values[changes], np.concatenate(leading)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while step := min(covered, window_size - covered):
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
