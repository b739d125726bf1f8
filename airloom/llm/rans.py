"""Static, interleaved range asymmetric numeral system (rANS) codec (Duda, 2013; Giesen, 2014).

A block's symbols are assigned round-robin to lanes, each with a 63-bit state. When a state would
overflow, the lane renormalizes by emitting 32 bits to the block's shared word stream. The final
states form a *checkpoint* from which the block can be decoded independently. Each step is
vectorized across all lanes of multiple blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from airloom.llm.arrays import token_id_dtype, lengths_to_offsets, segment_positions

PRECISION_BITS = 20
SYMBOLS_PER_LANE = 1024

_STATE_LOWER_BOUND = 1 << 31
_STATE, _WORD = np.dtype("<i8"), np.dtype("<u4")


class EncodedBlock(NamedTuple):
    """The symbol count, final lane states and word stream of one encoded block."""

    symbols: int
    checkpoint: bytes
    payload: bytes


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to ``2 ** PRECISION_BITS``, keeping nonzero counts positive."""
    nonzero = counts > 0
    budget = (1 << PRECISION_BITS) - nonzero.sum()
    if budget < 0:
        raise ValueError(
            f"There are more than {1 << PRECISION_BITS} different symbols."
        )
    cdf = np.rint(lengths_to_offsets(counts) / max(counts.sum(), 1) * budget).astype(
        np.int64
    )
    return np.diff(cdf) + nonzero


def encode(blocks: Sequence[np.ndarray], frequencies: np.ndarray) -> list[EncodedBlock]:
    """Encode each block of symbols independently."""
    bounds = lengths_to_offsets([_lane_count(len(block)) for block in blocks])
    # Pad lanes with a symbol of probability 1, which leaves their state unchanged.
    padded_frequencies = np.append(frequencies, 1 << PRECISION_BITS)
    cdf = np.append(lengths_to_offsets(frequencies)[:-1], 0)
    grid = np.full((SYMBOLS_PER_LANE, bounds[-1]), len(frequencies), np.int32)
    for block, (start, stop) in zip(blocks, pairwise(bounds), strict=True):
        steps, tail_size = divmod(len(block), max(stop - start, 1))
        grid[:steps, start:stop] = block[: len(block) - tail_size].reshape(
            steps, stop - start
        )
        grid[steps : steps + 1, start : start + tail_size] = block[
            len(block) - tail_size :
        ]

    state = np.full(bounds[-1], _STATE_LOWER_BOUND, _STATE)
    words = np.empty(grid.shape, _WORD)
    emit = np.empty(grid.shape, bool)
    for step in reversed(range(SYMBOLS_PER_LANE)):
        symbol = grid[step].astype(np.intp)
        frequency = padded_frequencies.take(symbol)
        words[step], emit[step] = state, state >> (63 - PRECISION_BITS) >= frequency
        quotient, remainder = np.divmod(state >> (32 * emit[step]), frequency)
        state = (quotient << PRECISION_BITS) + remainder + cdf.take(symbol)
    return [
        EncodedBlock(
            len(block),
            state[lanes].tobytes(),
            words[:, lanes][emit[:, lanes]].tobytes(),
        )
        for block, lanes in zip(blocks, map(slice, bounds, bounds[1:]), strict=True)
    ]


def decode(blocks: Sequence[EncodedBlock], frequencies: np.ndarray) -> list[np.ndarray]:
    """Decode each block. Corrupt blocks yield wrong symbols, so verify them with a checksum."""
    sizes = np.array([block.symbols for block in blocks], np.int64)
    lanes = _lane_count(sizes)
    bounds = lengths_to_offsets(lanes)
    lane_to_block = np.repeat(np.arange(len(blocks)), lanes)
    steps = -((segment_positions(lanes) - sizes[lane_to_block]) // lanes[lane_to_block])
    cdf = lengths_to_offsets(frequencies)
    slot_to_symbol = np.repeat(
        np.arange(len(frequencies), dtype=token_id_dtype(len(frequencies))), frequencies
    )

    state = np.frombuffer(b"".join(block.checkpoint for block in blocks), _STATE)
    words = np.frombuffer(
        b"".join([*(block.payload for block in blocks), bytes(4)]), _WORD
    )
    cursor = lengths_to_offsets(
        [len(block.payload) // _WORD.itemsize for block in blocks]
    )[:-1]
    grid = np.empty((SYMBOLS_PER_LANE, bounds[-1]), slot_to_symbol.dtype)
    for step in range(steps.max(initial=0)):
        slot = state & ((1 << PRECISION_BITS) - 1)
        symbol = grid[step] = slot_to_symbol.take(slot).astype(np.intp)
        prev_state = (
            frequencies.take(symbol) * (state >> PRECISION_BITS)
            + slot
            - cdf.take(symbol)
        )
        state = np.where(step < steps, prev_state, state)
        # Renormalize: lanes that underflow read their block's next words, in lane order.
        underflow = np.flatnonzero(state < _STATE_LOWER_BOUND)
        offsets = np.searchsorted(underflow, bounds)
        word_indices = (cursor - offsets[:-1])[lane_to_block[underflow]] + np.arange(
            len(underflow)
        )
        state[underflow] = state[underflow] << 32 | words.take(
            word_indices, mode="clip"
        )
        cursor += np.diff(offsets)
    return [
        grid[:, start:stop].ravel()[:size]
        for size, (start, stop) in zip(sizes, pairwise(bounds), strict=True)
    ]


def _lane_count(num_symbols: int | np.ndarray) -> int | np.ndarray:
    return -(-num_symbols // SYMBOLS_PER_LANE)
