"""Non-recursive suffix array construction by grouping (Baier, "Linear-time suffix sorting", 2016).

The first phase sorts the suffixes into groups by their longest Lyndon prefix. The second derives
the suffix order from the group order. A group is identified by its *rank*: the index of its first
slot in the suffix array.
"""

from __future__ import annotations

from itertools import chain, compress

import numpy as np

from airloom.llm.arrays import lengths_to_offsets

# Sentinel for the position before the text. As a list index, it refers to an extra trailing entry.
_NONE = -1


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, in lexicographic order."""
    return np.array(_emit_groups(*_group_by_lyndon_prefix(data)), np.int64)


def _group_by_lyndon_prefix(data: bytes) -> tuple[list[int], list[int]]:
    """Return each suffix's group rank and its pointer to the previous smaller suffix.

    Suffixes are initially grouped by first byte, and groups are processed in descending order.
    A processed group is final. Its prefix extends those of its members' previous smaller suffixes,
    which therefore move to new groups ranked directly above their old ones.
    """
    symbols = np.frombuffer(data, np.uint8)
    bounds = lengths_to_offsets(np.bincount(symbols, minlength=256))
    by_symbol = np.argsort(symbols, kind="stable").tolist()
    group_ranks = [*bounds[symbols].tolist(), _NONE]
    prev_smaller = list(range(_NONE, len(data) - 1))
    members: list[list[int] | None] = [None] * (len(data) + 1)
    group_ends = [0] * (len(data) + 1)
    for rank, stop in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
        members[rank], group_ends[rank] = by_symbol[rank:stop], stop

    # New groups always rank below the current one, so this lazy iterator visits them too.
    for rank in compress(reversed(range(len(members))), reversed(members)):
        to_extend = []
        for suffix in members[rank]:
            if group_ranks[suffix] == rank:
                smaller = prev_smaller[suffix]
                while group_ranks[smaller] >= rank:
                    smaller = prev_smaller[smaller]
                prev_smaller[suffix] = smaller
                to_extend.append(smaller)

        # A suffix is listed once per extension of its prefix, and moves up a group each time.
        while to_extend:
            moves_by_rank: dict[int, list[int]] = {}
            next_round, last = [], _NONE
            for suffix in to_extend:
                if suffix != last:
                    moves_by_rank.setdefault(group_ranks[suffix], []).append(
                        last := suffix
                    )
                elif suffix != _NONE:
                    next_round.append(suffix)
            for old_rank, suffixes in moves_by_rank.items():
                stop = group_ends[old_rank]
                new_rank = group_ends[old_rank] = stop - len(suffixes)
                members[new_rank], group_ends[new_rank] = suffixes, stop
                for suffix in suffixes:
                    group_ranks[suffix] = new_rank
            to_extend = next_round
    return group_ranks, prev_smaller


def _emit_groups(group_ranks: list[int], prev_smaller: list[int]) -> list[int]:
    """Fill each group from the front, ordering members by the suffix after their Lyndon prefix.

    All suffixes whose prefix ends just before an already sorted suffix lie on one pointer chain.
    """
    size = len(prev_smaller)
    order, next_slot = [0] * size, list(range(size))
    # Every slot is filled before the loop reaches it, starting from the empty suffix.
    for sorted_suffix in chain([size], order):
        suffix = sorted_suffix - 1
        while (rank := group_ranks[suffix]) != _NONE:
            order[next_slot[rank]] = suffix
            next_slot[rank] += 1
            group_ranks[suffix] = _NONE
            suffix = prev_smaller[suffix]
    return order
