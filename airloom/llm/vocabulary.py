"""Load byte-level BPE vocabularies in the tiktoken file format and encode pre-tokens."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Mapping
from pathlib import Path

# The published GPT-2 pre-tokenization regex.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise LookupError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder, name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the mapping from token bytes to merge rank. The rank is also the token ID."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: some single bytes are no tokens.")
    return ranks


def merge(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a word and return its token IDs.

    Adjacent pairs are merged lowest rank first, leftmost on ties, until no merge applies.
    A heap of candidate merges keeps this fast for words of any length.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # ends[i] is the end offset of the token starting at byte i, or 0 once merged into its predecessor.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        prev_start = prev_starts[start]
        next_end = ends[end]
        if prev_start >= 0 and (rank := get_rank(word[prev_start:end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_start, start, end))
        if next_end and (rank := get_rank(word[start:next_end])) is not None:
            heapq.heappush(merge_heap, (rank, start, end, next_end))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]
