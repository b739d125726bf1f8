"""Sign sketches of unit vectors (Charikar, 2002), 32 bytes each regardless of dimension.

Each bit records which side of a random hyperplane a vector lies on. Two vectors differ in a bit
with probability ``angle / pi``, so sketches can prune distant pairs without reading the vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from airloom.llm.arrays import binary_array, flatten_binary

BITS = 256

_SEED = 1


def compute_sketches(vectors: np.ndarray) -> pa.Array:
    """Compute a binary sketch for each unit vector. Zero-padding does not affect the result."""
    planes = np.random.default_rng(_SEED).normal(size=(vectors.shape[1], BITS))
    return binary_array(
        np.packbits(vectors @ planes > 0), np.arange(len(vectors) + 1) * (BITS // 8)
    )


def unpack_signs(sketches: pa.Array) -> np.ndarray:
    """Unpack sketches into rows of +1/-1, whose dot product is matching minus differing bits."""
    bits = np.unpackbits(flatten_binary(sketches)[0]).reshape(-1, BITS)
    return 2 * bits.astype(np.float32) - 1


def min_sign_product(cosine: float, max_miss_rate: float) -> int:
    """Return the dot product threshold for rows from :func:`unpack_signs`.

    Pairs with similarity ``cosine`` fall below it with probability at most ``max_miss_rate``.
    """
    flip_prob = math.acos(cosine) / math.pi
    tail_prob = 0.0
    for bits in range(BITS, 0, -1):
        tail_prob += (
            math.comb(BITS, bits) * flip_prob**bits * (1 - flip_prob) ** (BITS - bits)
        )
        if tail_prob > max_miss_rate:
            return BITS - 2 * bits
    return BITS
