"""Two byte-level interpolated Kneser-Ney models with shared backoff counts.

Each n-gram is packed into an unsigned 64-bit integer: up to seven context bytes from the same
word, followed by the predicted byte. Each class discounts its own counts and backs off to a model
of the pooled counts, which in turn backs off to pooled continuation counts (Kneser and Ney, 1995).
An n-gram unseen in one class therefore still gets a meaningful probability in that class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

ORDER = 8
DISCOUNT = 0.75

_CHUNK_BYTES = 1 << 20
# Map every word separator to byte 0.
_WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
)
_SUFFIX_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(ORDER + 1)], np.uint64
)


def iter_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield an n-gram per word byte and word end of the lowercased text, in bounded chunks."""
    normalized = (
        text.decode(errors="replace").lower().encode().translate(_WORD_BYTE_TABLE)
    )
    padded = bytes(ORDER - 1) + normalized + bytes(1)
    for start in range(0, len(normalized) + 1, _CHUNK_BYTES):
        chunk = padded[start : start + _CHUNK_BYTES + ORDER - 1]
        windows = np.ndarray(len(chunk) - ORDER + 1, ">u8", chunk, strides=(1,))
        positions = np.arange(1, len(chunk), dtype=np.int32)
        last_separator = np.maximum.accumulate(
            positions * (np.frombuffer(chunk, np.uint8)[:-1] == 0)
        )
        context_lengths = (positions - last_separator)[ORDER - 2 :]
        ngrams = windows & _SUFFIX_MASKS.take(context_lengths + 1, mode="clip")
        yield ngrams[ngrams != 0]


def mean_log_ratio(text: bytes, log_ratios: pd.Series) -> float:
    """Return a text's mean per-n-gram log-likelihood ratio between the two classes."""
    total, ngram_count = 0.0, 0
    for ngrams in iter_ngrams(text):
        indices = log_ratios.index.get_indexer(ngrams)
        total += log_ratios.to_numpy()[indices[indices >= 0]].sum()
        ngram_count += len(ngrams)
    return total / max(ngram_count, 1)


def compute_log_ratios(
    ngrams: np.ndarray, counts: np.ndarray, min_evidence: float, min_log_ratio: float
) -> pd.Series:
    """Compute ``log P(byte | context, class 1) - log P(byte | context, class 0)`` per n-gram.

    ``counts`` has one row per n-gram and one column per class. Sampling noise from a million rare
    n-grams would overwhelm the signal, so class-specific estimates are used only where they differ
    by at least ``min_log_ratio`` with a G statistic of at least ``min_evidence``. Elsewhere both
    classes use the shared estimate, so the log ratio is 0 and is omitted. A pruned ratio carries
    over to the next byte of the word, so a stem contributes as a whole even if none of its bytes
    is significant on its own.
    """
    seen = counts.any(axis=1)
    ngrams, counts = ngrams[seen], counts[seen]
    negative_probs, positive_probs = class_probabilities(ngrams, counts)
    raw_log_ratios = log_ratios = np.log(positive_probs / negative_probs)
    is_significant = _evidence_scores(ngrams, counts) >= min_evidence
    prefix_indices = pd.Index(ngrams).get_indexer(ngrams >> np.uint64(8))
    keep = np.ones(len(ngrams), bool)
    for _ in range(ORDER):
        log_ratios = raw_log_ratios + np.append(log_ratios * ~keep, 0.0)[prefix_indices]
        keep = is_significant & (abs(log_ratios) >= min_log_ratio)
    return pd.Series(log_ratios[keep], ngrams[keep])


def class_probabilities(ngrams: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Return, per class, the probability of each n-gram's last byte given its context."""
    pooled = _interpolate(
        ngrams, counts.sum(axis=1), _continuation_probabilities(ngrams, ORDER - 1)
    )
    return [_interpolate(ngrams, class_counts, pooled) for class_counts in counts.T]


def _continuation_probabilities(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return lower-order probabilities from continuation counts (distinct preceding bytes)."""
    if order == 0:
        return np.full(len(ngrams), 1 / 256)
    suffixes, inverse, counts = np.unique(
        ngrams & _SUFFIX_MASKS[order], return_inverse=True, return_counts=True
    )
    return _interpolate(
        suffixes, counts, _continuation_probabilities(suffixes, order - 1)
    )[inverse]


def _interpolate(
    ngrams: np.ndarray, counts: np.ndarray, backoff: np.ndarray
) -> np.ndarray:
    """Discount the counts and redistribute each context's freed mass according to ``backoff``."""
    discounts = np.minimum(counts, DISCOUNT)
    totals, backoff_mass = _sum_by_context(ngrams, counts, discounts)
    return np.where(
        totals > 0,
        (counts - discounts + backoff_mass * backoff) / np.maximum(totals, 1),
        backoff,
    )


def _evidence_scores(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the G statistic for each n-gram's difference in frequency between the classes.

    Takes the larger of the within-context statistic and the overall statistic.
    """

    def g_statistic(trials: np.ndarray) -> np.ndarray:
        expected = (
            trials
            * counts.sum(axis=1, keepdims=True)
            / trials.sum(axis=1, keepdims=True)
        )
        cells = [(counts, expected), (trials - counts, trials - expected)]
        terms = [obs * np.log(obs.clip(1e-9) / exp.clip(1e-9)) for obs, exp in cells]
        return 2 * sum(terms).sum(axis=1)

    context_scores = g_statistic(np.stack(_sum_by_context(ngrams, *counts.T), axis=1))
    return np.maximum(context_scores, g_statistic(counts.sum(axis=0, keepdims=True)))


def _sum_by_context(ngrams: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    context_ids = pd.factorize(ngrams >> np.uint64(8))[0]
    return [np.bincount(context_ids, weights)[context_ids] for weights in values]
