"""Detect licence notices using a positional inverted index of each template's rarest words.

A first pass computes the document frequency of each template word. Only the words with the highest
inverse document frequency (IDF) are indexed, along with their offsets in the templates. Most
documents contain none of them and are skipped after a single lookup. In the rest, each hit gives a
candidate template and start position. The template's remaining words are matched by their relative
positions, and its key phrases are then verified.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from airloom.llm.arrays import Batches
from airloom.llm.license_templates import BASE_PHRASES, NOTICES, Template
from airloom.llm.rows import (
    ROW_STRUCT,
    map_texts,
    pack_rows,
    unpack_rows,
    to_utf8_bytes,
)

# Maximum number of words that may be inserted into or deleted from a notice around a rare word.
MAX_DRIFT = 3

_FINDINGS_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "labels string, score double, matches array<struct<word: long, label: string, score: double>>"
)
# Words consist of ASCII letters, digits and any non-ASCII bytes.
_WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into words, lowercasing ASCII letters only."""
    return text.lower().translate(_WORD_BYTE_TABLE).split()


def scan(
    docs: DataFrame,
    notices: Sequence[Template] = NOTICES,
    base_phrases: Sequence[Template] = BASE_PHRASES,
    min_score: float = 0.7,
) -> DataFrame:
    """Scan each row's full ``text`` for licence notices and add or replace these columns.

    * ``matches``: each occurrence of a template with all its key phrases and at least ``min_score``
      of its IDF weight. ``word`` is the zero-based word position of the first key phrase.
    * ``labels`` and ``score``: the sorted, comma-separated distinct labels and the highest score
    * ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the count, first and last
      position (null if none) and labels of the ``base_phrases`` matches
    * ``n_words``: the number of words in the text

    Null is treated as empty text, which has no labels and scores 0. Duplicate rows get identical
    results, and no other column is read.
    """
    templates = [*base_phrases, *notices]
    vocabulary = {
        word
        for template in templates
        for word in tokenize_words(template.text.encode())
    }
    idf = inverse_document_frequencies(docs, vocabulary)
    patterns = [
        _Pattern.of(template, template in base_phrases, idf) for template in templates
    ]
    index = _InvertedIndex(patterns, min_score)
    scanned = pack_rows(
        docs, findings=map_texts(index.findings, "text", _FINDINGS_SCHEMA)
    )
    return unpack_rows(
        scanned.select(ROW_STRUCT, "findings.*"),
        *StructType.fromDDL(_FINDINGS_SCHEMA).names,
    )


def inverse_document_frequencies(
    docs: DataFrame, words: Collection[bytes]
) -> dict[bytes, float]:
    """Compute the smoothed, strictly positive IDF of each of ``words`` over all documents."""
    vocabulary = frozenset(words)

    def count_documents(batches: Batches) -> Batches:
        # The empty word is a sentinel key for the total document count.
        counts = Counter({b"": 0})
        for batch in batches:
            counts[b""] += len(batch)
            for text in batch["text"]:
                counts.update(vocabulary.intersection(tokenize_words(text.as_py())))
        yield pa.record_batch(
            {"word": list(counts), "documents": list(counts.values())}
        )

    partial_counts = docs.select(to_utf8_bytes("text").alias("text")).mapInArrow(
        count_documents, "word binary, documents long"
    )
    totals = Counter(
        {bytes(word): n for word, n in partial_counts.groupBy("word").sum().collect()}
    )
    return {
        word: 1 + math.log((1 + totals[b""]) / (1 + totals[word]))
        for word in vocabulary
    }


@dataclass(frozen=True, eq=False)
class _Pattern:
    """A tokenized template with normalized IDF weights and key phrase offsets."""

    label: str
    is_base: bool
    words: list[bytes]
    shares: list[float]
    key_phrases: list[tuple[int, list[bytes]]]

    @classmethod
    def of(
        cls, template: Template, is_base: bool, idf: Mapping[bytes, float]
    ) -> _Pattern:
        words = tokenize_words(template.text.encode())
        key_phrases = []
        for text in template.key_phrases or [template.text]:
            phrase = tokenize_words(text.encode())
            offsets = [
                pos
                for pos in range(len(words))
                if words[pos : pos + len(phrase)] == phrase
            ]
            if not (phrase and offsets):
                raise ValueError(
                    f"{text!r} is no phrase of the template for {template.label}."
                )
            key_phrases.append((offsets[0], phrase))
        total_idf = sum(idf[word] for word in words)
        weights = [idf[word] / total_idf for word in words]
        return cls(template.label, is_base, words, weights, key_phrases)

    def rare_offsets(self, min_score: float) -> Iterator[int]:
        """Yield word offsets, rarest first, until the remaining weight is below ``min_score``."""
        remaining_weight = 1.0
        for offset in sorted(
            range(len(self.words)), key=self.shares.__getitem__, reverse=True
        ):
            yield offset
            if (remaining_weight := remaining_weight - self.shares[offset]) < min_score:
                return

    def score_at(self, start: int, positions: Mapping[bytes, list[int]]) -> float:
        """Return the weight matched by aligning the template at ``start``, within ``MAX_DRIFT``."""
        missing_weight = 0.0
        for expected, (word, weight) in enumerate(
            zip(self.words, self.shares, strict=True), start
        ):
            occurrences = positions[word]
            index = bisect_left(occurrences, expected - MAX_DRIFT)
            if index == len(occurrences) or occurrences[index] > expected + MAX_DRIFT:
                missing_weight += weight
        return 1 - missing_weight

    def verified_place(self, start: int, words: list[bytes]) -> int | None:
        """Return the first key phrase's position if all match within ``MAX_DRIFT``, else None."""
        drifts = sorted(range(-MAX_DRIFT, MAX_DRIFT + 1), key=abs)
        positions = []
        for offset, phrase in self.key_phrases:
            candidates = (start + offset + drift for drift in drifts)
            matches = (
                pos
                for pos in candidates
                if pos >= 0 and words[pos : pos + len(phrase)] == phrase
            )
            positions.append(next(matches, None))
        return None if None in positions else positions[0]


class _InvertedIndex:
    """An inverted index from rare words to (pattern, offset) postings."""

    def __init__(self, patterns: Sequence[_Pattern], min_score: float) -> None:
        self.min_score = min_score
        self.postings: dict[bytes, list[tuple[_Pattern, int]]] = defaultdict(list)
        for pattern in patterns:
            for offset in pattern.rare_offsets(min_score):
                self.postings[pattern.words[offset]].append((pattern, offset))
        self.rare_words = frozenset(self.postings)

    def findings(self, text: bytes) -> dict[str, Any]:
        words = tokenize_words(text)
        scores = self._matches(words)
        base_matches = {match for match in scores if match[1].is_base}
        return {
            "n_words": len(words),
            "n_base": len(base_matches),
            "first_word": min((pos for pos, _ in base_matches), default=None),
            "last_word": max((pos for pos, _ in base_matches), default=None),
            "base_labels": ",".join(
                sorted({pattern.label for _, pattern in base_matches})
            ),
            "labels": ",".join(sorted({pattern.label for _, pattern in scores})),
            "score": max(scores.values(), default=0.0),
            "matches": sorted(
                (pos, pattern.label, score) for (pos, pattern), score in scores.items()
            ),
        }

    def _matches(self, words: list[bytes]) -> dict[tuple[int, _Pattern], float]:
        hits = self.rare_words.intersection(words)
        if not hits:
            return {}
        positions = defaultdict(list)
        for pos, word in enumerate(words):
            positions[word].append(pos)
        candidates = {
            (pos - offset, pattern)
            for word in hits
            for pattern, offset in self.postings[word]
            for pos in positions[word]
        }
        scores: dict[tuple[int, _Pattern], float] = {}
        for start, pattern in candidates:
            if (score := pattern.score_at(start, positions)) < self.min_score:
                continue
            if (pos := pattern.verified_place(start, words)) is not None:
                scores[pos, pattern] = max(score, scores.get((pos, pattern), 0.0))
        return scores
