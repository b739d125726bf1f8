"""Tokenize documents using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import codecs
import json
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from airloom.llm import arrays
from airloom.llm.arrays import Batches
from airloom.llm.rows import ROW_STRUCT, pack_rows, unpack_rows, to_utf8_bytes

_BATCH_BYTES = 16 << 20
_REMEMBERED_BYTES = 12 << 20
_WORDS_PER_CALL = 64
# Delimits words that are BPE-encoded in one call. It must not appear inside any longer token.
_SEPARATOR, _SEPARATOR_SPELLING = 1, "ā"
# Byte-level vocabularies map printable bytes to themselves and the rest to code points from 256 up.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)
# The ideographic space (U+3000) is the highest whitespace code point.
_WHITESPACE_BYTES = [
    char.encode() for char in map(chr, range(0x3001)) if char.isspace()
]


def tokenize(docs: DataFrame, tokenizer_path: str | Path, end_id: int) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids``, overwriting columns of those names.

    The ids are packed as binary little-endian unsigned integers, 16-bit where they fit and 32-bit
    otherwise. ``end_id`` is appended to each text, and is the only token of a null or empty one.
    No other special tokens are added, and special token strings are encoded as ordinary text.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    by_word = _is_gpt2_style_bpe(json.loads(definition.value))

    def encode_batches(batches: Batches) -> Batches:
        encoder = _get_encoder(definition.value, by_word)
        for batch in arrays.rebatch_by_size(batches, "data", _BATCH_BYTES):
            ids, offsets = encoder(batch["data"])
            downcast_ids = ids.astype(
                arrays.token_id_dtype(max(ids.max(initial=0), end_id)), copy=False
            )
            terminated_ids = np.insert(downcast_ids, offsets[1:], end_id)
            bounds = offsets + np.arange(len(offsets))
            columns = [
                batch[ROW_STRUCT],
                np.diff(bounds),
                arrays.binary_array(terminated_ids, bounds),
            ]
            yield pa.record_batch(columns, [ROW_STRUCT, "n_tokens", "token_ids"])

    rows = pack_rows(
        docs.withColumn("token_ids", F.lit(0)),
        without="text",
        data=to_utf8_bytes("text"),
    )
    schema = (
        StructType([rows.schema[ROW_STRUCT]])
        .add("n_tokens", "long")
        .add("token_ids", "binary")
    )
    return unpack_rows(rows.mapInArrow(encode_batches, schema), "n_tokens", "token_ids")


@lru_cache(maxsize=1)
def _get_encoder(definition: str, by_word: bool) -> _TextEncoder | _WordEncoder:
    """Return one encoder per worker process, so that its word cache is reused across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _WordEncoder(tokenizer) if by_word else _TextEncoder(tokenizer)


def _is_gpt2_style_bpe(definition: dict) -> bool:
    """Check for plain byte-level BPE, which is safe to split with :func:`_find_word_boundaries`."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition.get("normalizer")
        and "merges" in model
        and not any(map(model.get, ("continuing_subword_prefix", "end_of_word_suffix")))
        and not any(map(model.get, ("dropout", "ignore_merges")))
        and [len(token) for token in model["vocab"] if _SEPARATOR_SPELLING in token]
        == [1]
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


class _TextEncoder:
    """Encodes a batch of texts into concatenated token ids and offsets, using any tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode
        ids = [
            encode(text, add_special_tokens=False).ids for text in _decode_texts(texts)
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        return flat_ids, arrays.lengths_to_offsets(list(map(len, ids)))


class _WordEncoder:
    """Produces the same output as :class:`_TextEncoder`, using an LRU cache of encoded words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.merger = Tokenizer(tokenizer.model)
        self.separator = tokenizer.token_to_id(_SEPARATOR_SPELLING)
        # A byte-level token string has one character per byte.
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self.token_bytes = np.fromiter(map(len, tokens), np.int32)
        id_type = pa.from_numpy_dtype(arrays.token_id_dtype(len(self.token_bytes)))
        self.recent_words = pa.array([], "binary")
        self.recent_ids = pa.array([], pa.list_(id_type))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.flatten_binary(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = arrays.binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return and cache the token ids of distinct words, evicting the least recently used."""
        match_idx = pc.index_in(self.recent_words, words)
        hits = match_idx.drop_null().to_numpy()
        is_unused = match_idx.is_null()
        misses = np.delete(np.arange(len(words)), hits)
        parts = [
            self.recent_ids.filter(match_idx.is_valid()),
            self._encoded(words.take(misses)),
        ]
        ids = _restore_order(pa.concat_arrays(parts), np.concatenate([hits, misses]))

        cached_words = pa.concat_arrays([words, self.recent_words.filter(is_unused)])
        n_retained = np.searchsorted(
            arrays.flatten_binary(cached_words)[1][1:], _REMEMBERED_BYTES
        )
        self.recent_words = cached_words[:n_retained]
        self.recent_ids = pa.concat_arrays([ids, self.recent_ids.filter(is_unused)])[
            :n_retained
        ]
        return ids

    def _encoded(self, words: pa.Array) -> pa.Array:
        # Pre-tokenization dominates the library's runtime, and letter-only words can skip it.
        is_alphabetic = pc.match_substring_regex(words.view(pa.string()), r"^ ?\pL+\z")
        mixed_words = words.filter(pc.invert(is_alphabetic))
        parts = [
            self._split_and_merged(mixed_words.slice(start, _WORDS_PER_CALL))
            for start in range(0, len(mixed_words), _WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays([*parts, self._merged(words.filter(is_alphabetic))])
        return _restore_order(
            ids.cast(self.recent_ids.type), pc.sort_indices(is_alphabetic).to_numpy()
        )

    def _merged(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_binary(words)
        text, _ = codecs.charmap_decode(
            np.insert(data, offsets[1:], _SEPARATOR), None, _BYTE_TO_UNICODE
        )
        starts = (offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_CALL].tolist()
        encode = self.merger.encode_batch_fast
        ids = chain.from_iterable(
            encode([text[start:stop]], add_special_tokens=False)[0].ids
            for start, stop in pairwise([*starts, len(text)])
        )
        return arrays.split_on_terminator(np.fromiter(ids, np.int32), self.separator)

    def _split_and_merged(self, words: pa.Array) -> pa.Array:
        texts = list(_decode_texts(words))
        (encoding,) = self.tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        word_offsets = arrays.flatten_binary(pa.array(texts, pa.string()))[1]
        token_offsets = arrays.lengths_to_offsets(self.token_bytes[ids])
        return arrays.list_array(ids, np.searchsorted(token_offsets, word_offsets))


def _restore_order(items: pa.Array, positions: np.ndarray) -> pa.Array:
    """Reorder ``items`` so that ``items[i]`` ends up at ``positions[i]``."""
    order = np.empty(len(positions), np.int64)
    order[positions] = np.arange(len(positions))
    return items.take(order)


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (
        data.decode(errors="replace") for data in texts.to_numpy(zero_copy_only=False)
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus positions where a pre-token ends regardless of context.

    These are the start of whitespace, and the end of a run of letters or of a single newline.
    """
    may_end_whitespace = np.zeros((256, 256), bool)
    for space in _WHITESPACE_BYTES:
        may_end_whitespace[space[-2] if len(space) > 1 else slice(None), space[-1]] = (
            True
        )
    is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))

    # Spaces, newlines, digits and most punctuation all precede the letters in ASCII.
    candidates = np.flatnonzero(data[2:-1] < ord("A"))
    second_prev, prev, current, following = (
        data[shift:][candidates] for shift in range(4)
    )
    starts_whitespace = (
        (current == ord(" ")) | (current == ord("\n"))
    ) & ~may_end_whitespace[second_prev, prev]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:][candidates[starts_whitespace | is_letter[prev]]] = True
    is_boundary[3:][
        candidates[starts_whitespace & (current == ord("\n")) & is_letter[following]]
    ] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
