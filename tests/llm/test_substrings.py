"""Tests for suffix arrays and substring deduplication against a sliding-window reference."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from airloom.llm import corpus, minimizers, queries, substrings
from airloom.llm.arrays import lengths_to_offsets
from airloom.llm.suffix_array import suffix_array
from tests.llm.inputs import documents, make_edge_case_documents, generate_text
from tests.metrics import count_shuffled_rows


def brute_force_substring_dedup(rows, width):
    """Yield each document's ID, size in bytes, removed spans and retained bytes."""
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        retained = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), spans, retained


def assert_matches_brute_force(spark, rows, width, **options):
    cleaned_rows = substrings.remove_repeats(
        documents(spark, rows), width, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in cleaned_rows
    ]
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, width))
    return cleaned_rows


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(0)
    texts = [
        b"",
        b"mississippi",
        b"a" * 500,
        b"ab" * 300,
        bytes(range(256)),
        generate_text(0, 99).encode(),
    ]
    for _ in range(2_000):
        alphabet = b"ab\0\xff"[: rng.randint(1, 4)]
        texts.append(bytes(rng.choices(alphabet, k=rng.randint(1, 40))))
    for text in texts:
        assert [text[i:] for i in suffix_array(text)] == sorted(
            text[i:] for i in range(len(text))
        )


def test_segments_cover_each_window_once_and_equal_windows_share_a_minimizer():
    texts = [
        generate_text(1, 9_000).encode(),
        b"",
        b"short",
        b"abc" * 90,
        generate_text(1, 9_000).encode()[7:],
    ]
    data = b"".join(texts)
    offsets = lengths_to_offsets(list(map(len, texts)))
    minimizer_by_window, starts = {}, []
    segments = minimizers.cut(np.frombuffer(data, np.uint8), offsets, 30)
    for minimizer, offset, count, is_periodic in zip(*segments, strict=True):
        starts += range(offset, offset + count)
        windows = {data[start : start + 30] for start in range(offset, offset + count)}
        assert all(
            minimizer_by_window.setdefault(window, minimizer) == minimizer
            for window in windows
        )
        assert is_periodic or len(windows) == count
    assert starts == [s for a, b in pairwise(offsets) for s in range(a, b - 29)]


def test_remove_repeats_handles_duplicates_shared_passages_and_edge_cases(spark):
    passage = generate_text(77, 60)
    rows = [
        *(
            (
                i,
                f"{generate_text(i, 30)} {passage[i % 7 :]} {generate_text(i + 500, 30)}",
            )
            for i in range(40)
        ),
        *((i, generate_text(3, 80)) for i in range(60, 40, -1)),
        (70, "x" * 100),
        (71, "y" * 101),
        (72, generate_text(8, 10)),
        (73, generate_text(9, 10)),
        (74, generate_text(8, 10) + generate_text(9, 10)),
        (None, passage),
        *make_edge_case_documents(),
    ]
    rows_by_id = {
        row.doc_id: row for row in assert_matches_brute_force(spark, rows, 100)
    }
    assert [rows_by_id[i].text for i in (70, 71, 1001, 1002)] == [
        "x" * 100,
        "y",
        None,
        "",
    ]
    assert rows_by_id[74].spans == [] and rows_by_id[74].block == "extra"


@pytest.mark.parametrize(
    ("width", "max_anchor_pieces"), [(1, 1000), (9, 3), (12, 40), (14, 1000)]
)
def test_small_blocks_and_skewed_minimizers_do_not_change_results(
    spark, width, max_anchor_pieces
):
    rng = random.Random(width)
    rows = [(i, "".join(rng.choices("aab", k=rng.randint(0, 90)))) for i in range(120)]
    assert_matches_brute_force(
        spark, rows, width, block_bytes=900, max_anchor_pieces=max_anchor_pieces
    )


def test_frequent_passage_is_not_exploded_into_windows(spark):
    passage = generate_text(77, 25)
    rows = [
        (i, f"{generate_text(i + 100, 20)} {passage} {generate_text(i + 900, 20)}")
        for i in range(400)
    ]
    options = {"block_bytes": 20_000, "max_anchor_pieces": 10}
    assert_matches_brute_force(spark, rows, 100, **options)
    cleaned_df = substrings.remove_repeats(documents(spark, rows), 100, **options)
    assert max(count_shuffled_rows(cleaned_df)) < 20 * len(rows)


@pytest.mark.parametrize("width", [1, 2, 30, 100])
def test_longest_minimizer_uniquely_identifies_its_window(width):
    data = np.frombuffer(
        (generate_text(1, 90) + "a" * 300 + "ab" * 90).encode(), np.uint8
    )
    for ngram_length in minimizers.anchor_lengths(width):
        segments = minimizers.cut(
            data, lengths_to_offsets([len(data)]), width, ngram_length
        )
        minimizer_window_pairs = {
            (minimizer, data[start : start + width].tobytes())
            for minimizer, offset, count, _ in zip(*segments, strict=True)
            for start in range(offset, offset + count)
        }
        assert segments.windows.sum() == len(data) - width + 1
        assert len(minimizer_window_pairs) == len(
            {window for _, window in minimizer_window_pairs}
        )
    assert len(minimizer_window_pairs) == len(set(segments.anchors))


def test_drop_repeats_keeps_valid_utf8_and_drops_emptied_documents(spark):
    # The leftover UTF-8 bytes of "é" and "Ą" would decode as "Ä" if concatenated.
    rows = [(1, "©abcdefĀ"), (2, "1éabcdefĄ2"), (3, "abcdef"), (4, None), (5, "")]
    actual = substrings.drop_repeats(documents(spark, rows), 6).collect()
    assert sorted((row.doc_id, row.text, row.kept) for row in actual) == [
        (1, "©abcdefĀ", "extra"),
        (2, "12", "extra"),
        (4, None, "extra"),
        (5, "", "extra"),
    ]


def test_empty_table_has_no_repeats(spark):
    assert_matches_brute_force(spark, [], 100)


def test_repeated_passages_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        corpus.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_substring_dedup(rows, 100)
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, sample_dir).collect()))
        == expected
    )
