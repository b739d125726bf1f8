"""Tests for tokenization and lossless round trips through rANS coding and token files."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airloom.llm import corpus, queries, rans, token_files, tokenizing
from airloom.llm.tokenizing import tokenize
from airloom.llm.vocabulary import get_tokenizer_path
from tests.llm.inputs import (
    documents,
    make_partitioned_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

ENCODED_SCHEMA = "doc_id long, token_ids array<int>"


def ids_of(row):
    is_uint16 = len(row.token_ids) == 2 * row.n_tokens
    return struct.unpack(f"<{row.n_tokens}{'H' if is_uint16 else 'I'}", row.token_ids)


def encode_with_reference_tokenizer(name, texts):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.parametrize("name", [corpus.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    fragments = [*" \n \t\r\x0b\x1c\x85\xa0  　à…'sa1.\x01", "'ll", "  ", "\n", "Word"]
    random_docs = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 40)))) for i in range(1_000)
    ]
    doc_ids, texts = zip(*random_docs, *make_edge_case_documents(), strict=True)
    actual = tokenize(
        documents(spark, zip(doc_ids, texts)), get_tokenizer_path(name), 2
    ).collect()
    expected = Counter(
        zip(
            doc_ids,
            map(tuple, encode_with_reference_tokenizer(name, texts)),
            strict=True,
        )
    )
    assert Counter((row.doc_id, ids_of(row)) for row in actual) == expected


@pytest.mark.parametrize("remembered_bytes", [0, 300, 1 << 20])
def test_word_cache_size_does_not_change_token_ids(monkeypatch, remembered_bytes):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", remembered_bytes)
    path = get_tokenizer_path(corpus.TOKENIZER_FILE)
    encoder = tokenizing._WordEncoder(Tokenizer.from_file(str(path)))
    letters = " ".join(filter(str.isalpha, map(chr, range(0x600))))
    texts = [
        generate_text(1, 300),
        generate_text(1, 300),
        "",
        f"{generate_text(2, 300)}, 12é!",
        letters,
        generate_text(1, 300),
    ]
    actual = [[*encoder(pa.array([text.encode()]))[0].tolist(), 2] for text in texts]
    assert actual == encode_with_reference_tokenizer(corpus.TOKENIZER_FILE, texts)


def test_batch_of_blank_documents_yields_only_eos_tokens(spark):
    blank_df = documents(spark, [(1, None), (2, "")])
    actual = tokenize(blank_df, get_tokenizer_path(corpus.TOKENIZER_FILE), 2).collect()
    assert list(map(ids_of, actual)) == [(2,), (2,)]


def test_blocks_decode_independently_and_compress_near_entropy():
    rng = np.random.default_rng(0)
    blocks = [
        rng.zipf(1.3, size) % 5_000 for size in (0, 1, 1023, 1024, 1025, 0, 200_000)
    ]
    counts = np.bincount(np.concatenate(blocks))
    frequencies = rans.normalize_frequencies(counts)
    encoded = rans.encode(blocks, frequencies)
    for block, encoded_block, batch_decoded in zip(
        blocks, encoded, rans.decode(encoded, frequencies), strict=True
    ):
        assert (
            block.tolist()
            == batch_decoded.tolist()
            == rans.decode([encoded_block], frequencies)[0].tolist()
        )
    entropy_bytes = -np.log2(counts[blocks[-1]] / counts.sum()).sum() / 8
    assert len(encoded[-1].payload) + len(encoded[-1].checkpoint) < 1.02 * entropy_bytes


def test_single_symbol_encodes_to_empty_payload():
    frequencies = rans.normalize_frequencies(np.array([0, 9]))
    encoded = rans.encode([np.ones(3_000, int)], frequencies)
    assert (
        encoded[0].payload == b""
        and rans.decode(encoded, frequencies)[0].tolist() == [1] * 3_000
    )


def test_edge_case_documents_round_trip_in_order(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (i, rng.choices(range(900), k=rng.randint(1, 300))) for i in range(400, 0, -1)
    ]
    rows += [
        (7, [1]),
        (7, [1]),
        (None, [5]),
        (-1, [70_000, 3]),
        (8, [4] * 300_000),
        (9, []),
    ]
    docs_df = with_conflicting_columns(
        make_partitioned_df(spark, [*rows, (10, None), (11, [None, 6])], ENCODED_SCHEMA)
    )
    token_files.write_tokens(docs_df, str(tmp_path / "ids"), block_tokens=2_000)
    actual = token_files.read_tokens(spark, str(tmp_path / "ids")).collect()
    expected = Counter((i, *token_ids) for i, token_ids in [*rows, (10, []), (11, [6])])
    assert Counter((row.doc_id, *ids_of(row)) for row in actual) == expected

    stream = sorted((row for row in actual if row.token_ids), key=lambda row: row.start)
    assert stream[-1].doc_id is None and stream[:-1] == sorted(stream[:-1])
    expected_offsets = accumulate((len(ids_of(row)) for row in stream[:-1]), initial=0)
    assert [row.start for row in stream] == list(expected_offsets)


def test_corrupt_block_is_detected(spark, tmp_path):
    token_files.write_tokens(
        make_partitioned_df(spark, [(1, list(range(500)))], ENCODED_SCHEMA),
        f"{tmp_path}/good",
    )
    for name in ("frequencies", "blocks", "parts"):
        df = spark.read.parquet(f"{tmp_path}/good/{name}")
        if name == "blocks":
            # Simulate corruption by overwriting part of the payload.
            df = df.withColumn("payload", F.overlay("payload", F.lit(b"oops"), 40))
        df.write.parquet(f"{tmp_path}/bad/{name}")
    with pytest.raises(PythonException, match="is damaged"):
        token_files.read_tokens(spark, f"{tmp_path}/bad").collect()


def test_empty_table_produces_empty_token_stream(spark, tmp_path):
    empty_df = tokenize(
        documents(spark, []), get_tokenizer_path(corpus.TOKENIZER_FILE), 2
    )
    token_files.write_tokens(empty_df, str(tmp_path / "ids"))
    assert token_files.read_tokens(spark, str(tmp_path / "ids")).collect() == []


def test_round_trip_matches_reference_tokenizer_on_sample_data(spark, sample_dir):
    docs = sorted(corpus.read(spark, sample_dir, "documents").collect())
    expected, offset = [], 0
    for row, token_ids in zip(
        docs,
        encode_with_reference_tokenizer(
            corpus.TOKENIZER_FILE, [row.text for row in docs]
        ),
    ):
        checksum = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        expected.append((row.doc_id, offset, len(token_ids), checksum))
        offset += len(token_ids)
    actual = queries.token_file_round_trip(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == expected
