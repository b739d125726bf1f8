"""Test byte-level BPE against the tiktoken library."""

from __future__ import annotations

import hashlib
import random
import struct
from collections import Counter

from pyspark.sql import functions as F

from airloom.llm import bpe, corpus, queries
from airloom.llm.vocabulary import merge
from tests.llm.inputs import (
    documents,
    make_partitioned_df,
    make_edge_case_documents,
    generate_text,
)


def test_merge_matches_tiktoken_for_any_word_length(ranks, tiktoken_encoding):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("aaeinrstß", k=rng.randint(1, 30))) for _ in range(2_000)
    ]
    for word in [*words, "a" * 20_001, "".join(words)]:
        assert merge(word.encode(), ranks) == tiktoken_encoding.encode_ordinary(word)


def test_edge_case_rows_round_trip_across_multiple_blocks(
    spark, ranks, tiktoken_encoding
):
    rows = [
        *((i, generate_text(i % 30, 50)) for i in range(90)),
        *make_edge_case_documents(),
    ]
    docs_df = documents(spark, rows).withColumn("token_ids", F.lit("extra"))
    encoded_df = bpe.encode(docs_df, ranks, block_bytes=4_000)
    expected = [(i, *tiktoken_encoding.encode_ordinary(text or "")) for i, text in rows]
    assert Counter(
        (row.doc_id, *row.token_ids) for row in encoded_df.collect()
    ) == Counter(expected)

    decoded = bpe.decode(encoded_df, ranks).collect()
    actual = Counter(
        (row.doc_id, row.decoded.decode(), row.position) for row in decoded
    )
    assert actual == Counter((i, text or "", "extra") for i, text in rows)


def test_decode_skips_unknown_and_null_token_ids(spark, ranks):
    rows = enumerate([None, [], [None], [ranks[b"a"], -1, None, 10**6, ranks[b"\xff"]]])
    decoded = bpe.decode(
        make_partitioned_df(spark, rows, "i int, token_ids array<int>"), ranks
    ).collect()
    assert [bytes(row.decoded) for row in sorted(decoded)] == [b"", b"", b"", b"a\xff"]


def test_round_trip_handles_empty_input(spark, ranks):
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).collect() == []


def test_only_words_and_their_ids_are_shuffled(spark, ranks, capsys):
    bpe.decode(bpe.encode(documents(spark, [(1, "a b")]), ranks), ranks).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 2 and "Bucketed: true" in plan


def test_round_trip_query_matches_tiktoken_on_sample_data(
    spark, sample_dir, tiktoken_encoding
):
    expected = []
    for row in corpus.read(spark, sample_dir, "documents").collect():
        token_ids = tiktoken_encoding.encode_ordinary(row.text)
        digests = map(
            hashlib.sha256,
            [struct.pack(f"<{len(token_ids)}I", *token_ids), row.text.encode()],
        )
        expected.append(
            (row.doc_id, len(token_ids), *(digest.hexdigest() for digest in digests))
        )
    actual = queries.bpe_round_trip(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
