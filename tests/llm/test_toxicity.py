"""Tests for Kneser-Ney language models and the toxicity classifier built on them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from airloom.llm import corpus, kneser_ney, queries, toxicity
from tests.llm.inputs import (
    documents,
    make_partitioned_df,
    make_edge_case_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Fictional insults used as test data.
INSULTS = ["grubhead", "snarfwit", "blightface"]


def make_example_text(doc_id: int) -> str:
    insults = (
        [INSULTS[(doc_id + offset) % 3] for offset in range(2)]
        if doc_id % 4 == 0
        else []
    )
    return " ".join(
        [generate_text(doc_id, 30), *insults, generate_text(-doc_id - 5000, 30)]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [*((i, make_example_text(i)) for i in range(400)), *make_edge_case_documents()],
    )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 0),
        (3, 7),
        (1001, 0),
        (1007, 0),
        (99_999, 1),
    ]
    labels_df = make_partitioned_df(
        spark,
        [*((i, int(i % 4 == 0)) for i in range(400)), *edge_case_labels],
        LABELS_SCHEMA,
    )
    return toxicity.train(docs_df, labels_df, max_examples_per_class=250)


def test_ngrams_end_at_each_byte_and_respect_word_boundaries():
    (ngrams,) = kneser_ney.iter_ngrams("Ab, ,abcdefghi".encode())
    ngram_bytes = [int(ngram).to_bytes(8, "big").lstrip(b"\0") for ngram in ngrams]
    assert ngram_bytes[:4] == [b"a", b"ab", b"ab\0", b"a"]
    assert ngram_bytes[-3:] == [b"abcdefgh", b"bcdefghi", b"cdefghi\0"]


def test_chunking_long_text_preserves_all_ngrams():
    chunks = list(kneser_ney.iter_ngrams(b"abcdefghijkl " * 100_000))
    assert len(chunks) > 1
    assert (
        np.unique(np.concatenate(chunks), return_counts=True)[1].tolist()
        == [100_000] * 13
    )


def test_class_probabilities_are_positive_and_sum_to_one_per_context():
    contexts = np.array([0, 0x61, 0x6261, 0x6361], np.uint64)
    ngrams = (
        contexts[:, None] << np.uint64(8) | np.arange(256, dtype=np.uint64)
    ).ravel()
    counts = np.random.default_rng(0).poisson(0.2, (len(ngrams), 2))
    counts[:256, 1] = 0
    for probabilities in kneser_ney.class_probabilities(ngrams, counts):
        assert probabilities.min() > 0
        assert probabilities.reshape(4, 256).sum(axis=1) == pytest.approx(1)


def test_classifies_unseen_documents(spark, model):
    docs_df = documents(spark, [(i, make_example_text(i)) for i in range(400, 600)])
    scored_rows = toxicity.score(docs_df, model).collect()
    assert {row.doc_id for row in scored_rows if row.predicted} == set(
        range(400, 600, 4)
    )
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert sorted(non_toxic_df.collect()) == sorted(
        docs_df.filter("doc_id % 4 != 0").collect()
    )


def test_long_text_is_scored_without_truncation(model):
    clean_text = generate_text(1, 200_000).encode()
    assert (
        model.probability(clean_text)
        < 0.5
        < model.probability(clean_text + b" grubhead" * 8_000)
    )


def test_scores_every_edge_case_document(spark, model):
    rows = toxicity.score(documents(spark, make_edge_case_documents()), model).collect()
    assert len(rows) == len(make_edge_case_documents())
    assert all(
        0 <= row.score < 0.5 and row.predicted == 0 and row.key == "extra"
        for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (1001, 1002, 1003)}) == 1


def test_model_without_toxic_examples_predicts_zero(spark):
    empty_df = documents(spark, [])
    untrained_model = toxicity.train(
        empty_df, make_partitioned_df(spark, [], LABELS_SCHEMA)
    )
    assert untrained_model.probability(b"grubhead") == 0
    assert toxicity.score(empty_df, untrained_model).collect() == []


def test_held_out_precision_and_recall_exceed_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scores_df.join(corpus.read(spark, data_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives / sum(row.predicted for row in rows) > 0.85
    assert true_positives / sum(row.toxic for row in rows) > 0.7


def test_held_out_labels_are_excluded_from_training(spark, sample_dir):
    hash_buckets_df = corpus.load_training_labels(spark, sample_dir).select(
        F.crc32(F.col("doc_id").cast("string")) % 5
    )
    assert {row[0] for row in hash_buckets_df.collect()} == {1, 2, 3, 4}
