"""Queries that run the corpus operators on a data directory and return compact per-row reports."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm import (
    bpe,
    corpus,
    embedding_dedup,
    html_text,
    licenses,
    mixing,
    search,
    simhash,
    substrings,
    token_files,
    toxicity,
)
from airloom.llm.tokenizing import tokenize
from airloom.llm.vectors import quantize
from airloom.llm.vocabulary import read_ranks, get_tokenizer_path
from airloom.session import new_shared_path


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    docs = corpus.read(spark, data_dir, "documents")
    model = toxicity.train(docs, corpus.load_training_labels(spark, data_dir))
    held_out = corpus.is_held_out().alias("held_out")
    return toxicity.score(docs, model).select("doc_id", held_out, "score", "predicted")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license phrases and notices."""
    docs = corpus.read(spark, data_dir, "documents")
    return licenses.scan(docs.select("doc_id", "text")).drop("text", "matches")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component id."""
    components = simhash.near_duplicates(corpus.read(spark, data_dir, "documents"))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    docs = corpus.read(spark, data_dir, "documents")
    return substrings.remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding."""
    vectors = corpus.read(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", scale=256).alias("vector")
    )
    return search.top_k(
        search.build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    pages = html_text.extract(corpus.read(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and their decoded bytes."""
    ranks = read_ranks(get_tokenizer_path(corpus.RANKS_FILE))
    docs = corpus.read(spark, data_dir, "documents")
    encoded = bpe.encode(docs.select("doc_id", "text"), ranks).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "ids_sha256": F.arrow_udf(_sha256_of_ids, "string")("token_ids"),
        }
    )
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as one compressed token stream, then read back and summarize each."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    path = new_shared_path(spark, "token-files")
    encoded = tokenize(
        docs, get_tokenizer_path(corpus.TOKENIZER_FILE), corpus.END_OF_DOCUMENT
    )
    token_files.write_tokens(encoded, path)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mix of the sources."""
    sizes = mixing.measure(
        corpus.read(spark, data_dir, "documents"), mixing.word_count()
    )
    mix = mixing.solve_mix(
        sizes, mixing.assign_cyclic_weights(sizes, corpus.SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    plan = mix.decide(sizes, F.col("size"))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and component id."""
    return embedding_dedup.find_near_duplicates(
        corpus.read(spark, data_dir, "embeddings")
    )


def _sha256_of_ids(token_ids: pa.Array) -> pa.Array:
    buffers = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )
