"""Build a clean, deduplicated, balanced and tokenized training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its result is materialized to the cluster's shared storage, so losing an executor never requires
recomputing more than part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.llm import bpe, corpus, mixing, simhash, substrings, toxicity
from airloom.llm.vocabulary import read_ranks, get_tokenizer_path
from airloom.session import build_session, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labels in ``sf_dir`` and drop rows predicted toxic. Other rows are unchanged."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, corpus.load_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Blank documents form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings of at least 100 bytes, and drop documents this empties."""
    cleaned_df = substrings.drop_repeats(docs, min_bytes=100)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long")).to(
        docs.schema.toNullable()
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word share. Repeated rows keep their id."""
    source_sizes = mixing.measure(docs, mixing.word_count())
    mix = mixing.solve_mix(
        source_sizes, mixing.assign_cyclic_weights(source_sizes, corpus.SOURCE_WEIGHTS)
    )
    return mix.apply(docs, mixing.word_count())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``. Null text yields no ids."""
    encoded_df = bpe.encode(docs, read_ranks(get_tokenizer_path(corpus.RANKS_FILE)))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line or through spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
