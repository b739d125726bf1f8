"""Exact top-k search by inner product over a forest of M-trees.

Vectors are hash-partitioned into shards of bounded size, and each shard is stored as the pages of
one tree. Each block of queries searches every tree, and the per-tree top hits are merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.llm import m_tree
from airloom.llm.arrays import to_padded_matrix
from airloom.operators.ranking import latest, top_n_per_key
from airloom.session import materialize

SHARD_ROWS = 16_384
QUERIES_PER_BLOCK = 16_384

_PAGES_SCHEMA = (
    "shard int, vec_id long, vector array<long>, "
    "page long, parent_distance double, radius double, child long"
)
_HITS_SCHEMA = "query_id long, vec_id long, score long"
_QUERIES_PER_QUEUE = 1_024


@dataclass(frozen=True)
class Index:
    """A materialized index of one M-tree per shard, stored as one row per page entry."""

    pages: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    shard_rows: int = SHARD_ROWS,
    page_entries: int = m_tree.PAGE_ENTRIES,
) -> Index:
    """Build an index over ``vectors`` (vec_id, vector), quantized by :func:`vectors.quantize`.

    Rows with a null id or vector are dropped, and ids are deduplicated by keeping the greatest
    vector. Shorter vectors are treated as zero-padded. Other columns are ignored.
    """

    def build_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        tree = m_tree.bulk_load(
            to_padded_matrix(shard["vector"].combine_chunks()), page_entries
        )
        entries = shard.take(tree.row)
        columns = {name: entries[name] for name in ("shard", "vec_id", "vector")}
        return pa.table(columns | tree._asdict()).drop_columns("row")

    num_shards = _partition_count(vectors, shard_rows)
    sharded = _deduplicate_by_id(vectors).withColumn(
        "shard", _hash_partition_id("vec_id", num_shards)
    )
    return Index(
        materialize(
            sharded.groupBy("shard").applyInArrow(build_tree, _PAGES_SCHEMA), "pages"
        ),
        num_shards,
    )


def top_k(
    index: Index, queries: DataFrame, k: int, block_queries: int = QUERIES_PER_BLOCK
) -> DataFrame:
    """Return up to ``k`` top hits by inner product per query: query_id, rank, vec_id and score.

    ``queries`` follows the input schema and rules of :func:`build_index`. A query never matches
    its own id, ties are broken by ascending id, and ranks start at 1. Empty inputs return no rows.
    """

    def search_shard(pages: pa.Table, block: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if len(pages) and len(block):
            pages = pages.sort_by("page").append_column(
                "row", pa.array(range(len(pages)))
            )
            tree = m_tree.Entries(
                *(pages[name].to_numpy() for name in m_tree.Entries._fields)
            )
            matrix = to_padded_matrix(
                pa.concat_arrays(pages["vector"].chunks + block["vector"].chunks)
            )
            ids = pages["vec_id"].to_numpy()
            vectors = matrix[: len(pages)]
            for start in range(0, len(block), _QUERIES_PER_QUEUE):
                batch = slice(start, start + _QUERIES_PER_QUEUE)
                query_ids = block["vec_id"][batch].to_numpy()
                result = m_tree.search(
                    tree, ids, vectors, query_ids, matrix[len(pages) :][batch], k
                )
                hits.append([query_ids[result.query], result.ids, result.scores])
        return pa.table(
            list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"]
        )

    queries = materialize(_deduplicate_by_id(queries), "queries")
    num_blocks = _partition_count(queries, block_queries)
    replicated_pages = index.pages.withColumn(
        "block", _explode_partition_ids(num_blocks)
    )
    query_blocks = queries.withColumn("block", _hash_partition_id("vec_id", num_blocks))
    hits = (
        replicated_pages.groupBy("shard", "block")
        .cogroup(
            query_blocks.withColumn(
                "shard", _explode_partition_ids(index.shards)
            ).groupBy("shard", "block")
        )
        .applyInArrow(search_shard, _HITS_SCHEMA)
    )
    ranked = top_n_per_key(
        hits, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return latest(
        typed.filter(F.col("vec_id").isNotNull()), ["vec_id"], ["vector"]
    ).dropna()


def _partition_count(df: DataFrame, rows_per_partition: int) -> int:
    return max(1, math.ceil(df.count() / rows_per_partition))


def _hash_partition_id(column: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
