"""Tests for M-tree indexing and exact top-k search against a brute-force reference."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from airloom.llm import m_tree, queries, search, statements
from airloom.llm.vectors import quantize
from tests.compare import assert_same_table
from tests.llm.inputs import make_partitioned_df, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors, query_ids, k):
    hits = []
    for query_id in query_ids:
        scores = {
            i: sum(map(math.prod, zip(vectors[query_id], v)))
            for i, v in vectors.items()
        }
        top_ids = sorted(
            set(scores) - {query_id}, key=lambda i, scores=scores: (-scores[i], i)
        )[:k]
        hits += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return sorted(hits)


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (30, 6))
    return centroids[rng.integers(0, 30, count)] + rng.integers(-20, 20, (count, 6))


@pytest.mark.parametrize("scale", [1, 700_001])
def test_m_tree_search_is_exact_and_prunes_most_dot_products(scale):
    vectors = generate_clustered_vectors(3_000) * scale + np.arange(3_000)[:, None] % 2
    tree = m_tree.bulk_load(vectors, page_entries=16)
    assert sorted(tree.row[tree.child == m_tree.LEAF]) == list(range(3_000))
    assert np.bincount(tree.page).max() <= 16

    ids = np.arange(3_000)
    query_ids = np.arange(0, 3_000, 100)
    hits = m_tree.search(tree, ids, vectors, query_ids, vectors[query_ids], 5)
    expected = brute_force_knn(dict(enumerate(vectors.tolist())), query_ids, 5)
    actual = zip(query_ids[hits.query], hits.ids, hits.scores, strict=True)
    assert list(actual) == [(query_id, i, score) for query_id, _, i, score in expected]
    assert hits.products < 0.25 * len(query_ids) * len(vectors)


def test_sharded_search_handles_ties_duplicates_and_edge_cases(spark):
    small_vectors = np.random.default_rng(1).integers(-2, 3, (200, 3)).tolist()
    vectors = dict(
        enumerate(
            [*small_vectors, *[[2, 2, 1]] * 100, [0, 0, 0], [], [1], [1, 1, 1, 9]], -7
        )
    )
    rows = [
        *vectors.items(),
        (5, vectors[5]),
        (6, [-9, 0, 0]),
        (None, [9, 9, 9]),
        (900, None),
    ]
    vectors_df = with_conflicting_columns(
        make_partitioned_df(spark, rows, VECTORS_SCHEMA)
    )
    index = search.build_index(vectors_df, shard_rows=80, page_entries=4)
    actual = search.top_k(index, vectors_df, 5, block_queries=120).collect()
    assert sorted(map(tuple, actual)) == brute_force_knn(vectors, vectors, 5)


@pytest.mark.parametrize("vectors", [{}, {1: [3]}, {1: [3], 2: [-4]}])
def test_top_k_returns_all_candidates_when_fewer_than_k(spark, vectors):
    vectors_df = make_partitioned_df(spark, vectors.items(), VECTORS_SCHEMA)
    actual = search.top_k(search.build_index(vectors_df), vectors_df, 5).collect()
    assert sorted(map(tuple, actual)) == brute_force_knn(vectors, vectors, 5)


def test_quantize_returns_null_for_invalid_vectors(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf], [1e30]]
    df = make_partitioned_df(
        spark,
        enumerate([[0.5, -0.001, 0.999], *invalid_vectors]),
        "i int, v array<float>",
    )
    actual = sorted(df.select("i", quantize("v", 256)).collect())
    assert [row[1] for row in actual] == [
        [128, -1, 255],
        *[None] * len(invalid_vectors),
    ]


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(statements.NEAREST_VECTORS).to_arrow_table()
    assert_same_table(queries.nearest_vectors(spark, sample_dir), expected)
