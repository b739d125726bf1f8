"""Test lattice hashing and embedding deduplication against brute-force cosine similarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from airloom.llm import balls, embedding_dedup, lattice, sign_sketches
from tests.llm.inputs import (
    make_partitioned_df,
    find_component_min_ids,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def run_dedup(spark, rows, **options):
    embeddings_df = with_conflicting_columns(
        make_partitioned_df(spark, rows, EMBEDDINGS_SCHEMA)
    )
    return Counter(
        map(
            tuple,
            embedding_dedup.find_near_duplicates(embeddings_df, **options).collect(),
        )
    )


def test_points_decode_to_their_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2_000, 8))
    decoded = lattice.nearest_points(points)
    assert len(lattice.NEIGHBOURS) == 240
    assert not (decoded.sum(axis=1) % 2).any() and not np.ptp(decoded % 1, axis=1).any()
    assert ((points - decoded) @ lattice.NEIGHBOURS.T).max() <= 1


@pytest.mark.parametrize("rows", [1_000, 10**8])
def test_collision_rate_is_high_at_threshold_and_low_for_unrelated_pairs(rows):
    rng = np.random.default_rng(1)
    anchors = normalize_vectors(rng.normal(size=(1_500, 64)))
    unrelated = normalize_vectors(rng.normal(size=(1_500, 64)))
    orthogonal = normalize_vectors(
        unrelated - anchors * (anchors * unrelated).sum(axis=1, keepdims=True)
    )
    hasher = lattice.LatticeHash.planned(rows, threshold=0.9, recall=0.99)

    def compute_collision_rate(candidates):
        left = hasher.buckets(anchors)
        right = hasher.buckets(candidates)
        return (
            ((left == right[..., :1]) | (right == left[..., :1]))
            .any(axis=(1, 2))
            .mean()
        )

    assert (
        compute_collision_rate(0.9 * anchors + math.sqrt(1 - 0.9**2) * orthogonal)
        >= 0.98
    )
    assert compute_collision_rate(unrelated) < 0.1


def test_edges_and_components_match_brute_force_with_skewed_buckets(
    spark, small_blocks
):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(200, 32))
    near_duplicates = centres[[0] * 150 + list(range(1, 41)) * 3] + rng.normal(
        0, 0.3, (270, 32)
    )
    vectors = np.concatenate(
        [centres, near_duplicates, centres[[0] * 30 + [199]]]
    ).astype(np.float32)
    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    ids = rng.permutation(len(unit_vectors)).tolist()
    components = find_component_min_ids(ids, np.argwhere(adjacency))
    expected = zip(ids, adjacency.sum(axis=1).tolist(), components, strict=True)
    actual = run_dedup(
        spark, zip(ids, vectors.tolist()), recall=1 - 1e-7, slice_rows=32
    )
    assert actual == Counter(
        (i, degree, min_id, i == min_id) for i, degree, min_id in expected
    )


def test_default_hash_tables_give_high_recall_without_false_positives(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(500, 64)).repeat(4, axis=0) + rng.normal(
        0, 0.33, (2000, 64)
    )
    unit_vectors = normalize_vectors(vectors.astype(np.float32).astype(np.float64))
    expected = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    actual = np.array(
        [row[1] for row in sorted(run_dedup(spark, enumerate(vectors.tolist())))]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum() > 1_000


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_unrelated_pairs():
    rng = np.random.default_rng(4)
    anchors = normalize_vectors(rng.normal(size=(5_000, 64)))
    unrelated = normalize_vectors(rng.normal(size=(5_000, 64)))
    orthogonal = normalize_vectors(
        unrelated - anchors * (anchors * unrelated).sum(axis=1, keepdims=True)
    )

    def compute_pass_rate(candidates):
        left, right = (
            sign_sketches.unpack_signs(sign_sketches.compute_sketches(x))
            for x in (anchors, candidates)
        )
        return (
            (left * right).sum(axis=1) >= sign_sketches.min_sign_product(0.9, 1e-4)
        ).mean()

    assert (
        compute_pass_rate(0.9 * anchors + math.sqrt(1 - 0.9**2) * orthogonal) >= 0.999
    )
    assert compute_pass_rate(unrelated) == 0
    assert sign_sketches.min_sign_product(1.0, 1e-4) == sign_sketches.BITS


def test_large_near_duplicate_cluster_forms_ball_and_keeps_external_edges(spark):
    rng = np.random.default_rng(5)
    noise_scales = np.repeat([0.1, 0.4, 50], [900, 60, 300])[:, None]
    vectors = rng.normal(size=64) + noise_scales * rng.normal(
        size=(len(noise_scales), 64)
    )
    vectors = np.concatenate([vectors, vectors[:5]]).astype(np.float32)
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = make_partitioned_df(spark, rows, EMBEDDINGS_SCHEMA)
    ball_id = balls.assign_ball(
        "embedding", balls.find_centres(embeddings_df, 0.9, 64), 0.9
    )
    assert embeddings_df.filter(ball_id == 0).count() >= 900

    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    assert adjacency[:900, 900:960].any()
    actual = sorted(run_dedup(spark, rows, recall=1 - 1e-7, slice_rows=64))
    assert [row[1] for row in actual] == adjacency.sum(axis=1).tolist()
    assert {row[2] for row in actual[:900]} == {0}


def test_dedup_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e38]),
        (None, [1e-40, 0.0, 0.0]),
    ]
    actual = run_dedup(
        spark, [*enumerate(invalid_vectors), *valid_rows, (22, [-1.0, 0.0])]
    )
    assert actual == {
        **{(i, 0, i, True): 1 for i in [*range(len(invalid_vectors)), 22]},
        (20, 3, 20, True): 2,
        (21, 3, 20, False): 1,
        (None, 3, 20, False): 1,
    }


def test_dedup_handles_empty_input(spark):
    assert run_dedup(spark, []) == {}
