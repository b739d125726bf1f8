"""Count links within large near-duplicate clusters without pairwise comparisons.

A *ball* contains the vectors within half the threshold angle of a centre. By the triangle
inequality, every pair in a ball meets the cosine similarity threshold. Centres are estimated from
a bounded sample, and vectors outside every ball are compared as usual.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.llm.vectors import l2_normalize

# These limit the sample collected to the driver, and therefore the number of balls.
_MAX_SAMPLE_SIZE = 4_096
_SAMPLES_PER_BALL = 4
# Prevents floating-point error from placing a below-threshold pair in the same ball.
_MARGIN = 1e-9


def find_centres(
    embeddings: DataFrame, threshold: float, min_cluster_size: int
) -> np.ndarray:
    """Estimate unit centroids of distinct near-duplicates in ``embeddings`` (vec_id, embedding).

    A cluster is likely to be found if it has at least ``min_cluster_size`` members and makes up at
    least 0.1% of all rows.
    """
    sample = (
        embeddings.sample(
            fraction=min(1.0, _SAMPLES_PER_BALL / min_cluster_size), seed=0
        )
        .orderBy(F.xxhash64("vec_id", "embedding"))
        .limit(_MAX_SAMPLE_SIZE)
        .select("embedding")
        .coalesce(1)
        .toArrow()
    )
    if not len(sample):
        return np.empty((0, 0))
    unit_vectors = np.unique(l2_normalize(sample["embedding"].combine_chunks()), axis=0)
    adjacency = np.concatenate(
        [
            chunk @ unit_vectors.T >= threshold
            for chunk in np.array_split(unit_vectors, 8)
        ]
    )
    neighbour_counts = adjacency.sum(axis=1)
    is_unassigned = np.ones(len(unit_vectors), bool)
    centres = []
    while neighbour_counts.max() >= _SAMPLES_PER_BALL:
        is_member = adjacency[neighbour_counts.argmax()] & is_unassigned
        vector_sum = unit_vectors[is_member].sum(axis=0)
        centres.append(vector_sum / np.linalg.norm(vector_sum))
        neighbour_counts -= adjacency[is_member].sum(axis=0)
        is_unassigned &= ~is_member
    return np.array(centres)


def assign_ball(column: str, centres: np.ndarray, threshold: float) -> Column:
    """Return the index of the nearest centre, or null if the vector lies outside its ball."""
    if not len(centres):
        return F.lit(None).cast("int")
    min_cosine = math.cos(math.acos(threshold) / 2) + _MARGIN

    @F.arrow_udf("int")
    def find_nearest_centre(vectors: pa.Array) -> pa.Array:
        unit_vectors = l2_normalize(vectors)
        shared_dims = min(unit_vectors.shape[1], centres.shape[1])
        cosines = unit_vectors[:, :shared_dims] @ centres[:, :shared_dims].T
        return pa.array(
            cosines.argmax(axis=1), pa.int32(), mask=cosines.max(axis=1) < min_cosine
        )

    return find_nearest_centre(column)


def build_intra_ball_links(nodes: DataFrame) -> DataFrame:
    """Compute the root and link count for each of the ``nodes`` (node, copies, ball) in a ball.

    ``root`` is the ball's minimum node, and ``links`` is the sum of ``copies`` over its other nodes.
    """
    members = nodes.filter(F.col("ball").isNotNull())
    ball_stats = members.groupBy("ball").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all")
    )
    link_count = (F.col("all") - F.col("copies")).alias("links")
    return members.join(F.broadcast(ball_stats), "ball").select(
        "node", "root", link_count
    )
