"""M-tree index over a single shard of integer vectors (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so each vector is augmented with one coordinate that places all
vectors in a tree on a sphere. This reduces maximum inner product search to nearest neighbour
search. Distances are only used for pruning, with a margin for rounding. Scores are exact integers.
"""

from __future__ import annotations

import heapq
from collections import deque
from typing import NamedTuple

import numpy as np

PAGE_ENTRIES = 128
LEAF = -1

_NO_SCORE = np.iinfo(np.int64).min
# Upper bound on the rounding error of a distance, relative to the vector norms.
_MARGIN = 1e-6


class Entries(NamedTuple):
    """All tree entries, sorted by page. Page 0 is the root.

    Each entry references the vector at ``row`` and stores its distance to the parent routing
    vector. Routing entries also have a ``child`` page and a covering radius for that subtree.
    """

    page: np.ndarray
    row: np.ndarray
    parent_distance: np.ndarray
    radius: np.ndarray
    child: np.ndarray


class Hits(NamedTuple):
    """Top ``ids`` for each query index in ``query``, and the number of inner products computed."""

    query: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    products: int


def bulk_load(vectors: np.ndarray, page_entries: int = PAGE_ENTRIES) -> Entries:
    """Build the tree top-down by clustering each subtree around sampled pivots."""
    sq_norms = _squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
    rng = np.random.default_rng(0)
    pages = []
    pending = deque([(np.arange(len(points)), np.zeros(len(points)))])
    while pending:
        rows, parent_dists = pending.popleft()
        entries = np.arange(len(rows))
        radii = np.zeros(len(rows))
        children = np.full(len(rows), LEAF)
        if len(rows) > page_entries:
            fanout = min(page_entries, -(-2 * len(rows) // page_entries))
            entries, clusters = _cluster_points(points[rows], fanout, rng)
            children = len(pages) + 1 + len(pending) + np.arange(len(entries))
            distances = [
                np.linalg.norm(points[rows[cluster]] - points[rows[pivot]], axis=1)
                for pivot, cluster in zip(entries, clusters, strict=True)
            ]
            radii = np.array([dists.max() for dists in distances])
            pending.extend(
                zip((rows[cluster] for cluster in clusters), distances, strict=True)
            )
        page = np.full(len(entries), len(pages))
        pages.append(
            Entries(page, rows[entries], parent_dists[entries], radii, children)
        )
    return Entries(*map(np.concatenate, zip(*pages, strict=True)))


def search(
    tree: Entries,
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Hits:
    """Return the top ``k`` vectors by inner product for each query, excluding its own id.

    Ties are broken by ascending id. All queries share one priority queue of pages, ordered by
    distance lower bound. A page is scanned only for queries that cannot prune it when it is popped.
    """
    max_sq_norm = _squared_norms(vectors).max()
    query_sq_norms = _squared_norms(queries)
    margin = _MARGIN * (np.sqrt(max_sq_norm) + np.sqrt(query_sq_norms))
    # Floating point is much faster, and is exact as long as all partial sums stay below 2^53.
    exact_dtype = (
        np.float64 if max_sq_norm * query_sq_norms.max() < 2.0**104 else np.int64
    )
    vectors = vectors.astype(exact_dtype)
    queries = queries.astype(exact_dtype)
    page_starts = np.searchsorted(tree.page, np.arange(tree.page[-1] + 2))
    best_scores = np.full((len(queries), k), _NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    search_radii = np.full(len(queries), np.inf)

    def to_distances(active: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(query_sq_norms[active, None] + max_sq_norm - 2.0 * scores, 0)
        )

    def update_top_k(
        active: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        scores[query_ids[active, None] == candidate_ids] = _NO_SCORE
        can_improve = (scores >= best_scores[active, -1:]).any(axis=1)
        active = active[can_improve]
        scores = scores[can_improve]
        merged_ids = np.hstack(
            [best_ids[active], np.broadcast_to(candidate_ids, scores.shape)]
        )
        merged_scores = np.hstack([best_scores[active], scores])
        order = np.lexsort((merged_ids, ~merged_scores))[:, :k]
        best_ids[active] = np.take_along_axis(merged_ids, order, axis=1)
        best_scores[active] = np.take_along_axis(merged_scores, order, axis=1)
        filled = active[best_scores[active, -1] != _NO_SCORE]
        search_radii[filled] = (
            to_distances(filled, best_scores[filled, -1:])[:, 0] + margin[filled]
        )

    num_products, zeros = 0, np.zeros(len(queries))
    queue = [(0.0, 0.0, 0, np.arange(len(queries)), zeros, 0.0)]
    while queue:
        _, _, page, active, pivot_dists, radius = heapq.heappop(queue)
        in_range = pivot_dists - radius <= search_radii[active]
        active, pivot_dists = active[in_range], pivot_dists[in_range]
        entries = np.arange(page_starts[page], page_starts[page + 1])
        # Prune with the triangle inequality on stored distances before computing new ones.
        bounds = (
            abs(pivot_dists[:, None] - tree.parent_distance[entries])
            - tree.radius[entries]
        )
        is_candidate = bounds <= search_radii[active, None]
        active, entries = (
            active[is_candidate.any(axis=1)],
            entries[is_candidate.any(axis=0)],
        )
        scores = (queries[active] @ vectors[tree.row[entries]].T).astype(np.int64)
        num_products += scores.size
        if tree.child[page_starts[page]] == LEAF:
            update_top_k(active, ids[tree.row[entries]], scores)
            continue
        for entry, dists in zip(entries, to_distances(active, scores).T, strict=True):
            child = tree.child[entry]
            radius = tree.radius[entry]
            if (near := dists - radius <= search_radii[active]).any():
                min_dist = dists[near].min()
                bound = max(min_dist - radius, 0.0)
                heapq.heappush(
                    queue, (bound, min_dist, child, active[near], dists[near], radius)
                )
    found = best_scores != _NO_SCORE
    return Hits(np.nonzero(found)[0], best_ids[found], best_scores[found], num_products)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _cluster_points(
    points: np.ndarray, fanout: int, rng: np.random.Generator
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sample pivots and assign each point to the nearest one.

    Falls back to an even split if one cluster dominates, as happens with many duplicates.
    """
    pivots = rng.choice(len(points), fanout, replace=False)
    nearest = np.argmax(points @ points[pivots].T, axis=1)
    order = np.argsort(nearest, kind="stable")
    cluster_ids, sizes = np.unique(nearest, return_counts=True)
    if sizes.max() > 0.9 * len(points):
        clusters = np.array_split(order, fanout)
        return np.array([cluster[0] for cluster in clusters]), clusters
    return pivots[cluster_ids], np.split(order, np.cumsum(sizes)[:-1])
