"""Find near-duplicate embeddings with lattice LSH and verify them by cosine similarity.

Each vector probes dozens of buckets, so only its compact sketch is shuffled to all of them. The
full vector is shuffled only to cells that contain a similar sketch. Large groups of near-duplicates
are clustered into balls, whose internal links are counted without pairwise comparison.

Pairs are never shuffled out of the task that verifies them. Two vectors may collide in many hash
tables, but are counted only in the first, so tasks can emit per-vector link counts and a spanning
forest instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.llm import arrays, balls, sign_sketches
from airloom.llm.arrays import Batches
from airloom.llm.cells import SLICE_ROWS, partition_by_cell, assign_cells
from airloom.llm.components import (
    Pairs,
    rebatch_pairs,
    find_local_components,
    with_component_ids,
)
from airloom.llm.lattice import LatticeHash
from airloom.llm.vectors import is_finite, l2_normalize
from airloom.operators.joins import salted_left_join
from airloom.session import materialize

_MATCHES_SCHEMA = "node long, root long, links long"
_ASSIGNMENT_COLUMNS = ["node", "cell", "side", "table", "at_home"]
# Fraction of the false-negative budget (1 - recall) allocated to the sketch filter.
_SKETCH_MISS_FRACTION = 0.01
_COSINE_BATCH_SIZE = 1 << 18
_HASH_BATCH_SIZE = 1_024


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each (vec_id, embedding) input row.

    A candidate pair is linked if its double-precision cosine similarity is at least ``threshold``.
    A pair exactly at the threshold is found with probability at least ``recall``, more similar
    pairs with much higher probability, and exact duplicates always. ``n_links`` counts the other
    directly linked rows, ``component_id`` is the minimum id in the connected component, and
    ``kept`` is true for the rows with that id.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Shorter vectors are treated as zero-padded. Repeated rows are exact duplicates. A row with a
    null id is linked like any other but is never kept. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1.")
    is_valid = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    flagged = embeddings.select("vec_id", "embedding", is_valid.alias("usable"))
    digests = [
        F.xxhash64(F.lit(half), "embedding").alias(half) for half in ("low", "high")
    ]
    keyed = flagged.filter("usable").withColumn("digest", F.struct(*digests))
    centres = balls.find_centres(keyed, threshold, slice_rows)
    nodes = materialize(
        keyed.groupBy("digest", "embedding")
        .agg(F.count("*").alias("copies"))
        .withColumn("ball", balls.assign_ball("embedding", centres, threshold))
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    sketch_miss_rate = _SKETCH_MISS_FRACTION * (1 - recall)
    lsh = LatticeHash.planned(nodes.count(), threshold, recall + sketch_miss_rate)
    assignments = _assign_candidate_cells(
        nodes,
        lsh,
        sign_sketches.min_sign_product(threshold, sketch_miss_rate),
        slice_rows,
    )
    verified = _find_matches(
        partition_by_cell(assignments.join(nodes.drop("digest"), "node")),
        lsh,
        threshold,
    )
    matches = materialize(
        verified.union(balls.build_intra_ball_links(nodes)), "findings"
    )

    match_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    link_counts = nodes.join(match_counts, "node", "left").select(
        "digest", "node", n_links.alias("n_links")
    )
    members = salted_left_join(
        keyed.select("vec_id", "digest"), link_counts, ["digest"], "vec_id"
    )
    clustered = with_component_ids(
        materialize(members.drop("digest"), "members"),
        matches.select("node", "root"),
        "vec_id",
    )
    invalid = flagged.filter(~F.col("usable")).select("vec_id", F.lit(0), "vec_id")
    results = clustered.select("vec_id", "n_links", "component_id").union(invalid)
    is_representative = F.col("vec_id") == F.col("component_id")
    return results.withColumn("kept", F.coalesce(is_representative, F.lit(False)))


def _assign_candidate_cells(
    nodes: DataFrame, lsh: LatticeHash, min_product: int, slice_rows: int
) -> DataFrame:
    """Return one row per (node, cell) where the node has a candidate passing the sketch filter."""

    @F.arrow_udf("struct<buckets: array<long>, sketch: binary>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, len(vectors), _HASH_BATCH_SIZE):
            unit_vectors = l2_normalize(vectors.slice(start, _HASH_BATCH_SIZE))
            keys = lsh.buckets(unit_vectors)
            buckets = arrays.list_array(
                keys.ravel(), np.arange(len(keys) + 1) * keys[0].size
            )
            fields = [buckets, sign_sketches.compute_sketches(unit_vectors)]
            chunks.append(pa.StructArray.from_arrays(fields, ["buckets", "sketch"]))
        return pa.concat_arrays(chunks)

    def explode_buckets(df: DataFrame) -> DataFrame:
        pos, n_probes = F.col("place"), lsh.blocks + 1
        exploded = F.posexplode("hashed.buckets").alias("place", "bucket")
        return (
            df.withColumn("hashed", hash_vectors("embedding"))
            .select("node", "ball", "hashed.sketch", exploded)
            .withColumns(
                {"table": (pos / n_probes).cast("int"), "at_home": pos % n_probes == 0}
            )
            .drop("place")
        )

    def filter_by_sketch(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_key(batches, "cell"):
            has_candidate = np.zeros(len(batch), bool)
            for pairs in _find_near_pairs(
                batch, sign_sketches.unpack_signs(batch["sketch"]), min_product
            ):
                has_candidate[np.concatenate(pairs)] = True
            yield batch.select(_ASSIGNMENT_COLUMNS).filter(has_candidate)

    members = assign_cells(nodes, explode_buckets, slice_rows, clique="ball")
    return members.mapInArrow(
        filter_by_sketch, members.select(*_ASSIGNMENT_COLUMNS).schema
    )


def _find_matches(
    candidates: DataFrame, lsh: LatticeHash, threshold: float
) -> DataFrame:
    """Verify candidates by cosine similarity.

    Each output row adds ``links`` to a node's link count and connects the node to ``root``.
    """

    def verify_partition(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_key(batches, "cell"):
            unit_vectors = l2_normalize(batch["embedding"])
            for pairs in rebatch_pairs(
                _find_near_pairs(batch, unit_vectors, threshold), _COSINE_BATCH_SIZE
            ):
                yield _build_match_batch(
                    batch, *_deduplicate_pairs(batch, unit_vectors, lsh, *pairs)
                )

    return candidates.mapInArrow(verify_partition, _MATCHES_SCHEMA)


def _find_near_pairs(
    members: pa.RecordBatch, vectors: np.ndarray, min_product: float
) -> Iterator[Pairs]:
    """Yield (query, target) row indices per cell with a dot product of at least ``min_product``.

    Every row is a query, but only rows in their home bucket are targets. Pairs within the same
    ball are skipped.
    """
    cell = members["cell"].to_numpy()
    side = members["side"].to_numpy()
    in_home_bucket = members["at_home"].to_numpy(zero_copy_only=False)
    ball = members["ball"].fill_null(-1).to_numpy()
    for cell_start, cell_end in pairwise(
        [*arrays.find_run_starts(cell).tolist(), len(members)]
    ):
        if cell_end - cell_start < 2 or not len(
            targets := cell_start + np.flatnonzero(in_home_bucket[cell_start:cell_end])
        ):
            continue
        step = max(1, _COSINE_BATCH_SIZE // len(targets))
        for start in range(cell_start, cell_end, step):
            products = vectors[start : min(start + step, cell_end)] @ vectors[targets].T
            query, target = np.nonzero(products >= min_product)
            query, target = query + start, targets[target]
            is_pair = (query != target) & (side[query] + side[target] == 0)
            is_pair &= (ball[query] != ball[target]) | (ball[target] < 0)
            if is_pair.any():
                yield query[is_pair], target[is_pair]


def _deduplicate_pairs(
    members: pa.RecordBatch,
    unit_vectors: np.ndarray,
    lsh: LatticeHash,
    query: np.ndarray,
    target: np.ndarray,
) -> Pairs:
    """Drop pairs that already collide in an earlier hash table.

    If a pair is found in both directions, keep the one whose query has the smaller node id.
    """
    node = members["node"].to_numpy()
    table = members["table"].to_numpy()
    paired_rows = np.flatnonzero(np.bincount(np.concatenate([query, target])))
    buckets = np.zeros((lsh.tables, len(members), lsh.blocks + 1), np.int64)
    buckets[:, paired_rows] = lsh.buckets(unit_vectors[paired_rows]).swapaxes(0, 1)

    def probe_hits(
        src: np.ndarray, dst: np.ndarray, table_idx: np.ndarray | int
    ) -> np.ndarray:
        return (buckets[table_idx, src] == buckets[table_idx, dst, :1]).any(axis=1)

    keep = (node[query] < node[target]) | ~probe_hits(target, query, table[target])
    for prev_table in range(lsh.tables):
        query, target = query[keep], target[keep]
        collided = probe_hits(query, target, prev_table) | probe_hits(
            target, query, prev_table
        )
        keep = ~collided | (table[target] <= prev_table)
    return query, target


def _build_match_batch(
    members: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    node = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    nodes, roots = find_local_components(node[left], node[right])
    link_counts = np.zeros(len(nodes), np.int64)
    for src, dst in ((left, right), (right, left)):
        np.add.at(link_counts, np.searchsorted(nodes, node[src]), copies[dst])
    return pa.record_batch({"node": nodes, "root": roots, "links": link_counts})
