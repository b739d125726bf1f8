"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment
differs in at most one bit. They therefore share a *signature*: that segment with one bit masked
out. A self-join on signatures thus finds every near-duplicate pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.llm.arrays import Batches, rebatch_by_key
from airloom.llm.cells import (
    SLICE_ROWS,
    assign_cells,
    find_nodes_in_skewed_buckets,
    in_slices,
)
from airloom.llm.components import (
    LINKS_SCHEMA,
    Pairs,
    contract_links,
    find_component_roots,
    with_component_ids,
    with_roots,
)
from airloom.llm.rows import map_texts, pack_rows, unpack_rows
from airloom.operators.ranking import top_n_per_key
from airloom.session import materialize

BITS = 64
SEED = 42

_CHUNK_SHINGLES = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute a text's SimHash as a signed integer, by bitwise majority of XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False)
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _CHUNK_SHINGLES):
        bits = np.unpackbits(hashes[start : start + _CHUNK_SHINGLES].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each row of ``docs`` (doc_id, text).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum id in the connected component. Null and blank texts have
    fingerprint 0 and are linked as usual. Duplicate rows and ids each produce an output row.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    hashed = materialize(
        docs.select("doc_id", _fingerprint_column(shingle_words)), "fingerprints"
    )
    components = with_component_ids(hashed, links(hashed, max_distance), "doc_id")
    return components.select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicates` component, preserving all columns.

    The row with the minimum id is kept, with ties broken by text hash.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("digest"))
    hashed = materialize(
        docs.select(key.alias("key"), _fingerprint_column(shingle_words)),
        "fingerprints",
    )
    components = with_roots(hashed, links(hashed, max_distance), "key")
    canonical = top_n_per_key(
        components, ["root"], [F.asc_nulls_last("key.doc_id"), F.asc("key")], 1, "rank"
    )
    # Match the key types exactly so the deduplication and the join share one shuffle of the texts.
    distinct = pack_rows(
        docs, key=key.cast(hashed.schema["key"].dataType)
    ).dropDuplicates(["key"])
    return unpack_rows(distinct.join(canonical.select("key"), "key"))


def links(
    fingerprints: DataFrame, max_distance: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return a sparse edge list over ``node`` that preserves the near-duplicate components.

    Identical fingerprints are indexed once, and each task reduces its verified pairs to a spanning
    forest. A first pass within the slices of skewed buckets connects most of a large
    near-duplicate cluster. Its members are then compared only with nodes outside that component.

    A bucket covers two values of a segment, so it is skewed only if one of them fills a slice.
    The first pass generates signatures only for fingerprints that contain such a segment.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, not {max_distance}."
        )
    bucket_by_segment = partial(_assign_buckets, masks=segment_masks(max_distance))
    bucket_by_signature = partial(_assign_buckets, masks=signature_masks(max_distance))

    def verify_pairs(batches: Batches) -> Batches:
        return contract_links(_find_near_pairs(batches, max_distance))

    def find_links(candidates: DataFrame) -> DataFrame:
        return candidates.select("cell", "node", "side").mapInArrow(
            verify_pairs, LINKS_SCHEMA
        )

    distinct = materialize(fingerprints.select("node").distinct(), "fingerprints")
    skewed = materialize(
        find_nodes_in_skewed_buckets(distinct, bucket_by_segment, slice_rows),
        "fingerprints",
    )
    roots = find_component_roots(
        find_links(in_slices(skewed, bucket_by_signature, slice_rows))
    )
    nodes = distinct.join(roots, "node", "left")
    return find_links(
        assign_cells(nodes, bucket_by_signature, slice_rows, clique="root")
    ).union(roots)


def segment_masks(max_distance: int) -> list[int]:
    """Return each segment's bitmask as a signed integer."""
    return _to_signed(
        [(1 << stop) - (1 << start) for start, stop in _segment_bounds(max_distance)]
    )


def signature_masks(max_distance: int) -> list[int]:
    """Return one signed bitmask per bit, selecting the other bits in its segment."""
    masks = [
        (1 << stop) - (1 << start) - (1 << wildcard)
        for start, stop in _segment_bounds(max_distance)
        for wildcard in range(start, stop)
    ]
    return _to_signed(masks)


def _segment_bounds(max_distance: int) -> Iterator[tuple[int, int]]:
    num_segments = max_distance // 2 + 1
    return pairwise(BITS * index // num_segments for index in range(num_segments + 1))


def _to_signed(masks: list[int]) -> list[int]:
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(nodes: DataFrame, masks: list[int]) -> DataFrame:
    """Emit one row per node and mask. Nodes that match on the mask's bits share a ``bucket``."""
    exploded_masks = F.explode(F.array(*[F.lit(mask).cast("long") for mask in masks]))
    bucket = F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask")))
    return nodes.withColumn("mask", exploded_masks).select(
        *nodes.columns, bucket.alias("bucket")
    )


def _fingerprint_column(shingle_words: int) -> Column:
    hash_text = partial(fingerprint, shingle_words=shingle_words)
    return map_texts(hash_text, "text", "long").alias("node")


def _find_near_pairs(batches: Batches, max_distance: int) -> Iterator[Pairs]:
    """Self-join sorted rows on ``cell`` by merging, and yield pairs within ``max_distance``."""
    for batch in rebatch_by_key(batches, "cell"):
        cell, node, side = (batch[name].to_numpy() for name in ("cell", "node", "side"))
        left = right = np.arange(len(batch))
        has_next_in_cell = np.append(cell[1:] == cell[:-1], False)
        while (active := has_next_in_cell[right]).any():
            left, right = left[active], right[active] + 1
            distance = np.bitwise_count((node[left] ^ node[right]).view(np.uint64))
            is_match = (distance <= max_distance) & (side[left] + side[right] == 0)
            yield node[left[is_match]], node[right[is_match]]
