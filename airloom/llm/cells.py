"""Skew-aware self-joins on a bucket key that split large buckets across tasks.

A skewed bucket is hashed into slices, and each pair of slices is compared in its own *cell*. Any
other bucket is a single cell. Every pair of bucket members is therefore compared in exactly one
cell, and no pair is dropped. Tasks verify a cell's pairs locally and emit only the results.

Members of the same *clique* are already known to be linked and need no comparison. The largest
clique in a skewed bucket gets dedicated slices that are compared only with the remaining slices,
which makes its cost linear in its size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_ROWS = 512

MembershipFn = Callable[[DataFrame], DataFrame]

_SAMPLES_PER_SLICE = 16
# Caps the broadcast size. An excluded bucket holds at most 1 / _MAX_SKEWED_BUCKETS of all members.
_MAX_SKEWED_BUCKETS = 1_000_000


def assign_cells(
    nodes: DataFrame,
    members_of: MembershipFn,
    slice_rows: int = SLICE_ROWS,
    clique: str | None = None,
) -> DataFrame:
    """Assign the rows of ``members_of(nodes)`` to cells, then partition and sort by ``cell``.

    Members must have ``bucket`` and ``node`` columns; ``clique`` optionally names a clique id
    column. Two rows in a cell are a candidate pair if their values in the added ``side`` column
    sum to 0. Skewed buckets are detected by sampling, which only affects how work is distributed.
    """
    skewed_buckets = _find_skewed_buckets(nodes, members_of, slice_rows, clique)
    num_mixed_slices = F.coalesce("mixed_slices", F.lit(1))
    num_clique_slices = F.coalesce("clique_slices", F.lit(0))
    in_largest_clique = _clique_column(clique) == F.col("largest_clique")
    node_hash = F.xxhash64("node")
    own_slice = F.when(
        in_largest_clique, num_mixed_slices + F.pmod(node_hash, num_clique_slices)
    ).otherwise(F.pmod(node_hash, num_mixed_slices))
    num_replicas = F.when(in_largest_clique, num_mixed_slices).otherwise(
        num_mixed_slices + num_clique_slices
    )
    other_slice = F.col("other")
    cell = F.xxhash64(
        "bucket", F.least(own_slice, other_slice), F.greatest(own_slice, other_slice)
    )
    return partition_by_cell(
        members_of(nodes)
        .join(F.broadcast(skewed_buckets), "bucket", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .withColumns(
            {"cell": cell, "side": F.signum(own_slice - other_slice).cast("byte")}
        )
        .drop(*skewed_buckets.columns, "other")
    )


def in_slices(
    nodes: DataFrame, members_of: MembershipFn, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Like :func:`assign_cells`, but keep only skewed buckets and pair rows only within a slice.

    No rows are replicated, so this is a cheap first pass for finding cliques.
    """
    skewed_buckets = _find_skewed_buckets(nodes, members_of, slice_rows, None)
    cell = F.xxhash64(
        "bucket", F.pmod(F.xxhash64("bucket", "node"), F.col("mixed_slices"))
    )
    return partition_by_cell(
        members_of(nodes)
        .join(F.broadcast(skewed_buckets), "bucket")
        .withColumns({"cell": cell, "side": F.lit(0).cast("byte")})
        .drop(*skewed_buckets.columns)
    )


def find_nodes_in_skewed_buckets(
    nodes: DataFrame, members_of: MembershipFn, max_rows: int
) -> DataFrame:
    """Return the distinct ``nodes`` that belong to a bucket with more than ``max_rows`` rows."""
    members = members_of(nodes)
    skewed_buckets = (
        members.groupBy("bucket")
        .count()
        .filter(F.col("count") > max_rows)
        .orderBy(F.desc("count"), "bucket")
        .limit(_MAX_SKEWED_BUCKETS)
    )
    skewed_members = members.join(F.broadcast(skewed_buckets), "bucket", "left_semi")
    return skewed_members.select(*nodes.columns).distinct()


def partition_by_cell(members: DataFrame) -> DataFrame:
    """Repartition and sort by ``cell`` so the rows of each cell are contiguous."""
    return members.repartition("cell").sortWithinPartitions("cell")


def _clique_column(column: str | None) -> Column:
    return F.col(column) if column else F.lit(None).cast("long")


def _find_skewed_buckets(
    nodes: DataFrame, members_of: MembershipFn, slice_rows: int, clique: str | None
) -> DataFrame:
    """Detect skewed buckets from a sample of ``nodes``.

    Each row has a bucket, its largest clique, and slice counts for that clique and the other members.
    """
    samples_per_slice = min(slice_rows, _SAMPLES_PER_SLICE)
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("count", "clique"))
    )
    bucket_size = F.col("members")
    clique_size = F.coalesce("largest.count", F.lit(0))
    return (
        members_of(nodes.sample(fraction=samples_per_slice / slice_rows, seed=0))
        .groupBy("bucket", _clique_column(clique).alias("clique"))
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("members"), largest_clique.alias("largest"))
        .filter(bucket_size > 2 * samples_per_slice)
        .orderBy(bucket_size.desc(), "bucket")
        .limit(_MAX_SKEWED_BUCKETS)
        .select(
            "bucket",
            F.col("largest.clique").alias("largest_clique"),
            F.ceil(clique_size / samples_per_slice).alias("clique_slices"),
            F.greatest(
                F.ceil((bucket_size - clique_size) / samples_per_slice), F.lit(1)
            ).alias("mixed_slices"),
        )
    )
