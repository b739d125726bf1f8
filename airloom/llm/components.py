"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.llm.arrays import Batches
from airloom.operators.joins import salted_left_join
from airloom.session import materialize

LINKS_SCHEMA = "node long, root long"
LINKS_PER_TASK = 500_000

Pairs = tuple[np.ndarray, np.ndarray]


def find_local_components(src: np.ndarray, dst: np.ndarray) -> Pairs:
    """Return the nodes of an in-memory edge list and the minimum node of each one's component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parent]


def rebatch_pairs(
    pairs: Iterable[Pairs], batch_size: int = LINKS_PER_TASK
) -> Iterator[Pairs]:
    """Concatenate arrays of pairs, yielding a batch once it has at least ``batch_size`` pairs."""
    buffer, count = [], 0
    for chunk in pairs:
        buffer.append(chunk)
        count += len(chunk[0])
        if count >= batch_size:
            yield tuple(np.concatenate(buffer, axis=1))
            buffer, count = [], 0
    if count:
        yield tuple(np.concatenate(buffer, axis=1))


def contract_links(pairs: Iterable[Pairs], task_links: int = LINKS_PER_TASK) -> Batches:
    """Contract ``pairs`` to at most one link per node in each batch, preserving connectivity.

    The output batches follow ``LINKS_SCHEMA``.
    """
    for batch in rebatch_pairs(pairs, task_links):
        nodes, roots = find_local_components(*batch)
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def find_component_roots(
    links: DataFrame, task_links: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root node to its root, the minimum node of its component.

    Input and output follow ``LINKS_SCHEMA``. Alternates the two steps of Kiveris et al. (2014),
    which converge in a logarithmic number of iterations. Tasks contract up to ``task_links`` links
    at a time, then pointer jumping redirects each link to its root's root. A root that a third of
    all nodes point to is salted to avoid join skew.
    """

    def contract_partition(batches: Batches) -> Batches:
        pairs = (
            (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
        )
        return contract_links(pairs, task_links)

    while True:
        by_node = (
            links.distinct().hint("rebalance", "node").sortWithinPartitions("node")
        )
        links = materialize(
            by_node.mapInArrow(contract_partition, LINKS_SCHEMA), "links"
        )
        if _is_star_forest(links):
            return links
        parents = links.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        links = salted_left_join(links, parents, ["root"], "node").select(
            "node", F.coalesce("above", "root").alias("root")
        )


def with_roots(df: DataFrame, links: DataFrame, id_column: str) -> DataFrame:
    """Add the component ``root`` of each row's ``node``. ``df`` should be materialized."""
    joined = salted_left_join(df, find_component_roots(links), ["node"], id_column)
    return joined.withColumn("root", F.coalesce("root", "node"))


def with_component_ids(df: DataFrame, links: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the minimum id among rows that share a :func:`with_roots` root."""
    rooted = materialize(with_roots(df, links, id_column), "rooted")
    min_ids = rooted.groupBy("root").agg(F.min(id_column).alias("component_id"))
    # Spark only splits a skewed component if the join does not directly follow the aggregation.
    return salted_left_join(
        rooted, materialize(min_ids, "components"), ["root"], id_column
    ).drop("root")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = links.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    roles = endpoints.groupBy("end").agg(
        (F.sum(1 - F.col("is_root")) + F.max("is_root")).alias("roles")
    )
    return roles.filter(F.col("roles") > 1).isEmpty()
