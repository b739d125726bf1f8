"""Test self-join cell assignment against a brute-force enumeration of pairs in each bucket."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, groupby

from airloom.llm.cells import assign_cells
from tests.llm.inputs import make_partitioned_df

MEMBERS_SCHEMA = "node long, bucket long, clique long"


def collect_cells(spark, rows):
    members = assign_cells(
        make_partitioned_df(spark, rows, MEMBERS_SCHEMA), lambda df: df, 16, "clique"
    ).collect()
    return [list(cell) for _, cell in groupby(members, lambda row: row.cell)]


def test_members_of_different_cliques_are_paired_exactly_once(spark):
    rows = [(node, node // 250, (7, 7, 8, None)[node % 4]) for node in range(260)]
    pair_counts = Counter(
        tuple(sorted((left.node, right.node)))
        for cell in collect_cells(spark, rows)
        for left, right in combinations(cell, 2)
        if left.side + right.side == 0
        and (left.clique is None or left.clique != right.clique)
    )
    assert pair_counts == {
        (node, other_node): 1
        for (node, bucket, clique), (
            other_node,
            other_bucket,
            other_clique,
        ) in combinations(rows, 2)
        if bucket == other_bucket and (clique is None or clique != other_clique)
    }


def test_row_count_is_linear_in_clique_size(spark):
    rows = [(node, 0, None if node < 5 else 1) for node in range(4_000)]
    cell_sizes = list(map(len, collect_cells(spark, rows)))
    assert sum(cell_sizes) < 1.5 * len(rows) and max(cell_sizes) < 64
