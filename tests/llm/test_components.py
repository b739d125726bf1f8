"""Test connected components and the splitting of skewed buckets into self-join cells."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from pyspark.sql import functions as F

from airloom.llm import components
from airloom.llm.cells import assign_cells
from tests.llm.inputs import make_partitioned_df, find_component_min_ids


def test_finds_component_roots_when_graph_exceeds_task_limit(spark, small_blocks):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    star_edges = [(299, node) for node in range(100, 299)]
    edges = [*pairwise(path), *star_edges, (70, 70), (80, 81), (81, 80), (80, 81)]
    actual = components.find_component_roots(
        make_partitioned_df(spark, edges, components.LINKS_SCHEMA), task_links=16
    ).collect()
    expected = enumerate(find_component_min_ids(range(300), edges))
    assert sorted(map(tuple, actual)) == [
        (node, root) for node, root in expected if node != root
    ]


def test_skewed_bucket_splits_into_small_cells_covering_each_pair_once(spark):
    bucket = F.when(F.col("node") < 200, -1).otherwise(F.col("node") % 50)
    members_df = assign_cells(
        spark.range(300).toDF("node"), lambda df: df.withColumn("bucket", bucket), 16
    )
    cells = defaultdict(list)
    for row in sorted(members_df.collect()):
        cells[row.cell].append(row)
    pair_counts = Counter(
        (left.node, right.node)
        for cell in cells.values()
        for left, right in combinations(cell, 2)
        if left.side + right.side == 0
    )
    expected = [
        *combinations(range(200), 2),
        *((node, node + 50) for node in range(200, 250)),
    ]
    assert pair_counts == Counter(expected)
    assert max(map(len, cells.values())) < 60
