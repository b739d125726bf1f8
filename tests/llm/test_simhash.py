"""Tests for SimHash near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pytest
import xxhash

from airloom.llm import queries, simhash
from tests.llm.inputs import (
    documents,
    make_partitioned_df,
    find_component_min_ids,
    make_edge_case_documents,
    generate_text,
)


def compute_reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if ((fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def rows():
    variants = [
        (i, f"{generate_text(i % 5, 300)} {generate_text(100 + i, i // 5)}".title())
        for i in range(60)
    ]
    duplicates = [(i, generate_text(9, 50)) for i in range(100, 140)]
    return [
        *variants,
        *duplicates,
        *make_edge_case_documents(),
        (None, generate_text(9, 50)),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    ids = [row[0] for row in rows]
    fingerprints = [compute_reference_simhash(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            find_component_min_ids(ids, find_near_duplicate_pairs(fingerprints, 4)),
            strict=True,
        )
    )


def test_fingerprints_and_components_match_brute_force(spark, rows, expected, tmp_path):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.simhash_components(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (i, f"{f:016x}", c) for i, f, c in expected
    )
    assert len({row.component_id for row in actual}) < len(
        {row.fingerprint for row in actual}
    )


def test_deduplication_keeps_one_row_per_component(spark, rows, expected, small_blocks):
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    components = find_component_min_ids(
        range(len(rows)), find_near_duplicate_pairs([row[1] for row in expected], 4)
    )
    actual = [tuple(row[:2]) for row in deduplicated_df.collect()]
    assert Counter(row[0] for row in actual) == Counter(
        expected[c][2] for c in set(components)
    )
    assert set(actual) <= set(rows)


def test_deduplication_shuffles_text_once(spark, rows, capsys):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    simhash.drop_near_duplicates(documents(no_broadcast_session, rows[:9])).explain()
    plan = capsys.readouterr().out
    # One exchange shuffles the text; the other shuffles the keys of the retained rows.
    assert len(re.findall(r"Exchange hashpartitioning\((?!node|root)", plan)) == 2


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_signatures_preserve_connectivity_in_skewed_buckets(spark, distance):
    rng, fingerprints = random.Random(distance), {0}
    while len(fingerprints) < 250:
        bit_flips = rng.sample(range(64), rng.choice([distance, distance + 1]))
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in bit_flips)
        )
    signed = [fingerprint - 2**64 * (fingerprint >> 63) for fingerprint in fingerprints]
    edges = simhash.links(
        make_partitioned_df(spark, zip(signed), "node long"), distance, slice_rows=8
    ).collect()
    actual_pairs = [
        (signed.index(edge.node), signed.index(edge.root)) for edge in edges
    ]
    assert find_component_min_ids(signed, actual_pairs) == find_component_min_ids(
        signed, find_near_duplicate_pairs(signed, distance)
    )


def test_dense_cluster_is_connected_and_excludes_outliers(spark):
    rng = random.Random(0)
    bit_flips = [rng.sample(range(0, 63, 3), rng.randint(1, 4)) for _ in range(900)]
    bit_flips += [rng.sample(range(63), rng.randint(4, 8)) for _ in range(60)]
    fingerprints = sorted({sum(1 << bit for bit in bits) for bits in bit_flips})
    edges = simhash.links(
        make_partitioned_df(spark, zip(fingerprints), "node long"), 4, slice_rows=32
    ).collect()
    index_by_node = {
        fingerprint: index for index, fingerprint in enumerate(fingerprints)
    }
    actual = find_component_min_ids(
        fingerprints,
        [(index_by_node[edge.node], index_by_node[edge.root]) for edge in edges],
    )
    assert actual == find_component_min_ids(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    assert 1 < len(set(actual)) < 60


def test_first_pass_skips_fingerprints_far_from_dense_clusters(spark):
    rng, cluster = random.Random(0), range(300)
    fingerprints = [*cluster, *(rng.getrandbits(63) for _ in range(2_000))]
    with patch.object(simhash, "in_slices", wraps=simhash.in_slices) as first_pass_spy:
        edges = simhash.links(
            make_partitioned_df(spark, zip(fingerprints), "node long"), 4, slice_rows=32
        ).collect()
    assert sorted(
        row.node for row in first_pass_spy.call_args.args[0].collect()
    ) == list(cluster)
    assert {node for edge in edges for node in edge} == set(cluster)
    assert find_component_min_ids(cluster, edges) == [0] * len(cluster)


def test_empty_table_has_no_duplicates(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
