"""Test source mixing: target sizes, exponentially tilted sampling rates and copy count rounding."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from airloom.llm import mixing, queries
from tests.llm.inputs import (
    documents,
    make_partitioned_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

DOCUMENT_SIZES_SCHEMA = "doc_id long, source string, words long"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_redistributed_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        targets = {
            s: 3 * sizes[s] if s in capped else scale * weights[s] for s in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    counts = {
        "hot": 1_500,
        "Z": 250,
        "a": 4,
        "": 290,
        "é": 700,
        "😀": 60,
        "￿": 500,
        None: 400,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, source, int(rng.lognormvariate(5, 1))) for i, source in enumerate(sources)
    ]
    edge_cases = [
        (9000, "hot", 0),
        (9001, "blank", None),
        (None, "Z", 9),
        *[(9002, "é", 30)] * 2,
    ]
    return with_conflicting_columns(
        make_partitioned_df(
            spark, [*rows, *edge_cases, (9003, "hot", 60_000)], DOCUMENT_SIZES_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def mix(docs):
    sizes = mixing.measure(docs, F.col("words"))
    return mixing.solve_mix(sizes, mixing.assign_cyclic_weights(sizes, (1, 2, 3)))


@pytest.fixture(scope="module")
def decided(docs, mix):
    return mix.decide(docs, F.col("words")).collect()


def test_targets_are_proportional_to_weights_up_to_cap(decided):
    groups = group_by_source(decided)
    sizes = {
        source: sum(row.words or 0 for row in rows) for source, rows in groups.items()
    }
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    targets = compute_redistributed_targets(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    assert {row.source: row.source_size for row in decided} == sizes
    assert {row.source: row.target for row in decided} == pytest.approx(
        targets, rel=1e-12
    )


def test_sampling_rates_meet_target_with_one_exponential_tilt_per_source(decided):
    for rows in group_by_source(decided).values():
        expected_words = sum(row.rate * (row.words or 0) for row in rows)
        assert expected_words == pytest.approx(rows[0].target, rel=1e-4, abs=0.5)
        tilts = [
            math.log(r.rate) / r.words for r in rows if r.words and 1e-9 < r.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_rounded_copy_counts_meet_target_within_half_a_document(decided):
    for rows in group_by_source(decided).values():
        assert all(
            row.copies in (math.floor(row.rate), math.ceil(row.rate)) for row in rows
        )
        max_doc_words = max(
            (row.words for row in rows if row.rate % 1 > 0.01), default=0
        )
        sampled_words = sum(row.copies * (row.words or 0) for row in rows)
        assert abs(sampled_words - rows[0].target) <= max_doc_words / 2
    assert {row.copies for row in decided} == {0, 1, 2, 3}
    assert {row.copies for row in decided if not row.words} == {1}


def test_apply_replicates_rows_without_python_udfs(docs, mix, decided, capsys):
    mixed_df = mix.apply(docs, F.col("words"))
    assert mixed_df.dtypes == docs.dtypes
    expected = Counter(row[:3] for row in decided for _ in range(row.copies))
    assert Counter(row[:3] for row in mixed_df.collect()) == expected
    mixed_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_mix_is_independent_of_partitioning_and_skew_splitting(
    docs, decided, small_blocks
):
    sizes = mixing.measure(docs.repartition(5), F.col("words"))
    repartitioned_mix = mixing.solve_mix(
        sizes, mixing.assign_cyclic_weights(sizes, (1, 2, 3))
    )
    actual = repartitioned_mix.decide(docs, F.col("words")).collect()
    assert Counter((r.doc_id, r.copies) for r in actual) == Counter(
        (r.doc_id, r.copies) for r in decided
    )


def test_cyclic_weights_follow_source_order_across_tasks(spark, small_blocks):
    sources = [*(f"host{i:03}" for i in range(300)), None]
    weights_df = mixing.assign_cyclic_weights(
        make_partitioned_df(spark, zip(sources), "source string"), (1, 2, 3)
    )
    assert dict(weights_df.collect()) == {
        source: 1 + i % 3 for i, source in enumerate(sources)
    }


def test_excludes_sources_with_zero_or_missing_weight(spark):
    docs_df = make_partitioned_df(
        spark, [(1, "a", 10), (2, "b", 5), (3, "c", 5)], DOCUMENT_SIZES_SCHEMA
    )
    weights_df = make_partitioned_df(
        spark, [("a", 1.0), ("b", 0.0), ("unknown", 5.0)], WEIGHTS_SCHEMA
    )
    mix = mixing.solve_mix(mixing.measure(docs_df, F.col("words")), weights_df)
    assert [row.doc_id for row in mix.apply(docs_df, F.col("words")).collect()] == [
        1,
        1,
    ]


def test_word_count_splits_on_ascii_whitespace(spark):
    word_counts = (
        documents(spark, make_edge_case_documents())
        .select("text", mixing.word_count())
        .collect()
    )
    assert all(
        count == len((text or "").encode().split()) for text, count in word_counts
    )


def test_source_mix_handles_empty_input(spark, tmp_path):
    empty_df = make_partitioned_df(spark, [], "doc_id long, source string, text string")
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.source_mix(spark, str(tmp_path)).collect() == []
