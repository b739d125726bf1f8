"""Test that every query with an exact result matches its reference SQL.

Queries run on the sample tables, and on edge-case data with blocks small enough to trigger
hot-key splitting.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from airloom.operators.skew import MIN_BLOCK_ROWS_SETTING
from airloom.queries import discover_queries
from airloom.sql_statements import build_statements
from tests.compare import assert_same_table, run_sql

QUERIES = discover_queries()
STATEMENTS = build_statements()


def compare(spark, data_dir, name):
    expected = run_sql(STATEMENTS[name], data_dir)
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, data_dir), expected)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Yield futures for the selected comparisons, run concurrently since each uses only one core."""
    skew_session = spark.newSession()
    skew_session.conf.set(MIN_BLOCK_ROWS_SETTING, "1")
    inputs = {"sample": (spark, sample_dir), "awkward": (skew_session, awkward_dir)}
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [(case["tables"], case["name"]) for case in selected]
    pool = ThreadPoolExecutor(5)
    yield {
        (tables, name): pool.submit(compare, *inputs[tables], name)
        for tables, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
