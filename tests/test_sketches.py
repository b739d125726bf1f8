"""Test that approximate aggregates stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from airloom.monitoring import queries
from airloom.sql_statements import with_shared_ctes
from tests.compare import run_sql
from tests.samples import collect_records


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, awkward_dir, data_root):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    statement = """SELECT city, date_trunc('month', ts)::DATE AS month_start,
        list(aqi ORDER BY aqi) AS ordered FROM _readings WHERE aqi IS NOT NULL GROUP BY ALL"""
    exact = run_sql(with_shared_ctes(statement), data_dir).to_pylist()
    groups = {(row["city"], row["month_start"]): row["ordered"] for row in exact}
    for row in collect_records(queries.approx_aqi_quantiles(spark, data_dir)):
        values = groups.pop((row["city"], row["month_start"]))
        count = len(values)
        tolerance = 0.01 * len(values) + 1
        assert row["n_readings"] == count
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance
    assert not groups


def test_approx_coverage_is_within_five_percent(spark, data_dir):
    statement = """
        SELECT period, count(*) AS n_rows, count(DISTINCT city) AS approx_cities,
            count(DISTINCT (city, date_trunc('hour', ts))) AS approx_city_hours,
            count(DISTINCT (city, ts)) AS approx_keys
        FROM (
            SELECT *, unnest([strftime(ts, '%Y-%m-%d'), strftime(ts, '%Y-%m'), 'all']) AS period
            FROM readings
        )
        GROUP BY period
        ORDER BY period
    """
    estimates = collect_records(
        queries.approx_store_coverage(spark, data_dir), "period"
    )
    for estimate, exact in zip(
        estimates, run_sql(statement, data_dir).to_pylist(), strict=True
    ):
        for name in ("period", "n_rows"):
            assert estimate.pop(name) == exact.pop(name)
        assert estimate == pytest.approx(exact, rel=0.05, abs=2)
