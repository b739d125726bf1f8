"""Tests that the shared DataFrame comparison detects value, row count and type mismatches."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.samples import make_df

SCHEMA = "id long, value double, series array<double>"
ROW = {"id": 1, "value": 0.3, "series": [1.0, None]}


def test_ignores_row_order_and_floating_point_error(spark):
    approximate_rows = [{"id": 2}, {**ROW, "value": 0.1 + 0.2}]
    assert_same_rows(
        make_df(spark, approximate_rows, SCHEMA),
        make_df(spark, [ROW, {"id": 2}], SCHEMA),
    )


@pytest.mark.parametrize(
    ("rows", "schema"),
    [
        ([{**ROW, "value": 0.3001}], SCHEMA),
        ([{**ROW, "value": None}], SCHEMA),
        ([{**ROW, "series": [None, 1.0]}], SCHEMA),
        ([ROW, ROW], SCHEMA),
        ([ROW], SCHEMA.replace("long", "int")),
    ],
)
def test_detects_value_row_count_and_type_mismatches(spark, rows, schema):
    with pytest.raises(AssertionError):
        assert_same_rows(make_df(spark, rows, schema), make_df(spark, [ROW], SCHEMA))
