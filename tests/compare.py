"""Compare a DataFrame with a DuckDB reference result computed from the same tables."""

from __future__ import annotations

import math
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from airloom.schemas import INPUT_TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each input table (a Parquet file or directory) registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLE_SCHEMAS:
            patterns = [
                f"{data_dir}/{name}.parquet",
                f"{data_dir}/{name}.parquet/*.parquet",
            ]
            files = [
                row[0]
                for row in connection.execute("FROM glob(?)", [patterns]).fetchall()
            ]
            connection.read_parquet(files).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any order, within floating-point tolerance."""
    expected_types = {
        f.name: f.dataType.simpleString() for f in from_arrow_schema(expected.schema)
    }
    assert dict(actual.dtypes) == expected_types
    actual_rows = _sort_rows(actual.toArrow())
    expected_rows = _sort_rows(expected.select(actual.columns))
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=True)
        if not _values_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ:\n{mismatches[0][0]}\n{mismatches[0][1]}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames match, using :func:`assert_same_table`."""
    assert_same_table(actual, expected.toArrow())


def _sort_rows(table: pa.Table) -> list[dict[str, Any]]:
    def sort_key(row: dict[str, Any]) -> tuple[list[str], str]:
        exact_values = [
            str(value) for value in row.values() if not isinstance(value, float | list)
        ]
        return exact_values, str(row)

    return sorted(table.to_pylist(), key=sort_key)


def _values_match(one: Any, other: Any) -> bool:
    match one, other:
        case float(), float():
            both_nan = math.isnan(one) and math.isnan(other)
            return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
        case list(), list():
            return len(one) == len(other) and all(map(_values_match, one, other))
        case dict(), dict():
            return one.keys() == other.keys() and all(
                _values_match(one[key], other[key]) for key in one
            )
    return one == other
