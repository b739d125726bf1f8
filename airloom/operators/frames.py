"""Small helpers for building DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that must be evaluated only once per row, such as a parsed document.

    Spark inlines projected expressions into downstream filters, but not generator output.
    """
    return df.select("*", F.inline(F.array(F.struct(*named(columns)))))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.range(1).select().limit(0).to(schema.toNullable())


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small, single-partition metadata DataFrame without starting Python workers."""
    rows = F.from_json(F.lit(json.dumps(list(records))), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(F.inline(rows))
