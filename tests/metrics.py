"""Helpers for reading Spark SQL metrics from an executed plan."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame) -> Iterator[int]:
    """Execute ``df`` and yield the number of records written by each shuffle in its plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
