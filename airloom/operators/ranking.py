"""Select the first, last or top N rows per key.

Spark plans these as a window group limit on both sides of the shuffle. Each input task emits
only its own top rows per key, so hot keys and duplicates are reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK_COLUMN = "_rank"


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def newest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the latest ``n`` rows per key by ``order``; ``recency`` is 1 for the latest."""
    return top_n_per_key(rows, keys, [F.desc(name) for name in order], n, "recency")


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the entire row that sorts last by ``order``."""
    return top_n_per_key(
        rows, keys, [F.desc(name) for name in order], 1, _RANK_COLUMN
    ).drop(_RANK_COLUMN)


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire row that sorts first by ``order``."""
    return top_n_per_key(
        rows, keys, [F.asc(name) for name in order], 1, _RANK_COLUMN
    ).drop(_RANK_COLUMN)
