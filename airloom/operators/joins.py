"""A salted lookup join for skewed keys, and null-safe semi and anti joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.operators import skew
from airloom.operators.frames import create_literal_df

_SALT_COLUMN = "_salt"
_SALT_COUNT_COLUMN = "_salts"


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which can be any size and has one row per join key.

    Each hot key gets one salt per block of its rows, and only hot keys are replicated in
    ``lookup_df``. The salt is a hash of ``spread_by``, so it is deterministic across task retries.
    Pass ``sample_from`` to sample a cheaper DataFrame that has the same hot keys.
    """
    salt_counts = _compute_salt_counts(
        df if sample_from is None else sample_from, join_keys
    )
    if salt_counts is None:
        return df.join(lookup_df, list(join_keys), "left")

    def with_salt_count(side: DataFrame) -> DataFrame:
        hashed = side.select("*", skew.key_hash(join_keys))
        return (
            hashed.join(salt_counts, skew.KEY_HASH_COLUMN, "left")
            .fillna({_SALT_COUNT_COLUMN: 1})
            .drop(skew.KEY_HASH_COLUMN)
        )

    salted = with_salt_count(df).withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(spread_by), F.col(_SALT_COUNT_COLUMN))
    )
    replicated = with_salt_count(lookup_df).withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.col(_SALT_COUNT_COLUMN) - 1))
    )
    return (
        salted.drop(_SALT_COUNT_COLUMN)
        .join(replicated.drop(_SALT_COUNT_COLUMN), [*join_keys, _SALT_COLUMN], "left")
        .drop(_SALT_COLUMN)
    )


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``left`` with a null-safe match in ``right`` on ``join_keys``."""
    return _null_safe_join(left, right, join_keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``left`` with no null-safe match in ``right`` on ``join_keys``."""
    return _null_safe_join(left, right, join_keys, "left_anti")


def _null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    key_struct = F.struct(*join_keys)
    return left.join(
        right.select(key_struct.alias("_other")), key_struct == F.col("_other"), how
    )


def _compute_salt_counts(df: DataFrame, join_keys: Sequence[str]) -> DataFrame | None:
    """Return a broadcast (key hash, salt count) table of up to ``MAX_BLOCKS`` hot keys, if any."""
    sample = skew.sample_hot_keys(df, join_keys)
    if sample is None:
        return None
    salt_counts = sample.groupBy(skew.KEY_HASH_COLUMN).agg(
        F.ceil(F.count("*") / skew.SAMPLES_PER_BLOCK).alias(_SALT_COUNT_COLUMN)
    )
    hottest_keys = (
        salt_counts.orderBy(F.desc(_SALT_COUNT_COLUMN)).limit(skew.MAX_BLOCKS).collect()
    )
    if not hottest_keys:
        return None
    return F.broadcast(
        create_literal_df(
            df.sparkSession, [row.asDict() for row in hottest_keys], salt_counts.schema
        )
    )
