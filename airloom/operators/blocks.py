"""Range-partition the rows of hot keys into contiguous blocks using sampled boundaries."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from airloom.functions.clock import ISO_TEXT_OPTIONS
from airloom.operators import skew

BLOCK_COLUMN = "_block"
_UNSPLIT_BLOCK = -1


@dataclass(frozen=True)
class BlockBoundaries:
    """Up to ``skew.MAX_BLOCKS`` boundaries, each marking the start of a new block of a hot key.

    They are literals in the query plan, so block assignment is deterministic across task retries.
    """

    keys: Sequence[str]
    positions: Column
    count: int
    is_hot: Column

    @classmethod
    def sampled_from(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> BlockBoundaries | None:
        """Compute boundaries from a sample of ``df``, or return None if no key needs splitting."""
        sample = skew.sample_hot_keys(df, keys, order_by)
        if sample is None:
            return None
        rank = F.row_number().over(
            Window.partitionBy(skew.KEY_HASH_COLUMN).orderBy(*order_by)
        )
        boundaries = (
            sample.withColumn("_rank", rank)
            .filter(F.col("_rank") % skew.SAMPLES_PER_BLOCK == 0)
            .select(skew.KEY_HASH_COLUMN, *order_by)
            .orderBy(skew.KEY_HASH_COLUMN, *order_by)
            .limit(skew.MAX_BLOCKS)
        )
        json_df = boundaries.select(F.to_json(F.struct("*"), ISO_TEXT_OPTIONS))
        json_strings = [row[0] for row in json_df.collect()]
        if not json_strings:
            return None
        positions = F.from_json(
            F.lit(f"[{','.join(json_strings)}]"),
            ArrayType(boundaries.schema),
            ISO_TEXT_OPTIONS,
        )
        hot_key_hashes = sorted(
            {json.loads(text)[skew.KEY_HASH_COLUMN] for text in json_strings}
        )
        return cls(
            keys, positions, len(json_strings), skew.key_hash(keys).isin(hot_key_hashes)
        )

    def assign(self, df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
        """Add ``BLOCK_COLUMN``: increasing with ``order_by`` for hot keys, constant for others.

        Uses a binary search with one projection per step so that Spark can compile it. Filter on
        :attr:`is_hot`, never on the block column, or Spark inlines all steps into one expression.
        """
        block = F.col(BLOCK_COLUMN)
        df = df.withColumns(
            {
                "_position": F.struct(skew.key_hash(self.keys), *order_by),
                BLOCK_COLUMN: F.when(self.is_hot, 0).otherwise(_UNSPLIT_BLOCK),
            }
        )
        for bit in reversed(range(self.count.bit_length())):
            candidate = block + (1 << bit)
            reached_boundary = (block != _UNSPLIT_BLOCK) & (
                F.get(self.positions, candidate - 1) <= F.col("_position")
            )
            df = df.withColumn(
                BLOCK_COLUMN, F.when(reached_boundary, candidate).otherwise(block)
            )
        return df.drop("_position")
