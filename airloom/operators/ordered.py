"""Exact window functions over ordered keys, parallelized even within a single hot key.

``Window.partitionBy("city")`` sorts a whole city in one task. :class:`SkewAwareWindow` instead
splits each hot key into consecutive blocks, evaluates the window per block, and merges in a small
summary of the other blocks. Without hot keys, it falls back to a plain single-shuffle window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airloom.operators.blocks import BLOCK_COLUMN, BlockBoundaries
from airloom.operators.frames import named
from airloom.operators.ranking import newest


class WindowFrame(Enum):
    """The rows of a key to aggregate, relative to the current row."""

    BEFORE = auto()
    THROUGH = auto()
    AFTER = auto()
    WHOLE = auto()

    def window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window spec. Frames never shrink, so Spark evaluates them in linear time."""
        direction = F.desc if self is WindowFrame.AFTER else F.asc
        end = {
            WindowFrame.THROUGH: Window.currentRow,
            WindowFrame.WHOLE: Window.unboundedFollowing,
        }.get(self, -1)
        ordered_window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return ordered_window.rowsBetween(Window.unboundedPreceding, end)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    span: WindowFrame

    @classmethod
    def sum(
        cls, value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
    ) -> MergeableAggregate:
        """Sum the non-null values. The result is null if there are none."""
        return cls(
            F.sum,
            lambda left, right: F.coalesce(left + right, left, right),
            value,
            frame,
        )

    @classmethod
    def max(
        cls, value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
    ) -> MergeableAggregate:
        """Take the maximum non-null value: the latest, for structs that start with a timestamp."""
        return cls(F.max, F.greatest, value, frame)


@dataclass(frozen=True)
class SkewAwareWindow:
    """An ascending window over non-null keys, with optional boundaries for splitting hot keys."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: BlockBoundaries | None = None

    @classmethod
    def sampled_from(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SkewAwareWindow:
        """Sample block boundaries from ``df``, which only needs to resemble the windowed data."""
        return cls(keys, order, BlockBoundaries.sampled_from(df, keys, order))

    def running(self, df: DataFrame, **aggregates: MergeableAggregate) -> DataFrame:
        """Add one column for each aggregate."""
        block_columns = {
            name: agg.aggregate(agg.value).over(
                agg.span.window(self._block_keys, self.order)
            )
            for name, agg in aggregates.items()
        }
        return self._across_blocks(self._blocked(df), block_columns, aggregates)

    def looking_back(
        self,
        df: DataFrame,
        value: str,
        lookback_rows: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add window columns that depend only on ``value`` in the previous ``lookback_rows`` rows."""
        if self.cuts is None:
            return df.withColumns(build_columns(self._in_block))
        blocked_df = self._blocked(df)
        overlap_df = self._lead_ins(blocked_df, value, lookback_rows).withColumn(
            "_lead_in", F.lit(True)
        )
        return (
            blocked_df.unionByName(overlap_df, allowMissingColumns=True)
            .withColumns(build_columns(self._in_block))
            .filter(F.col("_lead_in").isNull())
            .drop(BLOCK_COLUMN, "_lead_in")
        )

    def as_of(self, df: DataFrame, value: str, **offsets: int) -> DataFrame:
        """For each positive offset, add the last non-null ``value`` at least that far back.

        Requires a single integer order column. Each result is a struct of that column and the value.
        """
        (order_column,) = self.order
        has_value = F.col(value).isNotNull()
        observation = F.when(has_value, F.struct(order_column, value))
        block_columns = {
            name: F.last(observation, ignorenulls=True).over(
                self._in_block.rangeBetween(Window.unboundedPreceding, -offset)
            )
            for name, offset in offsets.items()
        }
        if self.cuts is None:
            return df.withColumns(block_columns)
        # For each offset, replicate a hot key's value to the first block that can look it up.
        shift = F.col("_shift")
        shifts = F.when(self.cuts.is_hot & has_value, F.lit([0, *offsets.values()]))
        replicated_df = df.withColumn("_shift", F.explode(shifts.otherwise(F.lit([0]))))
        aggregates = {
            name: MergeableAggregate.max(F.when(shift == offset, observation))
            for name, offset in offsets.items()
        }
        blocked_df = self.cuts.assign(replicated_df, [F.col(order_column) + shift])
        return (
            self._across_blocks(blocked_df, block_columns, aggregates)
            .filter(shift == 0)
            .drop("_shift")
        )

    def streaks(self, df: DataFrame, value: str, min_length: int) -> DataFrame:
        """Find streaks of at least ``min_length`` consecutive rows with the same non-null ``value``.

        Requires a single order column that is unique per key. Returns each streak's key, value,
        ``first`` and ``last`` position, and ``length``.
        """
        (order_column,) = self.order

        def equals_previous(window: WindowSpec) -> Column:
            return F.col(value).eqNullSafe(F.lag(value).over(window))

        boundary_flags = {
            "_changes": ~equals_previous(self._in_block),
            "_opens": F.lag(order_column).over(self._in_block).isNull(),
            "_closes": F.lead(order_column).over(self._in_block).isNull(),
        }
        cumulative_window = WindowFrame.THROUGH.window(self._block_keys, self.order)
        segments_df = (
            self._blocked(df)
            .withColumns(boundary_flags)
            .withColumn(
                "first",
                F.max(F.when(F.col("_changes"), F.col(order_column))).over(
                    cumulative_window
                ),
            )
            .groupBy(*self._block_keys, "first", value)
            .agg(
                F.max(order_column).alias("last"),
                F.count("*").alias("length"),
                *[F.bool_or(flag).alias(flag) for flag in ("_opens", "_closes")],
            )
        )
        # Only a block's first and last segments can continue in another, so only they need merging.
        is_boundary = F.col("_opens") | F.col("_closes")
        meets_min_length = F.col("length") >= min_length
        merge_window = Window.partitionBy(
            *self.keys, F.when(~is_boundary, F.col("first"))
        ).orderBy("first")
        return (
            segments_df.filter(is_boundary | meets_min_length)
            .withColumn(
                "_start",
                F.when(
                    ~(F.col("_opens") & equals_previous(merge_window)), F.col("first")
                ),
            )
            .withColumn("first", F.max("_start").over(merge_window))
            .groupBy(*self.keys, value, "first")
            .agg(F.max("last").alias("last"), F.sum("length").alias("length"))
            .filter(meets_min_length)
        )

    @property
    def _block_keys(self) -> list[str]:
        return [*self.keys, BLOCK_COLUMN] if self.cuts else list(self.keys)

    @property
    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(*self._block_keys).orderBy(*self.order)

    def _blocked(self, df: DataFrame) -> DataFrame:
        return self.cuts.assign(df, self.order) if self.cuts else df

    def _across_blocks(
        self,
        blocked_df: DataFrame,
        block_columns: dict[str, Column],
        aggregates: Mapping[str, MergeableAggregate],
    ) -> DataFrame:
        """Add ``block_columns``, merged with the partial aggregates of the key's other blocks."""
        windowed_df = blocked_df.withColumns(block_columns)
        if self.cuts is None:
            return windowed_df
        block_totals = {}
        cross_block_totals = {}
        merged_columns = {}
        for name, agg in aggregates.items():
            frame = WindowFrame.BEFORE if agg.span is WindowFrame.THROUGH else agg.span
            block_frames = (
                [WindowFrame.BEFORE, WindowFrame.AFTER]
                if frame is WindowFrame.WHOLE
                else [frame]
            )
            partials = [
                agg.aggregate(name).over(f.window(self.keys, [BLOCK_COLUMN]))
                for f in block_frames
            ]
            block_totals[name] = agg.aggregate(agg.value)
            cross_block_totals[name] = (
                agg.combine(*partials) if frame is WindowFrame.WHOLE else partials[0]
            )
            merged_columns[name] = agg.combine(F.col(name), F.col("_carried")[name])
        # Safe to broadcast: one row per hot-key block, so at most 2 * MAX_BLOCKS rows.
        summaries_df = (
            blocked_df.filter(self.cuts.is_hot)
            .groupBy(*self._block_keys)
            .agg(*named(block_totals))
            .select(
                *self._block_keys,
                F.struct(*named(cross_block_totals)).alias("_carried"),
            )
        )
        return (
            windowed_df.join(F.broadcast(summaries_df), self._block_keys, "left")
            .withColumns(merged_columns)
            .select(*windowed_df.drop(BLOCK_COLUMN).columns)
        )

    def _lead_ins(
        self, blocked_df: DataFrame, value: str, lookback_rows: int
    ) -> DataFrame:
        """Copy the ``lookback_rows`` rows preceding each block and assign them to that block."""
        tails_df = (
            newest(
                blocked_df.filter(self.cuts.is_hot),
                self._block_keys,
                self.order,
                lookback_rows,
            )
            .groupBy(*self._block_keys)
            .agg(F.collect_list(F.struct(*self.order, value)).alias("_tail"))
        )
        # A block may be short but is never empty, so `lookback_rows` preceding blocks are enough.
        lookback_window = (
            Window.partitionBy(*self.keys)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(-lookback_rows, -1)
        )
        newest_first = F.sort_array(
            F.flatten(F.collect_list("_tail").over(lookback_window)), asc=False
        )
        return tails_df.withColumn(
            "_tail", F.slice(newest_first, 1, lookback_rows)
        ).select(*self._block_keys, F.inline("_tail"))
