"""Resample sources to target weights by entropy balancing, using only DataFrame operations.

Each document gets a sampling rate: its expected number of copies in the mix. Entropy balancing
(Hainmueller, 2012) chooses the rates closest to 1 in relative entropy, subject to a target word
count per source and a cap on the rate. The solution is an exponential tilt,

    rate = min(cap, exp(tilt * size))

with one ``tilt`` per source: the Lagrange multiplier of its constraint, found by Newton's method
on the convex dual. The rates are then rounded to integer copy counts.

Sources are never collected to the driver, so there is no limit on their number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from airloom.llm.rows import pack_rows, unpack_rows
from airloom.operators.joins import salted_left_join
from airloom.operators.ordered import SkewAwareWindow, MergeableAggregate, WindowFrame
from airloom.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Relative tolerance on a source's expected word count. Half a word of error is always allowed.
_TOLERANCE = 1e-4
# After this many steps, unsolved sources fall back to bisection, which always converges.
_NEWTON_STEPS = 16
_DRAW_BINS = 256


@dataclass(frozen=True)
class Mix:
    """A solved mix. A document's copy count depends only on itself and its row in ``sources``."""

    sources: DataFrame
    sizes: DataFrame
    max_copies: int
    seed: int

    def decide(self, docs: DataFrame, size: Column) -> DataFrame:
        """Add or replace the ``source_size``, ``target``, ``rate`` and ``copies`` columns."""
        return unpack_rows(
            self._decided(docs, size), "source_size", "target", "rate", "copies"
        )

    def apply(self, docs: DataFrame, size: Column) -> DataFrame:
        """Return the resampled corpus, emitting each row unchanged once per copy."""
        repeats = F.explode(F.array_repeat(F.lit(0), "copies"))
        return unpack_rows(self._decided(docs, size).withColumn("repeat", repeats))

    def _decided(self, docs: DataFrame, size: Column) -> DataFrame:
        packed = pack_rows(
            docs,
            key=_null_safe_source_key(),
            doc_id=F.col("doc_id"),
            size=_non_negative_size(size),
        )
        rates = _with_sampling_rates(
            packed, self.sources, self.sizes, self.max_copies, self.seed
        )
        round_up = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False))
        return rates.withColumn(
            "copies", F.floor("rate").cast("int") + round_up.cast("int")
        )


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def measure(docs: DataFrame, size: Column) -> DataFrame:
    """Materialize each row's doc_id, source and ``size`` to avoid rescanning the text."""
    return materialize(
        docs.select("doc_id", "source", _non_negative_size(size).alias("size")), "sizes"
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""
    sources = (
        docs.select("source").distinct().withColumn("unnamed", F.col("source").isNull())
    )
    ranked = _with_running_sums(
        sources, ["unnamed", "source"], rank=MergeableAggregate.sum(F.lit(1))
    )
    index = F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, weights))), index).alias("weight")
    )


def solve_mix(
    sizes: DataFrame,
    weights: DataFrame,
    max_copies: int = 3,
    share: float = 1.0,
    seed: int = 0,
) -> Mix:
    """Solve the mix for the output of :func:`measure` and ``weights`` (source, weight).

    A budget of ``share`` times the total word count is allocated to sources by weight. Each target
    is capped at ``max_copies`` times the source's size, and the excess is redistributed by weight.
    A source's sampled size is within about half a document of its target, and the result is
    deterministic for a given ``seed``.

    Null is treated as a regular source. Sources without a positive weight get no words. Documents
    with no words use no budget and are kept once. Rows with the same source, size and id (or null
    id) are counted separately but rounded identically. Empty input produces an empty mix.
    """
    sizes = sizes.select(_null_safe_source_key().alias("key"), "doc_id", "size")
    histogram = materialize(
        sizes.groupBy("key", "size").agg(F.sum("size").alias("words")), "sizes"
    )
    tilts = _solve_tilts(
        histogram, _allocate_targets(histogram, weights, max_copies, share), max_copies
    )
    cutoffs = _find_draw_cutoffs(
        _with_sampling_rates(sizes, tilts, sizes, max_copies, seed), sizes
    )
    return Mix(
        materialize(tilts.join(cutoffs, "key", "left"), "mix"), sizes, max_copies, seed
    )


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct("source")


def _non_negative_size(size: Column) -> Column:
    return F.greatest(size.cast("long"), F.lit(0))


def _with_running_sums(
    df: DataFrame, order_by: Sequence[str], **sums: MergeableAggregate
) -> DataFrame:
    """Add global running sums, scaling the number of tasks with the table size."""
    df = df.withColumn("everything", F.lit(0))
    return SkewAwareWindow.sampled_from(df, ["everything"], order_by).running(
        df, **sums
    )


def _allocate_targets(
    histogram: DataFrame, weights: DataFrame, cap: int, share: float
) -> DataFrame:
    """Allocate targets by water-filling: ``min(cap * size, level * weight)`` for a shared level."""
    weight = F.col("weight")
    capacity = cap * F.col("source_size")
    key_weights = weights.groupBy(_null_safe_source_key().alias("key")).agg(
        F.max(weight).alias("weight")
    )
    sources = materialize(
        histogram.groupBy("key")
        .agg(F.sum("words").alias("source_size"))
        .join(key_weights, "key", "left")
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0))),
        "sources",
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    # Assuming any set of sources is saturated gives a lower bound on the level, so take the max.
    weighted = sources.filter(weight > 0).withColumn("full_at", capacity / weight)
    level = (
        _with_running_sums(
            weighted,
            ["full_at", "key"],
            filled=MergeableAggregate.sum(capacity, WindowFrame.BEFORE),
            later_weight=MergeableAggregate.sum(weight, WindowFrame.AFTER),
        )
        .fillna(0, ["filled", "later_weight"])
        .agg(F.max((budget - F.col("filled")) / (weight + F.col("later_weight"))))
        .first()[0]
    )
    target = F.least(capacity.cast("double"), weight * (level or 0.0))
    return sources.select("key", "source_size", target.alias("target"))


def _sampling_rate(cap: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    return (
        F.when(F.col("size") == 0, 1.0)
        .when(exponent >= math.log(cap), float(cap))
        .otherwise(F.exp(exponent))
    )


def _solve_tilts(histogram: DataFrame, targets: DataFrame, cap: int) -> DataFrame:
    """Solve for each source's ``tilt`` using Newton's method with a bisection fallback.

    One aggregation per step computes the dual's gradient and Hessian. Sources are disjoint, so the
    Hessian is diagonal. Steps use the log of the expected word count, which is nearly linear in
    the tilt, and stay within an interval that brackets the solution.
    """
    tilt = F.col("tilt")
    target = F.col("target")
    expected = F.col("expected")
    # This is the exact solution if every document has one word. Longer ones move it towards 0.
    tilt_bound = F.coalesce(
        F.log(F.try_divide(target, "source_size")), F.lit(-math.inf)
    )
    saturated = target >= cap * F.col("source_size")
    state = targets.withColumns(
        {
            "tilt": F.when(saturated, math.log(cap))
            .when(target == 0, tilt_bound)
            .otherwise(0.0),
            "low": F.least(tilt_bound, F.lit(0.0)),
            "high": F.greatest(tilt_bound, F.lit(0.0)),
        }
    )
    expected_words = F.col("words") * _sampling_rate(cap)
    curvature = F.when(_sampling_rate(cap) < cap, expected_words * F.col("size"))
    converged = F.abs(expected - target) <= F.greatest(_TOLERANCE * target, F.lit(0.5))
    low = F.when(expected < target, tilt).otherwise(F.col("low"))
    high = F.when(expected > target, tilt).otherwise(F.col("high"))
    newton = tilt + F.try_divide(
        (F.log(target) - F.log(expected)) * expected, "hessian"
    )
    for step in count():
        use_newton = (low < newton) & (newton < high) & F.lit(step < _NEWTON_STEPS)
        next_tilt = (
            F.when(converged, tilt).when(use_newton, newton).otherwise((low + high) / 2)
        )
        progress = Observation()
        state = materialize(
            histogram.join(state, "key")
            .groupBy(*state.columns)
            .agg(
                F.sum(expected_words).alias("expected"),
                F.sum(curvature).alias("hessian"),
            )
            .observe(progress, F.count_if(~converged).alias("unsolved"))
            .withColumns({"tilt": next_tilt, "low": low, "high": high})
            .select(*state.columns),
            "tilts",
        )
        if not progress.get["unsolved"]:
            return state.drop("low", "high")


def _with_sampling_rates(
    df: DataFrame, sources: DataFrame, sizes: DataFrame, cap: int, seed: int
) -> DataFrame:
    """Join the source columns and add ``rate``, plus a ``draw`` for non-integer rates.

    Draws are Pareto ranks (Rosén, 1997) scaled to [0, 1]. Giving an extra copy to the documents
    with the smallest draws rounds each rate up with a probability close to its fractional part.
    """
    fraction = F.col("rate") - F.floor("rate")
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 12) + 0.5
    ) / 2**52
    odds_numer = uniform * (1 - fraction)
    odds_denom = fraction * (1 - uniform)
    return (
        salted_left_join(df, sources, ["key"], "doc_id", sizes)
        .withColumn("rate", _sampling_rate(cap))
        .withColumn(
            "draw", F.when(fraction > 0, odds_numer / (odds_numer + odds_denom))
        )
    )


def _find_draw_cutoffs(rates: DataFrame, sizes: DataFrame) -> DataFrame:
    """Find the draw cutoff for extra copies that brings each source closest to its target.

    Per-bin totals locate the bin containing the cutoff, so only that bin's documents are sorted.
    """
    words = F.col("words")
    running_total = F.col("through")
    deficit = F.col("missing")
    binned = rates.withColumn("bin", F.floor(F.col("draw") * _DRAW_BINS))
    source_window = Window.partitionBy("key")
    cutoff_bins = materialize(
        binned.groupBy("key", "target", "bin")
        .agg(
            F.sum("size").alias("words"),
            F.sum(F.floor("rate") * F.col("size")).alias("certain"),
        )
        .withColumn("missing", F.col("target") - F.sum("certain").over(source_window))
        .filter(F.col("bin").isNotNull())
        .withColumn(
            "missing", deficit + words - F.sum(words).over(source_window.orderBy("bin"))
        )
        .filter(deficit > 0)
        .groupBy("key")
        .agg(F.max("bin").alias("open_bin"), F.min(deficit).alias("missing")),
        "bins",
    )
    candidates = materialize(
        salted_left_join(binned, cutoff_bins, ["key"], "doc_id", sizes)
        .filter(F.col("bin") == F.col("open_bin"))
        .groupBy("key", "open_bin", "missing", "draw")
        .agg(F.sum("size").alias("words")),
        "draws",
    )
    draw_window = SkewAwareWindow.sampled_from(candidates, ["key"], ["draw"])
    accepted_draw = F.when(running_total - words / 2 < deficit, F.col("draw"))
    fallback_cutoff = F.col("open_bin") / _DRAW_BINS - 2**-53
    return (
        draw_window.running(candidates, through=MergeableAggregate.sum(words))
        .groupBy("key")
        .agg(F.max(F.coalesce(accepted_draw, fallback_cutoff)).alias("last_draw"))
    )
