"""Toxicity scores from class-conditional Kneser-Ney language models.

A text's raw score is based on its length-normalised log-likelihood ratio between the toxic and
non-toxic models. Platt scaling calibrates the raw score into a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.llm import kneser_ney
from airloom.llm.arrays import Batches, rebatch_by_size
from airloom.llm.rows import map_texts, to_utf8_bytes
from airloom.operators.ranking import first_row_per_key
from airloom.session import cached

THRESHOLD = 0.5

# Calibration uses out-of-fold scores, so each text is scored by models not trained on it.
_NUM_FOLDS = 3
_COUNT_COLUMNS = [
    f"fold{fold}_class{label}" for fold in range(_NUM_FOLDS) for label in (0, 1)
]
_COUNT_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram log ratios between the two language models, with the Platt scaling parameters."""

    ratios: pd.Series
    slope: float
    intercept: float

    def probability(self, text: bytes) -> float:
        """Return the probability that a text is toxic. A text with no words scores as non-toxic."""
        return float(
            _logistic(
                self.slope * _compute_raw_score(text, self.ratios) + self.intercept
            )
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = 20_000,
    max_ngrams: int = 500_000,
    min_evidence: float = 15.0,
    min_log_ratio: float = 2.0,
) -> ToxicityModel:
    """Train on the ``docs`` (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Uses at most ``max_examples_per_class`` labels per class, sampled by a hash of the id, and the
    ``max_ngrams`` most frequent n-grams. These two limits bound all broadcast and collected data.
    For the other options, see :func:`kneser_ney.compute_log_ratios`.

    Label rows containing a null are ignored. Texts are deduplicated, and conflicting labels resolve
    to toxic. If there are no toxic examples, the model scores every text 0.
    """
    valid_labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    with cached(valid_labels), cached(
        _build_examples(docs, valid_labels, max_examples_per_class)
    ) as examples:
        class_sizes = dict(valid_labels.groupBy("toxic").count().collect())
        ngrams, counts = _compute_document_frequencies(examples, max_ngrams)
        total_counts = counts.sum(axis=1)
        ratios, *out_of_fold_ratios = (
            kneser_ney.compute_log_ratios(
                ngrams, total_counts - held_out, min_evidence, min_log_ratio
            )
            for held_out in [0, *counts.swapaxes(0, 1)]
        )
        raw_scores, toxic = _compute_out_of_fold_scores(examples, out_of_fold_ratios)
    if not toxic.any():
        return ToxicityModel(ratios, 0.0, -np.inf)
    class_weights = [
        max(1, class_sizes.get(label, 0) / max_examples_per_class) for label in (0, 1)
    ]
    return ToxicityModel(
        ratios, *_fit_platt_scaling(raw_scores, toxic, np.take(class_weights, toxic))
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1) and ``predicted`` (1 if ``score`` >= 0.5).

    Each score depends only on the row's full ``text``, so duplicate rows get the same score and
    other columns have no effect. Null is treated as empty text.
    """
    scored = docs.withColumn("score", map_texts(model.probability, "text", "double"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that :func:`score` predicts to be toxic, leaving the rest unchanged."""
    return docs.where(map_texts(model.probability, "text", "double") < THRESHOLD)


def _compute_raw_score(text: bytes, ratios: pd.Series) -> float:
    """Return the square root of the mean log ratio, or 0 if it is negative.

    The square root keeps extremely toxic texts from flattening the calibration curve.
    """
    return math.sqrt(max(kneser_ney.mean_log_ratio(text, ratios), 0.0))


def _build_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample labels from each class and return the distinct texts with their class and fold."""
    non_toxic, toxic = (
        labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(F.broadcast(non_toxic.union(toxic)), "doc_id")
        .select(to_utf8_bytes("text").alias("text"), "toxic")
        .withColumns({"digest": F.xxhash64("text"), "ordinary": 1 - F.col("toxic")})
    )
    deduplicated = first_row_per_key(labelled, ["digest"], ["ordinary"])
    return deduplicated.select(
        "text", "toxic", F.pmod("digest", F.lit(_NUM_FOLDS)).alias("fold")
    )


def _compute_document_frequencies(
    examples: DataFrame, max_ngrams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent n-grams and their document frequencies by n-gram, fold and class.

    Counting documents rather than occurrences keeps one long text from dominating an n-gram.
    """
    schema = ", ".join(f"{name} long" for name in ["ngram", *_COUNT_COLUMNS])
    table = (
        examples.mapInArrow(_count_ngrams, schema)
        .groupBy("ngram")
        .agg(*[F.sum(name).cast("int").alias(name) for name in _COUNT_COLUMNS])
        .orderBy(sum(map(F.col, _COUNT_COLUMNS)).desc(), "ngram")
        .limit(max_ngrams)
        # Merge per-task candidates on an executor, so the driver collects only the top n-grams.
        .coalesce(1)
        .toArrow()
    )
    counts = np.column_stack([table[name] for name in _COUNT_COLUMNS])
    return table["ngram"].to_numpy().view(np.uint64), counts.reshape(
        len(table), _NUM_FOLDS, 2
    )


def _count_ngrams(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text", _COUNT_BATCH_BYTES):
        ngrams_by_text = [
            pd.unique(np.concatenate(list(kneser_ney.iter_ngrams(text))))
            for text in batch["text"].to_pylist()
        ]
        ngram_idx, ngrams = pd.factorize(np.concatenate(ngrams_by_text))
        column_idx = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        flat_idx = (
            np.repeat(column_idx, list(map(len, ngrams_by_text))) * len(ngrams)
            + ngram_idx
        )
        counts = np.bincount(flat_idx, minlength=len(_COUNT_COLUMNS) * len(ngrams))
        columns = np.split(counts, len(_COUNT_COLUMNS))
        yield pa.record_batch(
            [ngrams.view(np.int64), *columns], ["ngram", *_COUNT_COLUMNS]
        )


def _compute_out_of_fold_scores(
    examples: DataFrame, out_of_fold_ratios: list[pd.Series]
) -> tuple[np.ndarray, np.ndarray]:
    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            raw_scores = [
                _compute_raw_score(text.as_py(), out_of_fold_ratios[fold.as_py()])
                for text, fold in zip(batch["text"], batch["fold"], strict=True)
            ]
            yield pa.record_batch(
                {"evidence": np.array(raw_scores), "toxic": batch["toxic"]}
            )

    table = examples.mapInArrow(score_batches, "evidence double, toxic int").toArrow()
    return table["evidence"].to_numpy(), table["toxic"].to_numpy()


def _fit_platt_scaling(
    raw_scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, using smoothed targets to keep them finite."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.column_stack([raw_scores, np.ones_like(raw_scores)])

    def log_loss(params: np.ndarray) -> float:
        logits = features @ params
        return np.average(np.logaddexp(0, logits) - targets * logits, weights=weights)

    params = np.zeros(2)
    while True:
        probs = _logistic(features @ params)
        hessian = features.T * (weights * probs * (1 - probs)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (weights * (targets - probs)))[0]
        next_params = min(
            (params + step / 2**halvings for halvings in range(12)), key=log_loss
        )
        if log_loss(params) - log_loss(next_params) < 1e-10:
            return float(next_params[0]), float(next_params[1])
        params = next_params


def _logistic(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
