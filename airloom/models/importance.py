"""Rank the stored features by their importance to a next-hour model."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from airloom import catalog
from airloom.functions.air_quality import clip_aqi
from airloom.functions.clock import hour_number
from airloom.models import training
from airloom.operators.frames import create_literal_df
from airloom.operators.joins import salted_left_join
from airloom.schemas import DOUBLE, INT, STRING, record
from airloom.session import materialize, tuned

MODEL_INPUTS = tuple(
    field.name
    for field in catalog.FEATURE_SCHEMA
    if catalog.get_column_role(field.name) == "feature"
    and isinstance(field.dataType, NumericType)
)
TRAINING_SHARE = 0.75
NUM_TREES = 16
TREE_DEPTH = 6

_RANKING_SCHEMA = record(
    rank=INT, feature=STRING, importance=DOUBLE, mae_increase=DOUBLE
)
_NO_MASKED_FEATURE = ""


def rank_features(feature_rows: DataFrame, folder: str) -> DataFrame:
    """Fit a random forest on a time-based split and compute two feature importance metrics.

    ``importance`` is the feature's share of the variance that the trees explain. ``mae_increase``,
    which determines the ``rank``, is the increase in test MAE when the feature is
    replaced by its training mean.
    """
    examples = materialize(_build_examples(feature_rows), "importance-examples")
    cutoff = examples.agg(F.percentile_approx("hour_number", TRAINING_SHARE)).first()[0]
    train_df = examples.filter(F.col("hour_number") + 1 < F.lit(cutoff))
    test_df = examples.filter(F.col("hour_number") >= F.lit(cutoff))
    means_row = train_df.agg(
        *[F.avg(name).alias(name) for name in MODEL_INPUTS]
    ).first()
    means = {name: means_row[name] or 0.0 for name in MODEL_INPUTS}

    forest = RandomForestRegressor(numTrees=NUM_TREES, maxDepth=TREE_DEPTH, seed=0)
    stages = [training.build_assembler(MODEL_INPUTS), forest]
    model = training.fit_and_save(stages, train_df.fillna(means), folder).stages[-1]

    masked_columns = [
        F.coalesce(F.when(F.col("hidden") != name, F.col(name)), F.lit(mean))
        for name, mean in means.items()
    ]
    ablation_df = test_df.withColumn(
        "hidden", F.explode(F.lit([_NO_MASKED_FEATURE, *MODEL_INPUTS]))
    )
    predictions = model.transform(
        ablation_df.withColumn("features", array_to_vector(F.array(*masked_columns)))
    )
    mae = F.avg(F.abs(F.col("prediction") - F.col("label")))
    with tuned(predictions.sparkSession):
        ablation_mae = dict(predictions.groupBy("hidden").agg(mae).collect())

    importances = dict(
        zip(MODEL_INPUTS, model.featureImportances.toArray(), strict=True)
    )
    ranking = [
        {
            "rank": rank,
            "feature": name,
            "importance": float(importances[name]),
            "mae_increase": ablation_mae[name] - ablation_mae[_NO_MASKED_FEATURE],
        }
        for rank, name in enumerate(
            sorted(MODEL_INPUTS, key=lambda name: -ablation_mae[name]), start=1
        )
    ]
    return create_literal_df(feature_rows.sparkSession, ranking, _RANKING_SCHEMA)


def _build_examples(feature_rows: DataFrame) -> DataFrame:
    """Label each feature row with its city's mean AQI in the next hour."""
    features_df = feature_rows.select(
        "city",
        "timestamp",
        hour_number("timestamp").alias("hour_number"),
        *[F.col(name).cast("double") for name in MODEL_INPUTS],
    )
    labels_df = features_df.groupBy(
        "city", (F.col("hour_number") - 1).alias("hour_number")
    ).agg(clip_aqi(F.avg("aqi")).alias("label"))
    examples = salted_left_join(
        features_df, labels_df, ["hour_number", "city"], spread_by="timestamp"
    )
    return examples.filter(F.col("label").isNotNull())
