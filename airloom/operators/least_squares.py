"""Fit a small linear regression per key using built-in aggregations.

Means and covariances support partial aggregation, so no task needs all the rows of a key. The
small system of normal equations is then solved with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import add, and_, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.operators.frames import named

# Features are treated as collinear if the determinant of their correlation matrix is below this.
_SINGULARITY_TOLERANCE = 1e-12


def fit_per_key(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Regress ``target`` on a small number of ``features`` by ordinary least squares.

    Rows with missing values are dropped. Returns ``n``, ``intercept``, ``slopes`` (a struct with
    a field per feature) and ``rmse`` per key; the last three are null without a unique solution.
    """
    variables = [*features, target]
    pairs = combinations_with_replacement(sorted(variables), 2)
    moments = (
        df.dropna(subset=variables)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            reduce(and_, [F.min(name) < F.max(name) for name in features]).alias(
                "inputs_vary"
            ),
            *[F.avg(name).alias(f"mean:{name}") for name in variables],
            *[F.covar_pop(x, y).alias(f"cov:{x}:{y}") for x, y in pairs],
        )
    )

    def compute_covariance_det(columns: Sequence[str]) -> Column:
        return _determinant(
            [[_covariance(row, column) for column in columns] for row in features]
        )

    covariance_det = compute_covariance_det(features)
    variance_product = reduce(mul, [_covariance(name, name) for name in features])
    cramer_slopes = {
        name: compute_covariance_det(
            [target if feature == name else feature for feature in features]
        )
        / covariance_det
        for name in features
    }
    has_unique_solution = F.col("inputs_vary") & (
        covariance_det > _SINGULARITY_TOLERANCE * variance_product
    )
    fitted = moments.withColumn(
        "slopes", F.when(has_unique_solution, F.struct(*named(cramer_slopes)))
    )

    slopes = F.col("slopes")
    mean_offset = reduce(
        add, [slopes[name] * F.col(f"mean:{name}") for name in features]
    )
    explained_variance = reduce(
        add, [slopes[name] * _covariance(name, target) for name in features]
    )
    residual_variance = _covariance(target, target) - explained_variance
    return fitted.select(
        *keys,
        "n",
        (F.col(f"mean:{target}") - mean_offset).alias("intercept"),
        "slopes",
        F.sqrt(F.when(residual_variance < 0, 0.0).otherwise(residual_variance)).alias(
            "rmse"
        ),
    )


def _covariance(x: str, y: str) -> Column:
    return F.col(f"cov:{min(x, y)}:{max(x, y)}")


def _determinant(matrix: list[list[Column]]) -> Column:
    first_row, *remaining_rows = matrix
    if not remaining_rows:
        return first_row[0]
    terms = []
    for col_index, value in enumerate(first_row):
        minor = _determinant(
            [row[:col_index] + row[col_index + 1 :] for row in remaining_rows]
        )
        terms.append((-value if col_index % 2 else value) * minor)
    return reduce(add, terms)
