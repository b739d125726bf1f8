"""The labelling job: store ground-truth labels once the readings they depend on have arrived."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.sources.tables import READING_KEY
from airloom.storage.table import Table


def write_labels(
    compute_labels: Callable[[DataFrame], DataFrame],
    readings: DataFrame,
    path: str,
    since: datetime | None = None,
) -> Table:
    """Upsert labels for ``readings`` by city and timestamp, backfilling previously unknown ones.

    Labels only look ahead, so an incremental run can pass ``since`` to skip earlier rows.
    """
    if since is not None:
        readings = readings.filter(F.col("ts") >= F.lit(since))
    labels_df = compute_labels(readings)
    table = Table(
        readings.sparkSession, path, labels_df.schema, READING_KEY, dated_by="ts"
    )
    table.upsert(labels_df)
    return table
