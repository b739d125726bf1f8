"""Stage 3: back up feature rows as CSV, then upsert them into the feature store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom import catalog
from airloom.errors import MissingInputError
from airloom.features.rows import SOURCE_ID, build_features_from_snapshots
from airloom.functions.clock import utc_date
from airloom.operators.joins import null_safe_semi_join, null_safe_anti_join
from airloom.operators.ranking import latest
from airloom.plans.lake import COMPUTED_IN, Lake
from airloom.session import run_concurrently, materialize
from airloom.sources import feature_files
from airloom.sources.run_log import STORE_STAGE
from airloom.sources.tables import deduplicate_readings
from airloom.storage.table import Dates


def store(lake: Lake, rows: DataFrame, version: list[str]) -> DataFrame:
    """Back up and upsert ``rows``, keeping the row with the highest ``version`` per key.

    Returns the whole store with an ``action``: ``inserted``, ``updated`` or ``kept``. ``rows``
    is evaluated twice, so it should be backed by a table.
    """
    return _upsert_to_store(
        lake, latest(rows, catalog.KEY_COLUMNS, version), lake.backup.dates_of(rows)
    )


def store_computed(lake: Lake) -> None:
    """Store the rows that stage 2 computed or repaired since the last successful stage 3 run."""
    history = lake.history
    for load in history.loads_missing_from(lake.store.table):
        dates = history.dates(load)
        # If runs share a timestamp, store the latest one, even if it arrived in an earlier load.
        rows = _keep_latest_per_key(history.read(dates)).filter(
            F.col(COMPUTED_IN) == load.name
        )
        with _backup_and_log(lake, rows, load.name, dates):
            lake.store.upsert(rows, load.name, dates)


def seed_store(lake: Lake, readings: DataFrame) -> None:
    """Back up historical readings and seed the store once, without overwriting existing rows."""
    rows = deduplicate_readings(readings).withColumnRenamed("ts", "timestamp")
    run_concurrently(
        lake.spark,
        lambda: lake.seed_backup.append(rows, "seed"),
        lambda: lake.store.insert(rows, "seed"),
    )


def backfill_store(lake: Lake, snapshots: DataFrame) -> None:
    """Compute, back up and upsert the feature rows for a full snapshot archive."""
    _upsert_to_store(
        lake,
        build_features_from_snapshots(snapshots),
        lake.snapshots.dates_of(snapshots),
    )


def store_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Parse daily CSV files and upsert them with :func:`store`, keeping the last line per key."""
    return store(lake, parse_and_quarantine_lines(lake, files), ["file_id", "line_no"])


def store_last_lines(lake: Lake, files: DataFrame) -> DataFrame:
    """Run stage 3 on the last valid line of each collector's latest file, and return the lines."""
    if files.isEmpty():
        raise MissingInputError(
            "There is no feature file to store. Compute features first."
        )
    rows = feature_files.materialize_lines(
        feature_files.last_lines(files, catalog.FEATURE_SCHEMA)
    )
    store(lake, rows, ["file_id"])
    return rows


def parse_and_quarantine_lines(lake: Lake, files: DataFrame) -> DataFrame:
    """Parse CSV files into typed rows, quarantining lines that do not match their header."""
    lines = feature_files.materialize_lines(
        feature_files.read_lines(files, catalog.FEATURE_SCHEMA)
    )
    lake.rejected_lines.append_new(feature_files.rejected_lines(lines))
    return feature_files.filter_valid_lines(lines)


def _keep_latest_per_key(rows: DataFrame) -> DataFrame:
    """Keep the latest row per key. Only duplicates are ranked, so other rows avoid a shuffle."""
    counts = rows.groupBy(*catalog.KEY_COLUMNS).count()
    duplicate_keys = materialize(
        counts.filter(F.col("count") > 1).drop("count"), "shared-keys"
    )
    latest_rows = latest(
        null_safe_semi_join(rows, duplicate_keys, catalog.KEY_COLUMNS),
        catalog.KEY_COLUMNS,
        [SOURCE_ID],
    )
    return null_safe_anti_join(rows, duplicate_keys, catalog.KEY_COLUMNS).union(
        latest_rows
    )


def _upsert_to_store(lake: Lake, rows: DataFrame, dates: Dates) -> DataFrame:
    """Upsert ``rows``, deriving the updated partitions, backup and report from a single join."""
    table = lake.store.table
    merged = materialize(_merged(table.read(dates), rows.to(table.schema)), "merged")
    changes = merged.filter("is_change")
    # The load name is deterministic, so retrying an interrupted run does not duplicate the backup.
    digest, changed_dates = changes.agg(
        F.bit_xor(F.xxhash64(*table.schema.names)),
        F.collect_set(utc_date(catalog.EVENT_TIME_COLUMN)),
    ).first()
    load_name = f"rows_{table.version()}_{digest}"
    with _backup_and_log(lake, changes, load_name, changed_dates):
        changed_partitions = merged.filter(
            utc_date(catalog.EVENT_TIME_COLUMN).isin(changed_dates)
        )
        lake.store.replace(changed_partitions, load_name, changed_dates)
    other_partitions = table.read(table.dates() - set(dates)).withColumn(
        "action", F.lit("kept")
    )
    return merged.drop("is_change").union(other_partitions)


def _merged(stored: DataFrame, rows: DataFrame) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    values = F.struct(
        *[name for name in stored.columns if name not in catalog.KEY_COLUMNS]
    )
    action = (
        F.when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    return (
        stored.select(*catalog.KEY_COLUMNS, values.alias("old"))
        .join(
            rows.select(*catalog.KEY_COLUMNS, values.alias("new")),
            list(catalog.KEY_COLUMNS),
            "full",
        )
        .withColumns(
            {
                "values": F.coalesce(new, old),
                "action": action,
                "is_change": new.isNotNull() & (old.isNull() | (new != old)),
            }
        )
        .select(*catalog.KEY_COLUMNS, "values.*", "action", "is_change")
    )


@contextmanager
def _backup_and_log(
    lake: Lake, rows: DataFrame, name: str, dates: Dates
) -> Iterator[None]:
    """Back up ``rows`` first in case the wrapped upsert fails, and log the outcome of both."""
    with lake.logged(STORE_STAGE) as details:
        details["store_upload"] = False
        backup = lake.backup.append(rows, name, dates)
        details["csv_backup"] = f"{lake.backup.path}/{backup.folder}"
        details["timestamp"] = datetime.now(UTC).isoformat()
        details["feature_count"] = len(catalog.FEATURE_SCHEMA)
        yield
        details["store_upload"] = True
