"""Stage 2: incrementally compute feature rows for new snapshots from the stored history.

The history holds one row per city and timestamp, regardless of how snapshots are batched. Key
conflicts are resolved by the higher :class:`~airloom.features.rows.Origin`, then the higher source
ID. The exception is that distinct runs never conflict: each is a separate measurement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom import catalog
from airloom.errors import MissingInputError
from airloom.features.history import history_columns
from airloom.features.rows import (
    ROW_KEY_COLUMNS,
    IS_CHANGE,
    IS_NEW,
    ORIGIN,
    HISTORY_ROW_SCHEMA,
    SOURCE_ID,
    Origin,
    join_as_struct,
    assemble_feature_rows,
    compute_snapshot_features,
    compute_incremental_history_features,
)
from airloom.operators.ranking import latest
from airloom.operators.slicing import TimeSpan
from airloom.plans.lake import COMPUTED_IN, Lake
from airloom.plans.past import get_lookback_rows
from airloom.session import cached, materialize
from airloom.sources import snapshot_files
from airloom.sources.run_log import COMPUTE_STAGE
from airloom.storage.loads import Load, generate_load_name


def compute(
    lake: Lake,
    snapshot_features: DataFrame,
    readings: DataFrame,
    load_name: str | None = None,
) -> Load:
    """Resolve key conflicts, add history features, and write to the history and daily files.

    A late or revised row also updates up to 48 later rows whose lookback includes it. Only then
    are date partitions rewritten; otherwise rows are appended. ``snapshot_features`` must not
    contain conflicting rows.
    """
    load_name = load_name or generate_load_name()
    with lake.logged(COMPUTE_STAGE) as details, cached(snapshot_features):
        span = TimeSpan.of(snapshot_features, "timestamp")
        if any(map(span.begins_by, lake.history.dates())):
            load = _merge_into_history(
                lake, snapshot_features, span, readings, load_name
            )
        else:
            lookback_df = get_lookback_rows(lake, readings, snapshot_features, span)
            df = assemble_feature_rows(
                snapshot_features,
                compute_incremental_history_features(
                    snapshot_features, span, lookback_df
                ),
            )
            load = lake.history.append(
                df.withColumn(COMPUTED_IN, F.lit(load_name)), load_name, span.dates
            )
        lake.daily_files.follow(lake.history)
        details["daily_files"] = lake.daily_files.path
    return load


def compute_from_landed(lake: Lake, readings: DataFrame) -> None:
    """Run stage 2 on the snapshots landed since its last successful run."""
    for load in lake.snapshots.loads_missing_from(lake.daily_files):
        snapshot_features = compute_snapshot_features(
            lake.snapshots.read_loads(load), "run_id"
        )
        compute(lake, snapshot_features, readings, load.name)


def compute_files(lake: Lake, files: DataFrame, readings: DataFrame) -> None:
    """Run stage 2 on snapshot files, quarantining the invalid ones."""
    with cached(snapshot_files.parse_snapshot_files(files)) as parsed_df:
        compute_from_scanned(lake, parsed_df, readings)


def compute_from_scanned(lake: Lake, parsed_df: DataFrame, readings: DataFrame) -> None:
    """Run stage 2 on files that are already parsed and cheap to read again."""
    lake.rejected_files.append_new(snapshot_files.rejected(parsed_df))
    _compute_from_versions(
        lake, snapshot_files.accepted(parsed_df), "file_id", readings
    )


def compute_from_snapshots(
    lake: Lake, snapshots: DataFrame, readings: DataFrame, load_name: str | None = None
) -> Load:
    """Run stage 2 on typed snapshots, which may be out of order and contain duplicate keys."""
    return _compute_from_versions(lake, snapshots, "snapshot_id", readings, load_name)


def replay_latest(lake: Lake, snapshots: DataFrame, readings: DataFrame) -> None:
    """Run stage 2 on each city's latest snapshot, using earlier measurements as history."""
    if snapshots.isEmpty():
        raise MissingInputError("There is no snapshot to replay. Land some first.")
    latest_df = latest(snapshots, ["city"], ["fetched_at_utc", "snapshot_id"])
    compute(lake, compute_snapshot_features(latest_df, "snapshot_id"), readings)


def _compute_from_versions(
    lake: Lake,
    snapshots: DataFrame,
    id_column: str,
    readings: DataFrame,
    load_name: str | None = None,
) -> Load:
    deduplicated_df = latest(
        compute_snapshot_features(snapshots, id_column),
        catalog.KEY_COLUMNS,
        [SOURCE_ID],
    )
    return compute(lake, deduplicated_df, readings, load_name)


def _merge_into_history(
    lake: Lake,
    snapshot_features: DataFrame,
    span: TimeSpan,
    readings: DataFrame,
    load_name: str,
) -> Load:
    """Upsert rows into a history that already has data on or after their first date.

    Changes are computed on a narrow projection. Full rows are moved only once, for the write.
    """
    history = lake.history
    candidates_df = snapshot_features.select(*HISTORY_ROW_SCHEMA.names)
    with cached(
        _drop_conflicting_rows(
            candidates_df, history.read(span.dates), unless_greater=True
        )
    ) as incoming_df:
        lookback_df = _drop_conflicting_rows(
            get_lookback_rows(lake, readings, incoming_df, span), incoming_df
        )
        features_df = materialize(
            compute_incremental_history_features(incoming_df, span, lookback_df),
            "history-features",
        )
    # Filter after materializing, or Spark would inline every feature expression into the predicate.
    changes_df = features_df.filter(IS_CHANGE)
    dates = history.dates_of(changes_df)
    existing_df = history.read(dates)
    inserts_df = assemble_feature_rows(snapshot_features, changes_df).withColumn(
        COMPUTED_IN, F.lit(load_name)
    )
    superseded_df = _join_conflicting_rows(
        existing_df.select(*ROW_KEY_COLUMNS), changes_df.filter(IS_NEW), "left_semi"
    )
    updates_df = changes_df.filter(~F.col(IS_NEW)).unionByName(
        superseded_df.withColumn("is_displaced", F.lit(True)), allowMissingColumns=True
    )
    if updates_df.isEmpty():
        return history.append(inserts_df, load_name, dates)
    return history.replace(
        _apply_updates(existing_df, updates_df, load_name).unionByName(inserts_df),
        load_name,
        dates,
    )


def _apply_updates(
    existing_df: DataFrame, updates_df: DataFrame, load_name: str
) -> DataFrame:
    """Apply the feature values in ``updates_df`` to ``existing_df`` and drop superseded rows."""
    update = F.col("edit")
    new_values = {column: update[column] for column in history_columns()} | {
        COMPUTED_IN: F.lit(load_name)
    }
    updated_columns = {
        column: F.when(update.isNull(), F.col(column)).otherwise(value)
        for column, value in new_values.items()
    }
    retained_df = join_as_struct(existing_df, updates_df, "edit", "left").filter(
        update["is_displaced"].isNull()
    )
    return retained_df.withColumns(updated_columns).drop("edit")


def _drop_conflicting_rows(
    df: DataFrame, other_df: DataFrame, unless_greater: bool = False
) -> DataFrame:
    """Drop rows that conflict with ``other_df``; ``unless_greater`` keeps higher-precedence rows."""
    return _join_conflicting_rows(df, other_df, "left_anti", unless_greater)


def _join_conflicting_rows(
    df: DataFrame, other_df: DataFrame, how: str, unless_greater: bool = False
) -> DataFrame:
    version = F.struct(ORIGIN, SOURCE_ID)
    other_version = F.col("rival")
    other_versions_df = other_df.select(
        version.alias("rival"),
        *[F.col(name).alias(f"rival_{name}") for name in catalog.KEY_COLUMNS],
    )
    is_different_run = (F.least(F.col(ORIGIN), other_version[ORIGIN]) == Origin.RUN) & (
        version != other_version
    )
    conditions = [F.col(name) == F.col(f"rival_{name}") for name in catalog.KEY_COLUMNS]
    conditions += [F.col(ORIGIN) != Origin.READING, ~is_different_run]
    return df.join(
        other_versions_df,
        [*conditions, version <= other_version] if unless_greater else conditions,
        how,
    )
