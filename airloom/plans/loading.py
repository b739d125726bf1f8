"""Jobs that split raw input into a typed table and a quarantine table under a given directory.

The jobs are idempotent: a rerun appends only new records.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom import schemas
from airloom.session import cached
from airloom.sources import feature_files, responses, snapshot_files
from airloom.storage.table import Table


class LoadedTables(NamedTuple):
    """The table of valid records, and the quarantine table of rejected records with reasons."""

    accepted: Table
    quarantine: Table


def load_responses(
    air_responses: DataFrame, weather_responses: DataFrame, output_dir: str
) -> LoadedTables:
    """Load valid feed responses, and quarantine those that would fail a run, with their bodies."""
    is_invalid = F.col("reason").isNotNull()
    with cached(
        responses.validate_responses(air_responses, weather_responses)
    ) as responses_df:
        accepted, quarantine = (
            Table(
                air_responses.sparkSession,
                f"{output_dir}/{name}",
                responses_df.schema,
                ["run_id", "source"],
            )
            for name in LoadedTables._fields
        )
        accepted.append_new(responses_df.filter(~is_invalid))
        quarantine.append_new(responses_df.filter(is_invalid))
    return LoadedTables(accepted, quarantine)


def load_snapshot_files(files: DataFrame, output_dir: str) -> LoadedTables:
    """Parse valid snapshot files into typed rows, and quarantine the rest with their content."""
    spark = files.sparkSession
    accepted = Table(
        spark,
        f"{output_dir}/accepted",
        snapshot_files.TYPED_SNAPSHOT_SCHEMA,
        ["file_id"],
    )
    quarantine = Table(
        spark,
        f"{output_dir}/quarantine",
        snapshot_files.REJECTED_FILE_SCHEMA,
        ["file_id"],
    )
    with cached(snapshot_files.parse_snapshot_files(files)) as parsed_df:
        accepted.append_new(snapshot_files.accepted(parsed_df))
        quarantine.append_new(snapshot_files.rejected(parsed_df))
    return LoadedTables(accepted, quarantine)


def load_daily_files(files: DataFrame, output_dir: str) -> LoadedTables:
    """Load CSV files with differing schemas into one table, and quarantine invalid lines."""
    spark = files.sparkSession
    key_columns = ["file_id", "line_no"]
    lines_df = feature_files.materialize_lines(
        feature_files.read_lines(files, schemas.MEASURES_SCHEMA)
    )
    valid_df = feature_files.filter_valid_lines(lines_df).select(
        *key_columns, "timestamp", "city", *schemas.MEASURES_SCHEMA.names
    )
    accepted = Table(
        spark,
        f"{output_dir}/accepted",
        valid_df.schema,
        key_columns,
        dated_by="timestamp",
    )
    quarantine = Table(
        spark,
        f"{output_dir}/quarantine",
        feature_files.REJECTED_LINE_SCHEMA,
        key_columns,
    )
    accepted.append_new(valid_df, dates=accepted.dates_of(valid_df))
    quarantine.append_new(feature_files.rejected_lines(lines_df))
    return LoadedTables(accepted, quarantine)
