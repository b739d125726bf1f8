"""Keyed, date-partitioned tables stored as plain Parquet, CSV or JSON files."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airloom.functions.clock import ISO_TEXT_OPTIONS, utc_date
from airloom.operators.frames import create_empty_df
from airloom.operators.joins import null_safe_anti_join
from airloom.session import tuned
from airloom.storage.files import (
    find,
    escape_glob,
    make_directory,
    read_text,
    write_text,
)
from airloom.storage.loads import APPEND, COMPACT, REPLACE, Load, list_committed_loads

Dates = Collection[date] | None

# Writes to at most this many date partitions skip the shuffle; each task writes one file per date.
_FEW_DATES = 5
# Every Nth load writes a manifest of the active directories, so readers list only later loads.
MANIFEST_INTERVAL = 8
_MANIFEST_FILE = "_manifest.json"

_CSV_OPTIONS = {
    **ISO_TEXT_OPTIONS,
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS,
    "json": {**ISO_TEXT_OPTIONS, "ignoreNullFields": "false"},
}
_READ_OPTIONS = {
    "parquet": {},
    # With Spark's default nullValue, a quoted empty string would be read as null.
    "csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\0", "mode": "FAILFAST"},
    "json": {**ISO_TEXT_OPTIONS, "mode": "FAILFAST"},
}


@dataclass(frozen=True)
class Table:
    """A table at ``path``, optionally partitioned by the UTC date of the ``dated_by`` column.

    Writes are atomic (see :mod:`airloom.storage.loads`) and accept two options:

    * ``name``: an idempotency key. The write is skipped if a load with this name is already
      committed, which makes micro-batch retries and reruns safe.
    * ``dates``: all date partitions the input can contain. Keyed writes read only these
      partitions, and need an extra pass over the input to find them if omitted.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    dated_by: str | None = None
    file_format: str = "parquet"
    _listings: dict[Load, dict[date | None, str]] = field(
        default_factory=dict, init=False
    )

    def read(self, dates: Dates = None) -> DataFrame:
        """Read the table or the given date partitions. A missing table reads as empty."""
        return self._read(self.folders(dates))

    def read_loads(self, *loads: Load) -> DataFrame:
        """Read the rows written by the given loads."""
        return self._read(
            [path for load in loads for path in self._folders_of(load).values()]
        )

    def append(
        self, df: DataFrame, name: str | None = None, dates: Dates = None
    ) -> Load:
        """Append ``df`` without checking for existing keys."""
        return self._write(df, APPEND, name, dates)

    def replace(
        self, df: DataFrame, name: str | None = None, dates: Dates = None
    ) -> Load:
        """Overwrite the partitions in ``df`` and ``dates``, or the whole table if unpartitioned."""
        return self._write(df, REPLACE, name, dates)

    def append_new(
        self, df: DataFrame, name: str | None = None, dates: Dates = None
    ) -> Load:
        """Append the rows whose key is not yet in the table. Keys in ``df`` must be unique."""
        return self.append(self.unstored(self._conform(df), dates), name, dates)

    def upsert(
        self, df: DataFrame, name: str | None = None, dates: Dates = None
    ) -> Load:
        """Insert ``df``, replacing rows with matching keys. Keys in ``df`` must be unique."""
        if (existing_df := self._stored_beside(df, dates)) is not None:
            df = null_safe_anti_join(existing_df, df, self.key).union(self._conform(df))
        return self.replace(df, name, dates)

    def merge(
        self,
        df: DataFrame,
        reduce: Callable[[DataFrame], DataFrame],
        name: str | None = None,
    ) -> Load:
        """Union ``df`` with the partitions it affects, apply ``reduce`` and overwrite them."""
        dates = self.dates_of(df) if self.dated_by else None
        return self.replace(
            reduce(self.read(dates).union(self._conform(df))), name, dates
        )

    def follow(self, source: Table) -> None:
        """Replicate the loads of ``source`` that are missing from this table."""
        for load in source.loads_missing_from(self):
            self._write(
                source.read_loads(load), load.mode, load.name, source.dates(load)
            )

    def compact(self, reduce: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Compact each partition that spans multiple loads into one directory of larger files.

        ``reduce`` drops superseded rows. If given, it is also applied to single-load partitions
        that have not been compacted yet.
        """
        to_compact = [
            path
            for paths in self._folders_by_date().values()
            if len(paths) > 1 or (reduce and self._load_of(paths[0]).mode != COMPACT)
            for path in paths
        ]
        if to_compact:
            self._write(
                reduce(self._read(to_compact)) if reduce else self._read(to_compact),
                COMPACT,
                None,
                None,
            )

    def unstored(self, df: DataFrame, dates: Dates = None) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        existing_df = self._stored_beside(df, dates)
        return (
            df
            if existing_df is None
            else null_safe_anti_join(df, existing_df, self.key)
        )

    def dates(self, *loads: Load) -> set[date]:
        """Return the partition dates of a partitioned table, or only those of the given loads."""
        if not loads:
            return set(self._folders_by_date())
        return {day for load in loads for day in self._folders_of(load)}

    def dates_changed_since(self, version: int) -> set[date]:
        """Return the partition dates written since the given :meth:`version`."""
        by_date = self._folders_by_date()
        return {
            day
            for day in by_date
            if self._load_of(by_date[day][-1]).sequence >= version
        }

    def version(self) -> int:
        """Return the table version, which increases with every committed load."""
        return len(self.loads())

    def dates_of(self, df: DataFrame) -> set[date]:
        """Collect the distinct partition dates in ``df``. The result is bounded at one per day."""
        return {
            row[0] for row in df.select(utc_date(self.dated_by)).distinct().collect()
        }

    def loads(self) -> list[Load]:
        """List the committed loads, oldest first."""
        return list_committed_loads(self.spark, self.path)

    def loads_missing_from(self, downstream: Table) -> list[Load]:
        """List the non-compaction loads that have no load of the same name in ``downstream``."""
        applied = {load.name for load in downstream.loads()}
        return [
            load
            for load in self.loads()
            if load.mode != COMPACT and load.name not in applied
        ]

    def folders(self, dates: Dates = None) -> list[str]:
        """List the active data directories of the table or the given date partitions."""
        by_date = self._folders_by_date()
        return [
            path
            for day in by_date
            if dates is None or day in dates
            for path in by_date[day]
        ]

    def superseded_folders(self, *downstream_tables: Table) -> list[str]:
        """List the directories replaced by later loads that no downstream table still needs."""
        pending = {
            load
            for table in downstream_tables
            for load in self.loads_missing_from(table)
        }
        consumed = [load for load in self.loads() if load not in pending]
        consumed_paths = {
            path for load in consumed for path in self._folders_of(load).values()
        }
        return sorted(consumed_paths.difference(self.folders()))

    def _write(self, df: DataFrame, mode: str, name: str | None, dates: Dates) -> Load:
        committed = self.loads()
        for load in committed:
            if load.name == name:
                return load
        load = Load.after(committed, mode, name)
        df = self._conform(df)
        if self.dated_by:
            df = df.withColumn("dt", utc_date(self.dated_by))
            if dates is None or len(dates) > _FEW_DATES:
                # Rebalance so small partitions get one file and large ones are split across tasks.
                df = df.hint("rebalance", "dt")
        load_path = f"{self.path}/{load.folder}"
        if mode != APPEND and dates and committed:
            # Partitions that end up with no rows must be overwritten too.
            for day in self.dates().intersection(dates):
                make_directory(self.spark, f"{load_path}/dt={day}")
        with tuned(df.sparkSession):
            df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).save(
                load_path,
                self.file_format,
                mode="append",
                partitionBy="dt" if self.dated_by else None,
                **_WRITE_OPTIONS[self.file_format],
            )
        if _expects_manifest(load):
            active_paths = [
                path.removeprefix(f"{self.path}/") for path in self.folders()
            ]
            write_text(
                self.spark, f"{load_path}/{_MANIFEST_FILE}", json.dumps(active_paths)
            )
        return load

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        paths = [escape_glob(folder) for folder in folders]
        options = _READ_OPTIONS[self.file_format]
        with tuned(self.spark):
            return self.spark.read.load(paths, self.file_format, self.schema, **options)

    def _stored_beside(self, df: DataFrame, dates: Dates) -> DataFrame | None:
        """Read the partitions that may contain keys in ``df``, or return None if there are none."""
        if dates is None and self.dated_by and self.loads():
            dates = self.dates_of(df)
        folders = self.folders(dates)
        return self._read(folders) if folders else None

    def _folders_of(self, load: Load) -> dict[date | None, str]:
        """Return a committed load's directories by date, cached because loads are immutable."""
        load_path = f"{self.path}/{load.folder}"
        if not self.dated_by:
            return {None: load_path}
        if load not in self._listings:
            self._listings[load] = {
                date.fromisoformat(name.removeprefix("dt=")): f"{load_path}/{name}"
                for name in find(self.spark, load_path, "dt=*")
            }
        return self._listings[load]

    def _folders_by_date(self) -> dict[date | None, list[str]]:
        """Resolve the active directories, oldest first, from the last manifest and later loads."""
        active_paths: dict[date | None, list[str]] = {}
        loads_since_manifest = []
        for load in reversed(self.loads()):
            manifest_path = f"{self.path}/{load.folder}/{_MANIFEST_FILE}"
            if _expects_manifest(load) and (
                manifest_json := read_text(self.spark, manifest_path)
            ):
                for folder in json.loads(manifest_json):
                    day = (
                        date.fromisoformat(folder.partition("/dt=")[2])
                        if self.dated_by
                        else None
                    )
                    active_paths.setdefault(day, []).append(f"{self.path}/{folder}")
                break
            loads_since_manifest.append(load)
        for load in reversed(loads_since_manifest):
            for day, folder in self._folders_of(load).items():
                if load.mode != APPEND:
                    active_paths.pop(day, None)
                active_paths.setdefault(day, []).append(folder)
        return active_paths

    def _load_of(self, folder: str) -> Load:
        return Load.named(folder.removeprefix(f"{self.path}/").partition("/")[0])

    def _conform(self, df: DataFrame) -> DataFrame:
        """Align ``df`` with the table schema, filling missing columns with null."""
        return df.to(self.schema.toNullable())


def _expects_manifest(load: Load) -> bool:
    """Return whether the load should have a manifest. It may be missing if the job was stopped."""
    return (load.sequence + 1) % MANIFEST_INTERVAL == 0
