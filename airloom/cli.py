"""Run feature jobs on a data lake, or run a built-in query."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from airloom.errors import MissingInputError
from airloom.features import labels
from airloom.models import from_store
from airloom.plans import (
    computing,
    hourly,
    landing,
    loading,
    restoring,
    resuming,
    storing,
    upkeep,
)
from airloom.plans.labelling import write_labels
from airloom.plans.lake import Lake
from airloom.queries import discover_queries
from airloom.session import build_session
from airloom.sources import folders
from airloom.sources.feature_files import daily_files
from airloom.sources.tables import (
    read_documents,
    read_history,
    read_responses,
    read_table,
)
from airloom.storage.feature_store import FeatureStore
from airloom.streaming.features import SnapshotFileFeatures


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


_OPTIONS = {
    "name": {"help": "name of a query; see the command 'list'"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--lake": {"required": True, "help": "folder in which the jobs keep their tables"},
    "--files": {
        "help": "take the collectors' files from this folder and not from their table"
    },
    "--inbox": {"required": True, "help": "folder in which snapshot files land"},
    "--last-only": {
        "action": "store_true",
        "help": "only each collector's very last row",
    },
    "--every": {"help": "keep polling at this interval, like '5 minutes'"},
    "--since": {"type": _instant, "help": "skip readings before this time (UTC)"},
    "--cutoff": {
        "type": _instant,
        "required": True,
        "help": "test from this time on (UTC)",
    },
    "--model": {"required": True, "help": "folder of the saved model"},
    "--out": {
        "help": "write the result as Parquet to this new folder and do not show it"
    },
}

_Command = Callable[[SparkSession, argparse.Namespace], None]


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the hourly job: land, compute and store."""
    lake = Lake(spark, args.lake)
    cities = read_table(spark, args.data, "cities")
    readings = read_history(spark, args.data)
    hourly.run_hourly(lake, *read_responses(spark, args.data), cities, readings)
    lake.store.save_newest_rows()
    _status(spark, args)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 1: write the API responses as snapshots."""
    cities = read_table(spark, args.data, "cities")
    landing.land(Lake(spark, args.lake), *read_responses(spark, args.data), cities)


def _compute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 2: compute feature rows from the landed snapshots."""
    computing.compute_from_landed(
        Lake(spark, args.lake), read_history(spark, args.data)
    )


def _store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 3: back up and upsert the computed feature rows."""
    storing.store_computed(Lake(spark, args.lake))


def _compute_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run stage 2 on the collectors' snapshot files."""
    files = (
        folders.read_folder(spark, args.files, folders.SNAPSHOT_PATTERN)
        if args.files
        else read_documents(spark, args.data, "snapshot_files")
    )
    computing.compute_files(
        Lake(spark, args.lake), files, read_history(spark, args.data)
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run stage 2 on each city's latest snapshot."""
    snapshots = read_table(spark, args.data, "snapshots")
    computing.replay_latest(
        Lake(spark, args.lake), snapshots, read_history(spark, args.data)
    )


def _store_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run stage 3 on the collectors' daily files, seeding from readings unless --last-only."""
    lake = Lake(spark, args.lake)
    files = (
        folders.read_folder(spark, args.files, folders.FEATURE_PATTERN)
        if args.files
        else daily_files(read_documents(spark, args.data, "feature_files"))
    )
    if args.last_only:
        storing.store_last_lines(lake, files)
    else:
        storing.seed_store(lake, read_history(spark, args.data))
        storing.store_files(lake, files)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run stages 2 and 3 incrementally on snapshot files added since the last run."""
    job = SnapshotFileFeatures(spark, args.lake, read_history(spark, args.data))
    job.watch(args.inbox, args.every).awaitTermination()


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume collector runs that stopped after the landing stage."""
    log, files = (
        read_table(spark, args.data, name) for name in ("run_log", "snapshot_files")
    )
    runs = resuming.resume(
        Lake(spark, args.lake), log, files, read_history(spark, args.data)
    )
    runs.groupBy("outcome").count().show()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the feature store from the snapshot archive."""
    storing.backfill_store(
        Lake(spark, args.lake), read_table(spark, args.data, "snapshots")
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore the store from its CSV backup, or the store and history from collector backups."""
    lake = Lake(spark, args.lake)
    if args.files:
        backups = folders.read_folder(spark, args.files, folders.BACKUP_PATTERN)
        restoring.restore_from_files(lake, backups)
    else:
        restoring.restore_store(lake)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw responses and files into typed and quarantine tables without computing features."""
    snapshots, daily = (
        read_documents(spark, args.data, name)
        for name in ("snapshot_files", "feature_files")
    )
    loading.load_responses(
        *read_responses(spark, args.data), f"{args.lake}/loaded/responses"
    )
    loading.load_snapshot_files(snapshots, f"{args.lake}/loaded/snapshot_files")
    loading.load_daily_files(daily_files(daily), f"{args.lake}/loaded/daily_files")


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a next-hour AQI model on the store's training view and show its test metrics."""
    from_store.train(_open_store(spark, args).view(), args.cutoff, args.model)
    spark.read.json(f"{args.model}/quality").show()


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast each city's next-hour AQI from its latest stored row."""
    from_store.forecast(_open_store(spark, args), args.model, f"{args.lake}/forecasts")


def _open_store(spark: SparkSession, args: argparse.Namespace) -> FeatureStore:
    return FeatureStore.open(spark, Lake(spark, args.lake).store.path)


def _label(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write next-hour and next-day ground-truth labels for each reading."""
    readings = read_table(spark, args.data, "readings")
    for label_fn in (labels.next_hour_labels, labels.next_day_labels):
        write_labels(label_fn, readings, f"{args.lake}/{label_fn.__name__}", args.since)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files, prune the log, and list superseded directories."""
    for folder in upkeep.compact_lake(Lake(spark, args.lake)):
        print(folder)


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the latest conditions by descending AQI, and the size of the store."""
    lake = Lake(spark, args.lake)
    upkeep.get_latest_conditions(lake).orderBy("aqi", ascending=False).show(
        truncate=False
    )
    upkeep.get_lake_status(lake).show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query."""
    query = discover_queries().get(args.name)
    if query is None:
        raise MissingInputError(f"There is no query named {args.name!r}.")
    result = query(spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


_COMMANDS: dict[str, tuple[_Command, Sequence[str]]] = {
    "run": (_run, ["--data", "--lake"]),
    "land": (_land, ["--data", "--lake"]),
    "compute": (_compute, ["--data", "--lake"]),
    "store": (_store, ["--lake"]),
    "compute-files": (_compute_files, ["--data", "--lake", "--files"]),
    "replay": (_replay, ["--data", "--lake"]),
    "store-files": (_store_files, ["--data", "--lake", "--files", "--last-only"]),
    "watch": (_watch, ["--data", "--lake", "--inbox", "--every"]),
    "resume": (_resume, ["--data", "--lake"]),
    "backfill": (_backfill, ["--data", "--lake"]),
    "restore": (_restore, ["--lake", "--files"]),
    "load": (_load, ["--data", "--lake"]),
    "train": (_train, ["--lake", "--model", "--cutoff"]),
    "forecast": (_forecast, ["--lake", "--model"]),
    "label": (_label, ["--data", "--lake", "--since"]),
    "compact": (_compact, ["--lake"]),
    "status": (_status, ["--lake"]),
    "query": (_query, ["name", "--data", "--out"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="airloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="List the ready-made queries.")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:26}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airloom").setLevel(logging.INFO)
    command, _ = _COMMANDS[args.command]
    try:
        command(SparkSession.getActiveSession() or build_session(), args)
    except (MissingInputError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(f"airloom: {error}", file=sys.stderr)
        return 1
    return 0
