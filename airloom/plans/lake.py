"""The data lake tables that the jobs maintain under one root directory."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from airloom import catalog, schemas
from airloom.features.rows import ORIGIN, HISTORY_ROW_SCHEMA, SOURCE_ID
from airloom.operators.frames import create_literal_df
from airloom.schemas import INT, LONG, STRING, TIMESTAMP, record, get_field_types
from airloom.session import new_shared_path
from airloom.sources.feature_files import REJECTED_LINE_SCHEMA
from airloom.sources.run_log import ERROR, SUCCESS
from airloom.sources.snapshot_files import REJECTED_FILE_SCHEMA
from airloom.storage.feature_store import FeatureStore
from airloom.storage.table import Table

# The jobs process all collectors at once, so they log under this dedicated ID.
JOB_COLLECTOR_ID = 0
# Column holding the name of the load that computed a history row's current values.
COMPUTED_IN = "computed_in"

LANDED_SNAPSHOT_SCHEMA = record(
    run_id=LONG, **get_field_types(schemas.SNAPSHOT_DOCUMENT_SCHEMA)
)
FAILED_RUN_SCHEMA = record(
    run_id=LONG, city=STRING, fetched_at_utc=TIMESTAMP, reason=STRING
)
HISTORY_SCHEMA = StructType(
    [
        *catalog.FEATURE_SCHEMA,
        *record(**{ORIGIN: INT, SOURCE_ID: LONG, COMPUTED_IN: STRING}),
    ]
)
SEED_SCHEMA = record(
    timestamp=TIMESTAMP, city=STRING, **get_field_types(schemas.MEASURES_SCHEMA)
)
RESUMED_STAGE_SCHEMA = record(
    run_entry_id=LONG,
    collector_id=LONG,
    ts=TIMESTAMP,
    stage=STRING,
    status=STRING,
    detail=STRING,
)


class Lake:
    """The output tables of the three stages. Each table is created on its first load."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        feature_schema = catalog.FEATURE_SCHEMA
        make_table = partial(Table, spark)

        self.snapshots = make_table(
            f"{self.root}/raw",
            LANDED_SNAPSHOT_SCHEMA,
            ["run_id"],
            "fetched_at_utc",
            "json",
        )
        self.history = make_table(
            f"{self.root}/history", HISTORY_SCHEMA, catalog.KEY_COLUMNS, "timestamp"
        )
        self.history_tails = make_table(
            f"{self.root}/history_tails", HISTORY_ROW_SCHEMA
        )
        self.daily_files = make_table(
            f"{self.root}/features", feature_schema, (), "timestamp", "csv"
        )
        self.backup = make_table(
            f"{self.root}/backup", feature_schema, (), "timestamp", "csv"
        )
        self.seed_backup = make_table(
            f"{self.root}/seed_backup", SEED_SCHEMA, file_format="csv"
        )
        self.store = FeatureStore(spark, f"{self.root}/store")

        quarantine_dir = f"{self.root}/quarantine"
        self.failed_runs = make_table(
            f"{quarantine_dir}/runs", FAILED_RUN_SCHEMA, ["run_id"], "fetched_at_utc"
        )
        self.rejected_files = make_table(
            f"{quarantine_dir}/files", REJECTED_FILE_SCHEMA, ["file_id"]
        )
        self.rejected_lines = make_table(
            f"{quarantine_dir}/lines", REJECTED_LINE_SCHEMA, ["file_id", "line_no"]
        )

        self.run_log = make_table(
            f"{self.root}/run_log", schemas.RUN_LOG_SCHEMA, file_format="json"
        )
        self.resume_log = make_table(
            f"{self.root}/resume_log",
            RESUMED_STAGE_SCHEMA,
            ["run_entry_id", "stage", "status"],
            file_format="json",
        )

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Lake:
        """Create an empty lake in the cluster's shared directory."""
        return cls(spark, new_shared_path(spark, label))

    @contextmanager
    def logged(self, stage: str) -> Iterator[dict[str, Any]]:
        """Log a stage's success or failure, with any details added to the yielded dict."""
        details: dict[str, Any] = {}
        try:
            yield details
        except Exception as error:
            self._log(
                stage, ERROR, f"{type(error).__name__}: {error}\n{json.dumps(details)}"
            )
            raise
        self._log(stage, SUCCESS, json.dumps(details))

    def _log(self, stage: str, status: str, detail: str) -> None:
        logging.getLogger(__name__).info("%s: %s %s", stage, status, detail)
        entry = {
            "entry_id": time.time_ns(),
            "collector_id": JOB_COLLECTOR_ID,
            "ts": datetime.now(UTC).isoformat(),
            "stage": stage,
            "status": status,
            "detail": detail,
        }
        self.run_log.append(
            create_literal_df(self.spark, [entry], schemas.RUN_LOG_SCHEMA)
        )
