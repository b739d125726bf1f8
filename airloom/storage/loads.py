"""Directory layout and commit protocol for tables.

Overwriting partitions in place loses data if a job fails between the delete and the rename. Every
write is therefore an ordinary Spark write to a new directory, called a *load*::

    <table>/000007.replace.<name>.<attempt>/dt=2025-03-18/part-*.parquet

A load is committed once Spark writes its ``_SUCCESS`` marker. It either appends to or replaces the
date partitions it contains. Files are never modified or deleted, so previously read DataFrames stay
valid and lost tasks can be recomputed. A table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from airloom.storage.files import exists, find

APPEND = "append"
REPLACE = "replace"
# Behaves like REPLACE, but contains no new data for downstream tables.
COMPACT = "compact"


def generate_load_name() -> str:
    """Generate a unique load name."""
    return f"load-{uuid.uuid4().hex[:12]}"


class Load(NamedTuple):
    """A single write to a table. The fields make up its directory name."""

    sequence: int
    mode: str
    name: str
    attempt: str

    @classmethod
    def after(cls, committed: Sequence[Load], mode: str, name: str | None) -> Load:
        """Create a load attempt with the next sequence number after the ``committed`` loads."""
        if name is not None and not name.replace("-", "_").isidentifier():
            raise ValueError(
                f"A load name has only letters, digits, - and _, unlike {name!r}."
            )
        sequence = committed[-1].sequence + 1 if committed else 0
        attempt = uuid.uuid4().hex[:12]
        return cls(sequence, mode, name or generate_load_name(), attempt)

    @classmethod
    def named(cls, folder: str) -> Load:
        """Parse a load from its directory name (see :attr:`folder`)."""
        sequence, *rest = folder.split(".")
        return cls(int(sequence), *rest)

    @property
    def folder(self) -> str:
        """The load's directory name, relative to the table root."""
        return f"{self.sequence:06d}.{self.mode}.{self.name}.{self.attempt}"


def list_committed_loads(spark: SparkSession, path: str) -> list[Load]:
    """List the committed loads of the table at ``path``, oldest first."""
    all_loads = sorted(map(Load.named, find(spark, path, "[0-9]*.*.*.*")))
    attempt_counts = Counter(load.sequence for load in all_loads)

    def is_committed(load: Load) -> bool:
        # A sequence number is only assigned after the previous one has been committed.
        if attempt_counts[load.sequence] == 1 and attempt_counts[load.sequence + 1]:
            return True
        return exists(spark, f"{path}/{load.folder}/_SUCCESS")

    return list(filter(is_committed, all_loads))
