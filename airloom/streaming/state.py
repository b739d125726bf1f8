"""Keyed streaming state, where each micro-batch shuffles and writes only the keys it contains."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airloom.storage.table import Table

FOLD_AFTER_LOADS = 16


@dataclass(frozen=True)
class KeyedState:
    """Per-key state, computed by applying ``reduce`` to a changelog table.

    The changelog is periodically compacted with ``reduce``, which keeps it small without
    affecting results.
    """

    log: Table
    reduce: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current state for all keys."""
        return self.reduce(self.log.read())

    def of(self, batch_df: DataFrame) -> DataFrame:
        """Return the current state for the keys in ``batch_df``."""
        keys_df = batch_df.select(*self.log.key).distinct()
        return self.reduce(
            self.log.read().join(keys_df, list(self.log.key), "left_semi")
        )

    def add(self, changes_df: DataFrame, name: str) -> None:
        """Write ``changes_df`` to the changelog, unless batch ``name`` is already committed."""
        if len(self.log.folders()) < FOLD_AFTER_LOADS:
            self.log.append(changes_df, name)
        else:
            self.log.merge(changes_df, self.reduce, name)
