"""A feature table with a primary key and column metadata, and its views for model training."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom import catalog
from airloom.errors import MissingInputError
from airloom.functions.clock import utc_date
from airloom.operators.frames import create_literal_df
from airloom.operators.ranking import latest
from airloom.schemas import STRING, record
from airloom.storage.files import exists, find, escape_glob, read_text, write_text
from airloom.storage.table import Dates, Table

# Public names of the feature table and its training view.
TABLE_NAME = "weather_aqi_features"
TRAINING_VIEW = "aqi_training_view"

# The session config <prefix><name> holds the path of the table backing that temp view.
_REGISTERED_CONF_PREFIX = "spark.airloom.registered."
_DESCRIPTION_SCHEMA = record(
    column_name=STRING, store_type=STRING, role=STRING, description=STRING
)


@dataclass(frozen=True)
class FeatureView:
    """A view of all feature table columns, some marked as labels. Reads return current data."""

    name: str
    table: Table
    label_columns: Sequence[str]

    def read(self) -> DataFrame:
        """Read the current rows with all columns."""
        return self.table.read()

    def examples(self, without: Sequence[str] = ()) -> DataFrame:
        """Return the key, feature and label columns, excluding all other targets.

        Use ``without`` to drop features that leak a label, e.g. ``aqi`` for ``target_aqi_current``.
        """
        excluded = {*without, *self.label_columns}
        feature_columns = [
            name
            for name in self.table.schema.names
            if catalog.get_column_role(name) == "feature" and name not in excluded
        ]
        return self.read().select(
            *self.table.key, *feature_columns, *self.label_columns
        )

    def split(self, without: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
        """Return features and labels as two DataFrames that share the key columns."""
        examples = self.examples(without)
        labels = examples.select(*self.table.key, *self.label_columns)
        return examples.drop(*self.label_columns), labels


class FeatureStore:
    """One version of a named feature table, keyed by ``(timestamp, city)``.

    Table and view definitions are stored as files alongside the data, so any later session can
    :meth:`open` the store without a metastore.
    """

    def __init__(
        self, spark: SparkSession, path: str, name: str = TABLE_NAME, version: int = 1
    ) -> None:
        self.spark = spark
        self.path = path
        self.name = name
        self.version = version
        root = f"{path}/{name}_v{version}"
        self.table = Table(
            spark,
            f"{root}/rows",
            catalog.FEATURE_SCHEMA,
            catalog.KEY_COLUMNS,
            catalog.EVENT_TIME_COLUMN,
        )
        self.newest = Table(spark, f"{root}/newest", catalog.FEATURE_SCHEMA, ["city"])
        self._definitions = f"{root}/definitions"

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, name: str = TABLE_NAME, version: int = 1
    ) -> FeatureStore:
        """Open an existing store and register it as the temp view ``name``. Nothing is written."""
        store = cls(spark, path, name, version)
        store.open_view(name)
        return store

    def upsert(
        self, df: DataFrame, name: str | None = None, dates: Dates = None
    ) -> None:
        """Upsert rows with unique keys, creating the table if it does not exist."""
        with self._writing():
            self.table.upsert(df, name, dates)

    def insert(self, df: DataFrame, name: str | None = None) -> None:
        """Like :meth:`upsert`, but insert only new keys and leave existing rows unchanged."""
        with self._writing():
            self.table.append_new(df, name)

    def replace(self, df: DataFrame, name: str, dates: Dates) -> None:
        """Overwrite the ``dates`` partitions. The caller must merge in their existing rows first."""
        with self._writing():
            self.table.replace(df, name, dates)

    def view(
        self, name: str = TRAINING_VIEW, labels: Sequence[str] = catalog.LABEL_COLUMNS
    ) -> FeatureView:
        """Open a view, creating it if it does not exist."""
        self._define(name, labels)
        return self.open_view(name)

    def open_view(self, name: str = TRAINING_VIEW) -> FeatureView:
        """Open an existing feature view and register it as a temp view.

        The temp view reflects later writes from this session. Reopen it to pick up writes from
        other sessions.
        """
        view = FeatureView(name, self.table, self.definition(name)["labels"])
        view.read().createOrReplaceTempView(name)
        self.spark.conf.set(_REGISTERED_CONF_PREFIX + name, self.table.path)
        return view

    def definition(self, name: str | None = None) -> dict[str, Any]:
        """Load a table or view definition, including its version, key, event time and labels."""
        name = name or self.name
        text = read_text(self.spark, f"{self._definitions}/{name}.json")
        if text is None:
            raise MissingInputError(
                f"{self.path} has no {name!r} of version {self.version}."
            )
        return json.loads(text)

    def newest_rows(self) -> DataFrame:
        """Return the latest row for each city, regardless of age.

        Combine the last saved result with the date partitions that have changed since.
        """
        saved_loads = self.newest.loads()
        saved_version = (
            int(saved_loads[-1].name.removeprefix("version_")) if saved_loads else 0
        )
        changed_dates = self.table.dates_changed_since(saved_version)
        unchanged_rows = self.newest.read().filter(
            ~utc_date(catalog.EVENT_TIME_COLUMN).isin(*changed_dates)
        )
        return latest(
            unchanged_rows.union(self.table.read(changed_dates)),
            ["city"],
            [catalog.EVENT_TIME_COLUMN],
        )

    def save_newest_rows(self) -> None:
        """Save the result of :meth:`newest_rows` so later calls can skip unchanged partitions."""
        self.newest.replace(self.newest_rows(), f"version_{self.table.version()}")

    def describe(self) -> DataFrame:
        """Return each stored column's type, role, description and non-null count."""
        data_dirs = self.table.folders()
        schema_source = (
            self.spark.read.parquet(escape_glob(data_dirs[-1]))
            if data_dirs
            else self.table
        )
        descriptions = [
            {
                "column_name": field.name,
                "store_type": catalog.get_store_type(field.dataType),
                "role": catalog.get_column_role(field.name),
                "description": field.metadata.get("comment", ""),
            }
            for field in schema_source.schema
        ]
        non_null_counts = (
            self.table.read()
            .agg(*[F.count(name).alias(name) for name in schema_source.schema.names])
            .unpivot([], None, "column_name", "n_filled")
        )
        return non_null_counts.join(
            create_literal_df(self.spark, descriptions, _DESCRIPTION_SCHEMA),
            "column_name",
        )

    @contextmanager
    def _writing(self) -> Iterator[None]:
        self._define(self.name)
        yield
        for file in find(self.spark, self._definitions, "*.json"):
            name = file.removesuffix(".json")
            if (
                self.spark.conf.get(_REGISTERED_CONF_PREFIX + name, None)
                == self.table.path
            ):
                self.open_view(name)

    def _define(self, name: str, labels: Sequence[str] = ()) -> None:
        if not name.isidentifier():
            raise ValueError(f"A name has only letters, digits and _, unlike {name!r}.")
        definition = {
            "name": name,
            "version": self.version,
            "key": self.table.key,
            "event_time": self.table.dated_by,
            "columns": self.table.schema.names,
            "labels": labels,
        }
        if not exists(self.spark, path := f"{self._definitions}/{name}.json"):
            write_text(self.spark, path, json.dumps(definition))
