"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Output and internal column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    "row key data block place node root cell side size rate draw target score predicted labels "
    "n_words spans kept decoded position shard slots ids digest copies usable a.b c`d"
).split()

_SYLLABLES = "ka lo mi nu pe ra si to vu we xi yo ze ün é".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words. Texts with different seeds share no long word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank, multi-byte and very long text.

    Also includes duplicate rows and duplicate, null and negative IDs.
    """
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c "),
        (1004, "One"),
        (1005, "It's  ÉTÉ  漢字　 🙂🙂\n\n don't\x00 12345 <|endoftext|>\x1c \x85 ok "),
        (1006, generate_text(1006, 60_000)),
        (1007, generate_text(1007, 40)),
        (1007, generate_text(1007, 40)),
        (1008, generate_text(1008, 40)),
        (1008, generate_text(1009, 40)),
        (None, generate_text(1010, 40)),
        (-5, "ab" * 3_000),
    ]


def make_partitioned_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``num_partitions`` partitions from rows and a DDL schema."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add the conflicting columns."""
    return with_conflicting_columns(
        make_partitioned_df(spark, rows, "doc_id long, text string")
    )


def find_component_min_ids(
    ids: Sequence[int | None], edges: Iterable[Sequence[int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each node's connected component. Edges index into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min({ids[member] for member in component} - {None}, default=None)
        for component in components
    ]
