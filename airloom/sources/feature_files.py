"""Read daily CSV feature files, using each file's own header.

Spark's CSV source applies one header to all files by position. Columns in these files are added,
dropped and reordered from day to day, so this module resolves fields by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from airloom import schemas
from airloom.functions.clock import parse_instant
from airloom.functions.csv_text import split_fields, split_lines
from airloom.functions.numeric import parse_number, whole
from airloom.operators.frames import with_columns_evaluated_once
from airloom.operators.ranking import latest
from airloom.session import materialize

FEATURES_FOLDER = "features"
BACKUP_FOLDER = "backup"

HEADER = "header"
BLANK = "blank"
REPEATED_HEADER = "repeated_header"
TOO_MANY_FIELDS = "too_many_fields"
TOO_FEW_FIELDS = "too_few_fields"
BAD_KEY = "bad_key"
GOOD = "good"

REJECTED_LINE_SCHEMA = schemas.record(
    file_id=schemas.LONG,
    collector_id=schemas.LONG,
    file_name=schemas.STRING,
    line_no=schemas.INT,
    line=schemas.STRING,
    verdict=schemas.STRING,
)

_KEY_COLUMNS = ("timestamp", "city")


def daily_files(files: DataFrame) -> DataFrame:
    """Return the daily files pending upload, excluding backups."""
    return files.filter(F.col("folder") == FEATURES_FOLDER)


def backup_files(files: DataFrame) -> DataFrame:
    """Return the collectors' backups of their daily files."""
    return files.filter(F.col("folder") == BACKUP_FOLDER)


def read_lines(files: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Parse files into one row per line, with the line's validation status in ``verdict``.

    In addition to the file's columns, each row has ``line_no`` (the header is line 1), ``line``,
    the ``header`` and ``fields`` arrays, the key columns ``timestamp`` and ``city``, and the typed
    columns of ``schema``. Columns missing from a file are null, as are numeric fields that do not
    parse to a finite number. An empty file produces one row with an empty header.
    """
    column_types = {
        field.name: field.dataType
        for field in schema or []
        if field.name not in _KEY_COLUMNS
    }
    column_names = [*_KEY_COLUMNS, *column_types]

    def get_raw_value(name: str) -> Column:
        return _get_field(F.get("places", column_names.index(name)))

    def get_typed_value(name: str) -> Column:
        if column_types[name] == schemas.STRING:
            return get_raw_value(name)
        number = F.get("numbers", column_names.index(name))
        return (
            whole(number, column_types[name])
            if isinstance(column_types[name], IntegralType)
            else number
        )

    lines = with_columns_evaluated_once(
        _split_lines(files, column_names),
        timestamp=parse_instant(get_raw_value("timestamp")),
        city=get_raw_value("city"),
        numbers=F.transform(F.transform("places", _get_field), parse_number),
    )
    output_columns = {name: get_typed_value(name) for name in column_types} | {
        "verdict": _classify_line()
    }
    return lines.withColumns(output_columns).drop("first_line", "places", "numbers")


def materialize_lines(lines: DataFrame) -> DataFrame:
    """Materialize parsed lines for reuse, adding ``feature_count`` and nulling valid lines' raw text."""
    compact_lines = lines.withColumns(
        {
            "feature_count": F.array_size("header"),
            "line": F.when(F.col("verdict") != GOOD, F.col("line")),
        }
    )
    return materialize(compact_lines.drop("header", "fields"), "parsed-lines")


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that match their header's field count and have a valid key."""
    return lines.filter(F.col("verdict") == GOOD)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with the rejection reason in ``verdict``."""
    return lines.filter(~F.col("verdict").isin(GOOD, HEADER)).select(
        *REJECTED_LINE_SCHEMA.names
    )


def last_lines(files: DataFrame, schema: StructType) -> DataFrame:
    """Return the last valid line of each collector's latest file, with no fallback to older files."""
    latest_files = latest(files, ["collector_id"], ["file_name", "file_id"])
    return latest(
        filter_valid_lines(read_lines(latest_files, schema)),
        ["collector_id"],
        ["line_no"],
    )


def _split_lines(files: DataFrame, column_names: list[str]) -> DataFrame:
    """Explode files into lines and split each line into ``fields``.

    ``places`` holds the header positions of ``column_names``, computed once per file.
    """
    content = F.col("content")
    first_line = F.get("lines", 0)
    header = F.when(F.col("is_empty"), F.array()).otherwise(split_fields(first_line))
    positions = F.transform(
        F.lit(column_names), lambda name: F.array_position("header", name).cast("int")
    )
    per_file = with_columns_evaluated_once(
        files, lines=split_lines(content), is_empty=content == ""
    )
    per_line = (
        with_columns_evaluated_once(per_file, first_line=first_line, header=header)
        .withColumn("places", positions)
        .select("*", F.posexplode("lines").alias("line_no", "line"))
        .withColumn("line_no", F.col("line_no") + 1)
        .drop("content", "lines", "is_empty")
    )
    return with_columns_evaluated_once(per_line, fields=split_fields(F.col("line")))


def _classify_line() -> Column:
    line = F.col("line")
    field_count_diff = F.array_size("fields") - F.array_size("header")
    return (
        F.when(F.col("line_no") == 1, HEADER)
        .when(line == "", BLANK)
        .when(line == F.col("first_line"), REPEATED_HEADER)
        .when(field_count_diff > 0, TOO_MANY_FIELDS)
        .when(field_count_diff < 0, TOO_FEW_FIELDS)
        .when(F.isnull("timestamp") | F.isnull("city"), BAD_KEY)
        .otherwise(GOOD)
    )


def _get_field(place: Column) -> Column:
    """Return the field at the 1-based position ``place``, or null if it is empty or missing."""
    text = F.get("fields", place - 1)
    return F.when(text != "", text)
