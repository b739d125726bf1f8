"""Read collector directories into DataFrames with the same layout as the file input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.storage.files import list_input_files

SNAPSHOT_PATTERN = "*.json"
FEATURE_PATTERN = "features_*.csv"
BACKUP_PATTERN = "feature_store_backup_*.csv"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_PATH_HASH_BITS = 30


def read_folder(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read matching files under ``path`` recursively, one row per file.

    The columns are ``file_id``, ``collector_id``, ``file_name`` and ``content``. Each subdirectory
    represents one collector. File IDs increase with modification time, so the latest version of
    a document has the highest ID.
    """
    files = spark.read.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, **_reader_options(pattern)
    )
    return _to_documents(files).union(_to_empty_documents(files))


def read_folder_stream(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Stream incoming files with the same schema as :func:`read_folder`.

    An empty file triggers a micro-batch but yields no row, so union the batch with
    :func:`list_empty_files`.
    """
    files = spark.readStream.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, **_reader_options(pattern)
    )
    return _to_documents(files)


def list_empty_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Return the :func:`read_folder` rows for empty files, without opening any file."""
    return _to_empty_documents(
        spark.read.load(
            path, "binaryFile", _BINARY_FILE_SCHEMA, **_reader_options(pattern)
        )
    )


def _reader_options(pattern: str) -> dict[str, str]:
    return {"pathGlobFilter": pattern, "recursiveFileLookup": "true"}


def _to_empty_documents(files: DataFrame) -> DataFrame:
    """Build rows for empty files, which Spark lists as inputs but returns no rows for."""
    decoded_uri = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    input_paths = list_input_files(files).select(
        F.regexp_replace(decoded_uri, ":///", ":/").alias("path")
    )
    empty_files = input_paths.join(files.select("path"), "path", "left_anti")
    return _to_documents(
        empty_files.withColumns(
            {"modificationTime": F.timestamp_seconds(F.lit(0)), "content": F.lit("")}
        )
    )


def _to_documents(files: DataFrame) -> DataFrame:
    mtime_bits = F.shiftleft(F.unix_seconds("modificationTime"), _PATH_HASH_BITS)
    return files.select(
        (mtime_bits + F.pmod(F.xxhash64("path"), F.lit(1 << _PATH_HASH_BITS))).alias(
            "file_id"
        ),
        F.xxhash64(F.regexp_replace("path", "/[^/]*$", "")).alias("collector_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").cast("string").alias("content"),
    )
