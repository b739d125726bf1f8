"""Data quality checks for the collectors' daily CSV files and their backups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom import catalog, schemas
from airloom.functions.numeric import parse_number
from airloom.operators.frames import named
from airloom.sources import feature_files as ff

_LINE_STATUS_COUNTS = {
    "n_blank": ff.BLANK,
    "n_headers": ff.REPEATED_HEADER,
    "n_wide": ff.TOO_MANY_FIELDS,
    "n_narrow": ff.TOO_FEW_FIELDS,
    "n_bad_key": ff.BAD_KEY,
    "n_good": ff.GOOD,
}
_INTEGER_PATTERN = r"\A[+-]?\d+\z"


def feature_file_audit(files: DataFrame) -> DataFrame:
    """Validate each file's lines against its header and count them by status."""
    status_counts = {
        name: F.count_if(F.col("verdict") == status)
        for name, status in _LINE_STATUS_COUNTS.items()
    }
    return (
        ff.read_lines(files)
        .groupBy("file_id", F.array_size("header").alias("n_columns"))
        .agg(*named(status_counts))
    )


def store_status(files: DataFrame) -> DataFrame:
    """Summarize each collector's backup: file count, restorable rows and latest file.

    A CSV reader fails on a line with more fields than the header, so such a file restores no rows.
    """
    is_backup = F.col("folder") == ff.BACKUP_FOLDER
    line_status = F.col("verdict")
    # Skip parsing non-backup files; they are only needed to keep their collector in the result.
    files_to_parse = files.withColumn(
        "content", F.when(is_backup, F.col("content")).otherwise("")
    )
    file_stats = (
        ff.read_lines(files_to_parse)
        .groupBy(
            "file_id",
            "collector_id",
            F.when(is_backup, F.col("file_name")).alias("backup"),
        )
        .agg(
            F.count_if(~line_status.isin(ff.HEADER, ff.BLANK)).alias("n_rows"),
            F.bool_and(line_status != ff.TOO_MANY_FIELDS).alias("readable"),
        )
    )
    return file_stats.groupBy("collector_id").agg(
        F.count("backup").alias("backup_files"),
        F.sum(F.when(F.col("readable"), F.col("n_rows")).otherwise(0)).alias(
            "total_rows"
        ),
        F.coalesce(F.max("backup"), F.lit("none")).alias("last_backup"),
        F.lit(len(catalog.FEATURE_SCHEMA)).alias("feature_count"),
    )


def backup_reconcile(files: DataFrame) -> DataFrame:
    """Return keys that differ between a collector's daily files and backups, with a ``finding``."""
    valid_lines = ff.filter_valid_lines(
        ff.read_lines(files, schemas.record(aqi=schemas.DOUBLE))
    )
    folders = (ff.FEATURES_FOLDER, ff.BACKUP_FOLDER)

    def get_latest_aqi(folder: str) -> Column:
        line = F.when(F.col("folder") == folder, F.struct("file_id", "line_no", "aqi"))
        return F.max(line)["aqi"]

    finding = (
        F.when(F.col("n_backup") == 0, "not_backed_up")
        .when(F.col("n_features") == 0, "only_in_backup")
        .when(~F.col("features_aqi").eqNullSafe(F.col("backup_aqi")), "value_differs")
        .when(F.col("n_features") != F.col("n_backup"), "count_differs")
    )
    folder_aggs = {
        f"n_{folder}": F.count_if(F.col("folder") == folder) for folder in folders
    }
    folder_aggs |= {f"{folder}_aqi": get_latest_aqi(folder) for folder in folders}
    return (
        valid_lines.groupBy("timestamp", "collector_id", "city")
        .agg(*named(folder_aggs))
        .select(
            "collector_id", "city", "timestamp", *folder_aggs, finding.alias("finding")
        )
        .filter(F.col("finding").isNotNull())
    )


def store_type_inference(files: DataFrame) -> DataFrame:
    """Infer each CSV column's store type and count the values that fail numeric conversion."""
    cells = ff.filter_valid_lines(ff.read_lines(files)).select(
        F.inline(F.arrays_zip("header", "fields"))
    )
    value = F.col("fields")
    is_number = parse_number(value).isNotNull()
    column_stats = cells.groupBy(F.col("header").alias("column_name")).agg(
        F.count("*").alias("n_values"),
        F.count_if(value == "").alias("n_empty"),
        F.count_if(is_number).alias("n_numbers"),
        F.bool_and(F.when(is_number, value.rlike(_INTEGER_PATTERN))).alias("all_whole"),
    )
    declared_types = {
        field.name: catalog.get_store_type(field.dataType)
        for field in catalog.FEATURE_SCHEMA
        if field.dataType in (schemas.STRING, schemas.TIMESTAMP)
    }
    declared_type_map = F.map_from_arrays(
        F.lit(list(declared_types)), F.lit(list(declared_types.values()))
    )
    declared_type = F.try_element_at(declared_type_map, "column_name")
    numeric_type = F.when(F.col("all_whole"), "bigint").otherwise("double")
    n_non_numeric = F.col("n_values") - F.col("n_empty") - F.col("n_numbers")
    return column_stats.select(
        "column_name",
        F.coalesce(declared_type, numeric_type).alias("store_type"),
        "n_values",
        "n_empty",
        F.when(declared_type.isNull(), n_non_numeric).otherwise(0).alias("n_lost"),
    )
