"""Directory and small-file utilities for the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in ``path``."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def measure(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the entries in ``folder`` that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    matches = fs.globStatus(hadoop_path)
    if not matches:
        return []
    # Join the paths in the JVM to avoid one Py4J call per match.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0"))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, without copying the list out of the JVM."""
    spark = df.sparkSession
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    input_files = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    num_partitions = spark.sparkContext.defaultParallelism
    uris = spark._jsc.sc().parallelize(input_files, num_partitions, encoder.clsTag())
    return DataFrame(spark._jsparkSession.createDataset(uris, encoder), spark).toDF(
        "uri"
    )


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _get_filesystem_and_path(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _get_filesystem_and_path(spark, path)[1]):
        raise OSError(f"Could not create {path}.")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
