"""File operations that the DataFrame API does not provide, implemented with the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the recursive total for a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write a single file at exactly `path`, which Spark's writers cannot do. Holds one line in memory at a time."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        for line in lines:
            stream.write(f"{line}\n".encode())
    finally:
        stream.close()


def fingerprint(spark: SparkSession, path: str) -> int:
    """Hash the paths, sizes and modification times of the files at `path`, without reading their contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return (
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        or 0
    )


def percent_decode(uri_part: Column) -> Column:
    """Decode a percent-encoded file name or path from Spark's `_metadata` column."""
    return F.url_decode(F.replace(uri_part, F.lit("+"), F.lit("%2B")))


def relative_path(spark: SparkSession, uri_column: str, path: str) -> Column:
    """Return file paths relative to `path`, or to its enclosing directory if `path` is a file or glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    base_dir = fs.makeQualified(hadoop_path)
    while not fs.isDirectory(base_dir):
        base_dir = base_dir.getParent()
    without_scheme = percent_decode(
        F.regexp_replace(uri_column, r"^[^:/]+:(//[^/]*)?", "")
    )
    return F.substr(
        without_scheme, F.lit(len(base_dir.toUri().getPath().rstrip("/")) + 2)
    )
