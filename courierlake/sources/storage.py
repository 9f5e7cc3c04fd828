"""Small files and folder checks through Hadoop's file systems, which reach whatever Spark reads."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, at = _at(spark, path)
    return fs.exists(at)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    fs, at = _at(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(at)] if fs.exists(at) else []


def entries(spark: SparkSession, path: str) -> Iterator[tuple[str, bool]]:
    """Name of each entry of a folder, and whether it is a folder too."""
    fs, at = _at(spark, path)
    found = fs.listStatusIterator(at)
    while found.hasNext():
        entry = found.next()
        yield entry.getPath().getName(), entry.isDirectory()


def count_files(spark: SparkSession, path: str) -> int:
    """Files in a folder and all folders below it."""
    fs, at = _at(spark, path)
    return fs.getContentSummary(at).getFileCount()


def size(spark: SparkSession, path: str) -> int:
    """Bytes in a file, or in all files of a folder."""
    fs, at = _at(spark, path)
    return fs.getContentSummary(at).getLength()


def mark(spark: SparkSession, path: str, done: bool) -> None:
    """Write a marker: empty when the work it stands for is done, else one byte."""
    fs, at = _at(spark, path)
    out = fs.create(at, True)
    if not done:
        out.write(1)
    out.close()


def is_done(spark: SparkSession, path: str) -> bool:
    fs, at = _at(spark, path)
    return fs.exists(at) and fs.getFileStatus(at).getLen() == 0
