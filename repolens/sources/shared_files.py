"""Files that tasks write and read themselves, through Arrow's file systems."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme Spark would use for it.

    A path without a scheme means the cluster's default file system to Spark's
    readers and writers, but a machine's own disk to other libraries.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return target.makeQualified(system.getUri(), system.getWorkingDirectory()).toString()


def open_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a qualified path, and the path inside it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)
