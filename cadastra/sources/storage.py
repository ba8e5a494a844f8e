"""Paths on any storage. The driver asks Hadoop's file systems; tasks open files through Arrow's.

Arrow reaches local folders, HDFS (with the Hadoop client library on the executors) and the common
object stores, by the URI that Spark uses too.
"""

from __future__ import annotations

from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def _resolved(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any storage that Spark reads."""
    system, target = _resolved(spark, path)
    return system.exists(target)


def full_uri(spark: SparkSession, path: str) -> str:
    """The path with its scheme and host, so that tasks find the storage that the session means."""
    system, target = _resolved(spark, path)
    return system.makeQualified(target).toString()


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a URI, and the path in it. Blanks and accents in the URI are taken as they are."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/?=&@") if ":/" in uri else uri)
