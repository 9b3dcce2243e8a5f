"""Outputs that later runs replace without deleting anything.

Every write goes to a new version: a subfolder of the output's path, named for the time.  Readers take the
newest complete one, so a run that fails leaves the last result in force, and a job that reads an output
while it is replaced keeps what it reads.  Older versions stay until their owner deletes them.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import SparkSession

MARKER = "_SUCCESS"
_NAME = re.compile(r"[0-9]{20}")


def new_version() -> str:
    """A name that sorts after all earlier ones.  One run gives all its outputs the same."""
    return f"{time.time_ns():020d}"


def _files(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none when it doesn't exist."""
    place, files = _files(spark, path)
    return [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern of the file system, in order."""
    place, files = _files(spark, pattern)
    return sorted(f.getPath().toString() for f in files.globStatus(place) or [])


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Declare a version of several parts complete; Spark does this itself for a single table."""
    place, files = _files(spark, f"{folder}/{MARKER}")
    files.create(place, True).close()


def newest(spark: SparkSession, path: str) -> str:
    """The newest complete version of an output, or `path` itself when it holds none."""
    path = path.rstrip("/")
    for name in sorted(filter(_NAME.fullmatch, names_in(spark, path)), reverse=True):
        if MARKER in names_in(spark, f"{path}/{name}"):
            return f"{path}/{name}"
    return path
