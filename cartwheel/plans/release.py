"""Outputs of a run that become current all at once.

A run writes into a folder of its own, ``releases/<kind>/<number>-<id>``, and marks
it when the last output is complete. Readers take the newest marked folder, so
they never see outputs of two runs mixed, and a run that stops or fails leaves the
previous release current. Creating the marker is one atomic step on HDFS and object
stores alike. Old releases stay until their owner deletes them.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

from cartwheel.session import output_path

_MARKER = "_RELEASED"


class NoReleaseError(LookupError):
    """Nothing has been released yet."""


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _names(spark: SparkSession, pattern: str) -> list[str]:
    """Release folders that match, oldest first."""
    fs, p = _fs(spark, pattern)
    found = [s.getPath() for s in fs.globStatus(p) or ()]
    return sorted((q.getParent() if q.getName() == _MARKER else q).getName() for q in found)


def begin(spark: SparkSession, kind: str, root: str | None = None) -> str:
    """Folder for the outputs of a new release."""
    home = output_path(spark, "releases", kind, root=root)
    last = max(_names(spark, posixpath.join(home, "*")), default="0")
    return posixpath.join(home, f"{int(last.split('-')[0]) + 1:08d}-{uuid.uuid4().hex[:8]}")


def complete(spark: SparkSession, folder: str) -> None:
    """Make the release in ``folder`` current."""
    fs, p = _fs(spark, posixpath.join(folder, _MARKER))
    fs.create(p, False).close()


def current(spark: SparkSession, kind: str, root: str | None = None) -> str:
    """Folder of the newest complete release."""
    home = output_path(spark, "releases", kind, root=root)
    names = _names(spark, posixpath.join(home, "*", _MARKER))
    if not names:
        raise NoReleaseError(f"no complete release under {home}")
    return posixpath.join(home, names[-1])
