"""Tables that are replaced as a whole while others read them.

Each version is a folder of its own, named by a moment in microseconds.  A version
counts once Spark has marked it as complete, so readers go from one whole table to
the next, and a run that stops midway changes nothing for them.  Old versions stay
until someone removes them, as running jobs may still read them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def latest_version(spark: SparkSession, folder: str) -> tuple[str, int] | None:
    """Path and moment of the newest complete version in ``folder``, None if there is none."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    names = [mark.getPath().getParent().getName() for mark in found]
    return (f"{folder}/{max(names)}", int(max(names).split("-")[0])) if names else None


def publish(table: DataFrame, folder: str, moment: int | None = None) -> DataFrame:
    """Write ``table`` as the newest version in ``folder`` and return it as read back.

    ``moment`` says up to when the table holds everything, by default up to now.
    """
    moment = time.time_ns() // 1000 if moment is None else moment
    path = f"{folder}/{moment:020d}-{uuid.uuid4().hex[:12]}"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
