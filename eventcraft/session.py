"""Session-level settings and the shared working folder.

Jobs that cut lineage or publish tables need a folder that every executor
can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
it is read from the session and only set here when it is missing, which is
the case for local runs and tests.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Partitioned tables are found by listing their folder, so repointing a
    # table to a new version folder needs no partition bookkeeping.
    "spark.sql.hive.manageFilesourcePartitions": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the pipeline relies on (UTC session zone, AQE)."""
    for key, value in _DEFAULT_CONF.items():
        spark.conf.set(key, value)
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder, from ``spark.checkpoint.dir``.

    When a local session names none, a fresh private folder is created and
    registered as the checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = os.path.dirname(current.rstrip("/"))
    if not base:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
        base = tempfile.mkdtemp(prefix="eventcraft-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


_collecting: list[list[str]] = []


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the shared working folder for one run of one job."""
    path = f"{shared_dir(spark)}/eventcraft/{label}-{uuid.uuid4().hex[:12]}"
    for made in _collecting:
        made.append(path)
    return path


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the run folders made inside the block when it ends; take a folder off the list to keep it."""
    made: list[str] = []
    _collecting.append(made)
    try:
        yield made
    finally:
        _collecting.remove(made)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a run folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor never sends the job back past this point.  The shuffle files that
    produced the table are dropped as soon as it is written.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
