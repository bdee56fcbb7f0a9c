"""Input tables stored as ``<folder>/<name>.parquet`` (a file or a folder of files)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one input table."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when its files give fewer splits than that.

    Large tables already split into many more partitions than slots and are
    returned unchanged; a small table stored as one row group would
    otherwise be processed (e.g. JSON-parsed) by a single task.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table; new files under it are picked up as they arrive.

    A table stored as a single file is streamed from its folder with a file
    name filter, since the file source watches folders.  A batch takes all
    files that are there unless ``max_files_per_trigger`` sets a limit.
    """
    path = table_path(folder, name)
    table = spark.read.parquet(path)
    schema, files = table.schema, table.inputFiles()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.basename(files[0] if files else "") != os.path.basename(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
