"""Streaming over the raw table as loads arrive.

* ``stream_bronze_append`` types raw rows into bronze with an append-only
  Parquet sink; the sink's commit log and the source offsets in the
  checkpoint make restarts neither lose nor repeat rows.
* The running aggregates keep *partial* aggregates: every micro-batch is
  reduced to one row per grouping key and written under its batch id with
  overwrite, so a replayed batch replaces itself.  Readers fold the
  partials with the same (associative) aggregation.  State therefore lives
  in the sink, not in executor memory, and grows only with new keys.
* ``stream_event_counts_daily`` uses Spark's own state store instead: its
  key space (dates x event types) is small, so a complete-mode aggregation
  published anew per batch is the simplest correct sink.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcraft.operators.bronze import bronze_events
from eventcraft.operators.validation import first_failing_rule, row_rules
from eventcraft.sources.warehouse import Warehouse

Partial = Callable[[DataFrame], DataFrame]


def rule_reason(passed: str | None = "passed"):
    """Rules 1-11 of validation (no duplicate rule): first reason, else ``passed``."""
    return first_failing_rule(row_rules(), F.lit(passed) if passed is not None else None)


def stream_bronze_append(
    raw_stream: DataFrame,
    sink: str,
    checkpoint: str,
    run_ts: dt.datetime | None = None,
    available_now: bool = True,
):
    """Start typing a raw stream into bronze Parquet files under ``sink``; returns the streaming query."""
    writer = (
        bronze_events(raw_stream, run_ts)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_partials(
    stream: DataFrame,
    partial: Partial,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start a query writing ``partial(batch)`` of each micro-batch to ``sink/batch_id=<n>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_partials(spark: SparkSession, sink: str, schema) -> DataFrame:
    """All partial rows written so far (an empty frame before the first batch)."""
    try:
        return spark.read.schema(schema).parquet(sink).select(*schema.fieldNames())
    except Exception as err:  # the folder does not exist before the first micro-batch
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


# ---------------------------------------------------------------- rule counts per load


def rule_counts_partial(bronze_batch: DataFrame) -> DataFrame:
    return bronze_batch.groupBy("loaded_at", rule_reason().alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def rule_counts_fold(partials: DataFrame) -> DataFrame:
    return partials.groupBy("loaded_at", "reason").agg(F.sum("rows").cast("bigint").alias("rows"))


# ---------------------------------------------------------------- first-seen events


def first_seen_partial(bronze_batch: DataFrame) -> DataFrame:
    """Per event id and load: copies in this batch (the load time is kept to count loads exactly)."""
    return (
        bronze_batch.where(F.col("event_id").isNotNull())
        .groupBy("event_id", "loaded_at")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def first_seen_fold(partials: DataFrame) -> DataFrame:
    return partials.groupBy("event_id").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.sum("copies").cast("bigint").alias("copies"),
        F.countDistinct("loaded_at").alias("loads"),
    )


# ---------------------------------------------------------------- user totals


def user_totals_partial(bronze_batch: DataFrame) -> DataFrame:
    is_purchase = F.col("event_type") == "purchase"
    return (
        bronze_batch.where(rule_reason(None).isNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_purchase).alias("purchases"),
            F.sum(F.when(is_purchase, F.col("price"))).cast("decimal(20,2)").alias("spend"),
            F.max("event_timestamp").alias("last_event_at"),
        )
    )


def user_totals_fold(partials: DataFrame) -> DataFrame:
    return partials.groupBy("user_id").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(20,2)").alias("spend"),
        F.max("last_event_at").alias("last_event_at"),
    )


# ---------------------------------------------------------------- daily counts (state store)


def event_counts_daily(bronze_stream: DataFrame) -> DataFrame:
    """Running rule-passing events per event date and type; late rows restate their own date."""
    return (
        bronze_stream.where(rule_reason(None).isNull())
        .groupBy("event_date", "event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.max("loaded_at").alias("last_loaded_at"))
    )


def stream_event_counts_daily(
    bronze_stream: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    available_now: bool = True,
):
    """Start a complete-mode aggregation that publishes its current result as ``gold.event_counts_daily`` per batch.

    Readers see the result of the last batch until the next one is fully written.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        wh.publish(batch, "gold", "event_counts_daily")

    writer = (
        event_counts_daily(bronze_stream)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
