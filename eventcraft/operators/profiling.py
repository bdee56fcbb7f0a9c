"""Profiling of raw and bronze rows: totals, value frequencies, payload keys, skew and lateness.

These run before (or beside) validation to show what producers send.
Every profile is a grouped aggregate; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcraft.functions import json_field, parse_payload

PROFILED_COLUMNS = ("event_type", "country", "device")


def profile_totals(bronze: DataFrame) -> DataFrame:
    """Rows, rows without product, rows without price and the exact sum of every price present."""
    return bronze.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("product_id").isNull()).alias("missing_product_id"),
        F.count_if(F.col("price").isNull()).alias("missing_price"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("price_sum"),
    )


def profile_value_counts(bronze: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS) -> DataFrame:
    """Frequency table per column, NULL counted as a value, most common first.

    The columns are unpivoted into (column_name, value) pairs so one scan
    and one shuffle serve all of them.
    """
    pairs = bronze.select(*columns).unpivot([], list(columns), "column_name", "value")
    return (
        pairs.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("column_name", F.desc("rows"), F.col("value").asc_nulls_last())
    )


def payload_key_census(raw: DataFrame, payload_col: str = "raw_event") -> DataFrame:
    """Per top-level key of object payloads: rows holding it, rows where it is JSON null or an object."""
    members = F.try_variant_get(parse_payload(payload_col), "$", "map<string,variant>")
    entries = raw.select(F.explode(members).alias("key_name", "value"))
    return entries.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("present_rows"),
        F.count_if(F.is_variant_null("value")).alias("null_rows"),
        F.count_if(F.schema_of_variant("value").startswith("OBJECT")).alias("object_rows"),
    )


def hot_users(bronze: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` users with the most rows and their share of all rows (NULL users in the divisor).

    The per-user counts are combined map-side, so the heaviest user never
    concentrates in one task; the top-k is a distributed take-ordered.
    """
    total = bronze.select(F.count(F.lit(1))).scalar()
    counts = (
        bronze.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), "user_id")
        .limit(top)
    )
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("rows"), "user_id")).cast("int")
    )
    return ranked.select("rank", "user_id", "rows", (F.col("rows") / total).cast("double").alias("share"))


def late_arrival_report(clean: DataFrame) -> DataFrame:
    """Clean rows per lag in days between the load date and the event date (negative when clocks run ahead)."""
    total = clean.select(F.count(F.lit(1))).scalar()
    lag = F.datediff(F.to_date("loaded_at"), F.col("event_date")).cast("int")
    return (
        clean.select(lag.alias("lag_days"), "user_id")
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("user_id").alias("users"))
        .select("lag_days", "rows", "users", (F.col("rows") / total).cast("double").alias("share"))
    )


def load_audit(raw: DataFrame, payload_col: str = "raw_event") -> DataFrame:
    """Per raw load: files, rows, distinct event ids and rows without an event id."""
    event_id = json_field(parse_payload(payload_col), "event_id")
    return (
        raw.select("loaded_at", "source_filename", event_id.alias("event_id"))
        .groupBy("loaded_at")
        .agg(
            F.countDistinct("source_filename").alias("file_count"),
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("event_id").alias("distinct_event_ids"),
            F.count_if(F.col("event_id").isNull()).alias("rows_without_event_id"),
        )
    )


def canonical_payload(payload_col: str = "raw_event"):
    """Payload text normalised as parsed JSON (key order and spacing do not matter)."""
    return F.coalesce(F.to_json(parse_payload(payload_col)), F.col(payload_col))


def reloaded_files(raw: DataFrame, payload_col: str = "raw_event") -> DataFrame:
    """Files loaded more than once, with row counts of the first and last load and how many rows changed.

    A row of the last load counts as changed when its parsed payload equals
    no payload of the file's first load; this is an anti join on
    (file, canonical payload), not a pairwise comparison.
    """
    rows = raw.select("source_filename", "loaded_at", canonical_payload(payload_col).alias("_payload"))
    spans = (
        rows.groupBy("source_filename")
        .agg(
            F.countDistinct("loaded_at").alias("load_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("load_count") >= 2)
    )
    tagged = rows.join(spans, "source_filename")
    first = tagged.where(F.col("loaded_at") == F.col("first_loaded_at"))
    last = tagged.where(F.col("loaded_at") == F.col("last_loaded_at"))
    changed = (
        last.join(first.select("source_filename", "_payload").distinct(), ["source_filename", "_payload"], "left_anti")
        .groupBy("source_filename")
        .agg(F.count(F.lit(1)).alias("changed_rows"))
    )
    counts = tagged.groupBy("source_filename").agg(
        F.count_if(F.col("loaded_at") == F.col("first_loaded_at")).alias("first_load_rows"),
        F.count_if(F.col("loaded_at") == F.col("last_loaded_at")).alias("last_load_rows"),
    )
    return (
        spans.join(counts, "source_filename")
        .join(changed, "source_filename", "left")
        .select(
            "source_filename", "load_count", "first_loaded_at", "last_loaded_at",
            "first_load_rows", "last_load_rows",
            F.coalesce(F.col("changed_rows"), F.lit(0).cast("bigint")).alias("changed_rows"),
        )
    )
