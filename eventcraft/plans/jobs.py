"""End-to-end jobs: the daily incremental build and the full refresh.

They are plain functions over a ``Warehouse``; scheduling and retries are
left to whatever orchestrator calls them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcraft.operators import bronze as bronze_ops
from eventcraft.operators import gold, incremental, marts, quality, validation
from eventcraft.plans.models import EventModels
from eventcraft.session import temporary_folders
from eventcraft.sources import landing as landing_io
from eventcraft.sources.warehouse import Warehouse, for_each_table, is_large

MARTS = ("dim_users", "dim_products", "dim_dates", "fact_events", "fact_purchases")
GOLD = ("gold_daily_metrics", "gold_events_by_type_daily", "gold_revenue_by_country_daily",
        "gold_conversion_funnel_daily")


class StaleSourceError(RuntimeError):
    """The newest raw load is too old; the build stops before the models."""


@dataclass
class RunResult:
    freshness: str
    new_raw_rows: int = 0
    failed_loads: list = field(default_factory=list)
    checks: DataFrame | None = None
    failed_checks: list = field(default_factory=list)


def publish_silver(wh: Warehouse, models: EventModels) -> None:
    """Clean and rejected tables from one validation pass and one write.

    Bronze lies by load, and most events of a load are of the day before it.
    These stay where they are; only the others are gathered by date.  The files
    also hold what ``fact_events`` adds to the clean rows.
    """
    rows = marts.with_fact_columns(validation.silver_rows(models.validated, models.run_ts), models.run_ts)
    large = is_large(models.bronze)
    if large:
        in_place = ~F.col("rejected") & (F.datediff("loaded_at", "event_date") == 1)
        rows = rows.where(in_place).unionAll(rows.where(~in_place).hint("rebalance", "rejected", "event_date"))
    wh.publish_split(
        rows, "silver", "rejected",
        {"false": ("silver_events_clean", validation.CLEAN_COLUMNS), "true": ("silver_events_rejected", validation.REJECTED_COLUMNS)},
        partition_by=["event_date"], in_place=large)


def publish_bronze(wh: Warehouse, raw: DataFrame, run_ts: dt.datetime | None) -> None:
    """Type the whole raw table, which lies in the order of its loads, into bronze."""
    rows = bronze_ops.bronze_events(raw, run_ts)
    wh.publish(rows.withColumn("added_by", bronze_ops.added_by(F.col("loaded_at"))), "bronze", "bronze_events", ["added_by"], raw)
    _note_merged(wh, wh.table("bronze", "bronze_events"))


def merge_new_loads(wh: Warehouse, raw: DataFrame, run_ts: dt.datetime | None) -> None:
    """Type the raw loads that bronze lacks and merge them; partitions without changed events keep their files.

    ``bronze.merged_loads`` holds the newest load merged so far and is written
    last.  A merge that was stopped halfway is therefore done again in full.
    """
    if not wh.exists("bronze", "merged_loads"):
        return publish_bronze(wh, raw, run_ts)
    merged = wh.table("bronze", "merged_loads")
    rows = bronze_ops.bronze_events(bronze_ops.filter_new_rows(raw, merged), run_ts)
    new = wh.publish(rows.withColumn("added_by", bronze_ops.added_by(F.col("loaded_at"))), "bronze", "new_events")
    until = merged.select(F.coalesce(F.max(bronze_ops.added_by(F.col("loaded_at"))), F.lit(0))).scalar()
    target = wh.table("bronze", "bronze_events").where(F.col("added_by") <= until)
    merged_rows = incremental.merge_changed_partitions(target, new, "added_by")
    wh.replace_partitions(merged_rows, "bronze", "bronze_events", "added_by", laid_out=target)
    _note_merged(wh, merged.unionByName(new.select("loaded_at")))


def _note_merged(wh: Warehouse, loads: DataFrame) -> None:
    wh.publish(loads.select(F.max("loaded_at").alias("loaded_at")), "bronze", "merged_loads")


def run_incremental(
    spark: SparkSession,
    wh: Warehouse,
    raw: DataFrame | None,
    catalog: DataFrame,
    run_ts: dt.datetime,
    as_of: dt.datetime,
    landing: str | None = None,
    enforce_freshness: bool = True,
) -> RunResult:
    """One daily run: load, seed, snapshot, freshness gate, bronze merge, silver, marts, gold, checks.

    ``raw`` is the raw table as the loader left it (or ``None`` to use the
    warehouse's own raw table, fed from ``landing``).  Only loads newer than
    bronze's newest are typed and merged; everything downstream is rebuilt
    from the whole bronze table.  A rerun with no new input changes only
    audit stamps.  Raises ``StaleSourceError`` when freshness is ``error``
    (unless ``enforce_freshness`` is off, e.g. for a backfill).
    """
    with temporary_folders(spark):
        return _run_incremental(spark, wh, raw, catalog, run_ts, as_of, landing, enforce_freshness)


def _run_incremental(spark, wh, raw, catalog, run_ts, as_of, landing, enforce_freshness) -> RunResult:
    wh.ensure_layers()
    result = RunResult(freshness="error")

    if landing is not None:
        state = wh.location("raw", "landing_state")
        rows = wh.stored_at("raw", "raw_events")
        earlier = landing_io.read_raw_folder(spark, rows).select("loaded_at")
        if raw is not None:
            earlier = earlier.unionAll(raw.select("loaded_at"))
        newest = earlier.agg(F.max("loaded_at")).first()[0]
        # Always after all loads so far, so that bronze takes late files too.
        loaded_at = max(as_of, newest + dt.timedelta(microseconds=1)) if newest else as_of
        result.failed_loads = landing_io.load_raw(
            spark, landing, rows, f"{state}/checkpoint", f"{state}/failures", loaded_at
        )
        loaded = landing_io.read_raw_folder(spark, rows)
        if not loaded.isEmpty():
            wh.point("raw", "raw_events", rows, landing_io.RAW_SCHEMA, ["batch_id"])
        raw = loaded if raw is None else raw.unionByName(loaded)
    if raw is None:
        raise ValueError("no raw table: pass raw rows or a landing folder")

    wh.publish(catalog, "seeds", "products")
    wh.publish(marts.catalog_conflicts(catalog), "seeds", "catalog_conflicts")
    products = wh.table("seeds", "products")
    history = wh.table("snapshots", "products_snapshot") if wh.exists("snapshots", "products_snapshot") else None
    wh.publish(incremental.snapshot_scd2(history, products), "snapshots", "products_snapshot")

    result.freshness = quality.source_freshness(raw, as_of).first()["status"]
    if result.freshness == "error" and enforce_freshness:
        raise StaleSourceError(f"newest raw load is too old at {as_of}")

    merge_new_loads(wh, raw, run_ts)
    publish_models(wh, products, run_ts)

    # One row per declared check (a fixed, small number), evaluated once.
    checks = quality.quality_report(published_tables(wh, raw))
    rows = checks.collect()
    result.checks = spark.createDataFrame(rows, checks.schema)
    result.failed_checks = [r.asDict() for r in rows if r["status"] != "pass"]
    wh.clear_replaced()
    return result


def erase_users(
    spark: SparkSession, wh: Warehouse, user_ids: Sequence[str], run_ts: dt.datetime
) -> DataFrame:
    """Erase users from the raw table and rebuild all that was made from it; row counts before and after.

    Bronze is typed anew from the remaining raw rows, so another user's copy of
    an event id may become clean.  Replaced copies of the tables are emptied;
    no file of the warehouse holds the users afterwards.  Staged files are not
    touched.
    """
    with temporary_folders(spark):
        return _erase_users(spark, wh, user_ids, run_ts)


def _erase_users(spark: SparkSession, wh: Warehouse, user_ids: Sequence[str], run_ts: dt.datetime) -> DataFrame:
    before = _row_counts(wh)
    raw = wh.table("raw", "raw_events")
    by_batch = [c for c in raw.columns if c == "batch_id"]  # the loader adds its batches beside the kept ones
    wh.publish(bronze_ops.without_users(raw, user_ids), "raw", "raw_events", partition_by=by_batch)
    publish_from_raw(wh, run_ts)
    after = _row_counts(wh)
    # Rows of the last load may hold the users too.
    if wh.exists("bronze", "new_events"):
        wh.publish(wh.table("bronze", "new_events").limit(0), "bronze", "new_events")
    wh.clear_replaced()
    return spark.createDataFrame(
        [(name, before[name], after[name]) for name in before], "table_name string, rows_before bigint, rows_after bigint")


def publish_from_raw(wh: Warehouse, run_ts: dt.datetime) -> None:
    """Type the whole raw table into bronze, then publish silver, marts and gold."""
    publish_bronze(wh, wh.table("raw", "raw_events"), run_ts)
    publish_models(wh, wh.table("seeds", "products"), run_ts)


def publish_models(wh: Warehouse, products: DataFrame, run_ts: dt.datetime) -> None:
    """Silver, marts and gold, each built from the published tables before it.

    There is a row of ``fact_events`` for each clean event, so both tables share their files.
    """
    models = EventModels(wh.table("bronze", "bronze_events"), products=products, run_ts=run_ts)
    publish_silver(wh, models)
    models.use(clean=wh.table("silver", "silver_events_clean"))
    wh.share("marts", "fact_events", models.fact_events, ("silver", "silver_events_clean"), ["event_date"])
    for_each_table(lambda name: wh.publish(
        getattr(models, name), "marts", name, ["event_date"] if name == "fact_purchases" else [], models.clean),
        [name for name in MARTS if name != "fact_events"])
    models.use(fact_events=wh.table("marts", "fact_events"), fact_purchases=wh.table("marts", "fact_purchases"))
    for_each_table(lambda name: wh.publish(getattr(models, name), "gold", name), GOLD)


def _row_counts(wh: Warehouse) -> dict[str, int]:
    tables = {"raw_events": "raw", "bronze_events": "bronze", "silver_events_clean": "silver",
              "silver_events_rejected": "silver"} | dict.fromkeys(MARTS, "marts") | dict.fromkeys(GOLD, "gold")
    return {name: wh.table(layer, name).count() for name, layer in tables.items()}


def published_tables(wh: Warehouse, raw: DataFrame) -> dict[str, DataFrame]:
    """The tables the quality suite reads, as published."""
    names = {
        "silver": ("silver_events_clean", "silver_events_rejected"),
        "marts": MARTS,
        "gold": GOLD,
    }
    tables = {"raw_events": raw}
    for layer, tables_in_layer in names.items():
        for name in tables_in_layer:
            tables[name] = wh.table(layer, name)
    return tables


def run_full_refresh(spark: SparkSession, wh: Warehouse, raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Replay all raw rows into bronze, clean, rejected and the four script-form reports.

    No merge and no star schema: older copies of resent events stay in
    bronze and are rejected as duplicates.  Returns the published
    daily_metrics_single_pass table.
    """
    wh.ensure_layers()
    wh.publish(bronze_ops.bronze_events(raw, run_ts), "bronze", "bronze_events")
    models = EventModels(wh.table("bronze", "bronze_events"), run_ts=run_ts)
    publish_silver(wh, models)
    clean = wh.table("silver", "silver_events_clean")
    facts = gold.fact_flags(clean)
    reports = {
        "daily_metrics_single_pass": gold.daily_metrics_single_pass(clean, run_ts),
        "gold_events_by_type_daily": gold.gold_events_by_type_daily(clean, run_ts),
        "revenue_by_country_all_activity": gold.revenue_by_country_all_activity(clean, run_ts),
        "gold_conversion_funnel_daily": gold.gold_conversion_funnel_daily(gold.user_daily_flags(facts), run_ts),
    }
    for_each_table(lambda name: wh.publish(reports[name], "gold", name), reports)
    return wh.table("gold", "daily_metrics_single_pass")
