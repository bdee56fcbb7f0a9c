"""Named queries over a folder of input tables (``<folder>/<table>.parquet``).

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  Those
that publish tables write them to a fresh warehouse under the session's
shared folder and return the published table read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcraft.operators import analytics, approx, faults, profiling, purchases, quality, validation
from eventcraft.operators import bronze as bronze_ops
from eventcraft.operators import gold as gold_ops
from eventcraft.operators import identities, journeys, recommendations
from eventcraft.operators import marts as marts_ops
from eventcraft.plans import jobs
from eventcraft.sources import export
from eventcraft.sources.tables import stream_table
from eventcraft.streaming import raw_stream
from eventcraft.plans.models import EventModels
from eventcraft.session import configure, run_folder
from eventcraft.sources.tables import read_table, spread
from eventcraft.sources.warehouse import Warehouse

# Build time stamped on output rows by the named queries, so that reruns compare equal.
DEFAULT_RUN_TS = dt.datetime(2026, 1, 22, 8, 0, 0, tzinfo=dt.timezone.utc)
# Boundary between the "already built" and the "new" raw loads.
DEFAULT_SPLIT = dt.datetime(2026, 1, 1, 0, 0, 0)

# Recommendations are learned from the events before this time and measured on those after it.
DEFAULT_CUTOFF = dt.datetime(2026, 1, 12, 0, 0, 0)


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return read_table(spark, tables_dir, name)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spread(read_input(spark, tables_dir, "raw_events"))


def _bronze(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return bronze_ops.bronze_events(_raw(spark, tables_dir), run_ts)


def _bronze_table(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Bronze typed once and stored, as the daily build does, so later passes read columns, not JSON."""
    return _warehouse(spark, "bronze").publish(_bronze(spark, tables_dir, run_ts), "bronze", "bronze_events")


def _models(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS, with_catalog: bool = False) -> EventModels:
    products = read_input(spark, tables_dir, "products") if with_catalog else None
    return EventModels(_bronze_table(spark, tables_dir, run_ts), products=products, run_ts=run_ts)


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A fresh warehouse under the session's shared folder, isolated from others in the session."""
    return Warehouse.isolated(spark, run_folder(spark, label), label)


def _publish(spark: SparkSession, label: str, df: DataFrame, layer: str, table: str, partition_by=()) -> DataFrame:
    return _warehouse(spark, label).publish(df, layer, table, partition_by=partition_by)


# ---------------------------------------------------------------- bronze


def build_bronze_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type every raw row into bronze and replace the bronze table in full."""
    return _publish(spark, "build_bronze_full", _bronze(spark, tables_dir), "bronze", "bronze_events")


def rank_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows numbered within each event id, newest load first."""
    return _models(spark, tables_dir).ranked


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked bronze rows with the first validation rule each breaks."""
    return _models(spark, tables_dir).validated


def _silver(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _silver_tables(_warehouse(spark, "silver"), _models(spark, tables_dir))


def _silver_tables(wh: Warehouse, models: EventModels) -> tuple[DataFrame, DataFrame]:
    """The clean and the rejected table, published together."""
    jobs.publish_silver(wh, models)
    return (wh.table("silver", "silver_events_clean").select(*validation.CLEAN_COLUMNS),
            wh.table("silver", "silver_events_rejected").select(*validation.REJECTED_COLUMNS))


def silver_events_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean silver table, published together with the rejected one."""
    return _silver(spark, tables_dir)[0]


def silver_events_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected silver table (quarantine), published together with the clean one."""
    return _silver(spark, tables_dir)[1]


# ---------------------------------------------------------------- marts and gold


def fact_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, "fact_events", _models(spark, tables_dir).fact_events, "marts", "fact_events")


def fact_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, "fact_purchases", _models(spark, tables_dir).fact_purchases, "marts", "fact_purchases")


def latest_user_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models(spark, tables_dir).latest_user_event


def dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, "dim_users", _models(spark, tables_dir).dim_users, "marts", "dim_users")


def dim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, "dim_dates", _models(spark, tables_dir).dim_dates, "marts", "dim_dates")


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension; ids with differing catalog rows are listed in seeds.catalog_conflicts."""
    models = _models(spark, tables_dir, with_catalog=True)
    wh = _warehouse(spark, "dim_products")
    wh.publish(marts_ops.catalog_conflicts(models.products), "seeds", "catalog_conflicts")
    return wh.publish(models.dim_products, "marts", "dim_products")


def gold_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _models(spark, tables_dir).gold_daily_metrics
    return _publish(spark, "gold_daily_metrics", df, "gold", "gold_daily_metrics")


def gold_events_by_type_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _models(spark, tables_dir).gold_events_by_type_daily
    return _publish(spark, "gold_events_by_type_daily", df, "gold", "gold_events_by_type_daily")


def gold_revenue_by_country_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _models(spark, tables_dir).gold_revenue_by_country_daily
    return _publish(spark, "gold_revenue_by_country_daily", df, "gold", "gold_revenue_by_country_daily")


def user_daily_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models(spark, tables_dir).user_daily_flags


def gold_conversion_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _models(spark, tables_dir).gold_conversion_funnel_daily
    return _publish(spark, "gold_conversion_funnel_daily", df, "gold", "gold_conversion_funnel_daily")


def daily_metrics_single_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models(spark, tables_dir).daily_metrics_single_pass


def revenue_by_country_all_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models(spark, tables_dir).revenue_by_country_all_activity


def funnel_by_country_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_ops.daily_funnel_by(_models(spark, tables_dir).fact_events, "country")


def funnel_by_device_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_ops.daily_funnel_by(_models(spark, tables_dir).fact_events, "device")


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of bronze, clean, rejected, both facts and the daily metrics, in one row.

    Everything is counted on the published silver tables, so events are validated once.
    """
    models = _models(spark, tables_dir)
    clean, rejected = _silver_tables(_warehouse(spark, "silver"), models)
    models.use(clean=clean)
    return gold_ops.layer_row_counts({
        "bronze": models.bronze,
        "clean": clean,
        "rejected": rejected,
        "fact_event": models.fact_events,
        "fact_purchase": models.fact_purchases,
        "daily_metric": models.gold_daily_metrics,
    })


# ---------------------------------------------------------------- incremental bronze


def _split_loads(bronze: DataFrame, split: dt.datetime = DEFAULT_SPLIT) -> tuple[DataFrame, DataFrame]:
    """Bronze rows of the loads before ``split``, and those of the newer loads."""
    target = bronze.where(F.col("loaded_at") < F.lit(split))
    return target, bronze_ops.filter_new_rows(bronze, target)


def filter_new_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows of the raw loads newer than the newest load already in bronze."""
    return _split_loads(_bronze(spark, tables_dir))[1]


# ---------------------------------------------------------------- silver reports


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rejection_summary(_models(spark, tables_dir).rejected)


def rejections_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = _models(spark, tables_dir)
    return analytics.rejections_by_file(models.rejected, models.bronze)


def rejection_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = _models(spark, tables_dir)
    return analytics.rejection_trend_daily(models.rejected, models.bronze)


def recover_rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the events that a repair of case and padding makes valid, beside the unchanged rejected table."""
    clean, rejected = _silver(spark, tables_dir)
    recovered = validation.recover_rejected_events(rejected, clean)
    return _publish(spark, "recovered", recovered, "silver", "silver_events_recovered")


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.late_arrival_report(_models(spark, tables_dir).clean)


# ---------------------------------------------------------------- catalog


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "products")


def _loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return analytics.catalog_loads(read_input(spark, tables_dir, "product_loads"), _catalog(spark, tables_dir))


def catalog_changes_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.catalog_changes_by_load(_loads(spark, tables_dir))


def purchase_price_vs_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = _models(spark, tables_dir, with_catalog=True)
    return analytics.purchase_price_vs_catalog(models.fact_purchases, marts_ops.current_catalog(models.products))


def top_products_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = _models(spark, tables_dir, with_catalog=True)
    return analytics.top_products_by_category(models.fact_purchases, models.dim_products)


# ---------------------------------------------------------------- purchases


def revenue_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    touches = purchases.campaign_touches(_raw(spark, tables_dir))
    return purchases.revenue_by_campaign(_models(spark, tables_dir).fact_purchases, touches)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchases.products_bought_together(_models(spark, tables_dir).fact_purchases)


def purchase_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.purchase_journeys(_models(spark, tables_dir).fact_events)


def search_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.search_conversion(journeys.searches(_raw(spark, tables_dir)), _models(spark, tables_dir).fact_events)


def recommend_products(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Ten products for each user, learned from the events before ``cutoff``.

    How often the lists were right afterwards, and how often the most bought
    products would have been, is published as ``gold.recommendation_hit_rates``.
    """
    wh = _warehouse(spark, "recommendations")
    facts = wh.publish(_models(spark, tables_dir).fact_events, "marts", "fact_events")
    known = wh.publish(recommendations.user_products(recommendations.before(facts, cutoff)), "marts", "user_products")
    lists = wh.publish(recommendations.recommend_products(known), "gold", "recommended_products")
    later = facts.where(F.col("is_purchase") & (F.col("event_timestamp") >= F.lit(cutoff).cast("timestamp_ntz")))
    wh.publish(recommendations.hit_rates(lists, known, later), "gold", "recommendation_hit_rates")
    return lists


# ---------------------------------------------------------------- activity reports


def product_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.product_daily_activity(_models(spark, tables_dir).fact_events)


def country_device_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.country_device_daily(_models(spark, tables_dir).fact_events)


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_activity(_models(spark, tables_dir).fact_events)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.session_summary(_models(spark, tables_dir).fact_events)


def cart_abandonment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cart_abandonment_daily(analytics.session_summary(_models(spark, tables_dir).fact_events))


def daily_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_new_users(_models(spark, tables_dir).dim_users)


def weekly_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekly_retention_cohorts(_models(spark, tables_dir).clean)


def link_user_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identities.link_user_identities(_models(spark, tables_dir).clean)


def user_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.user_purchase_summary(_models(spark, tables_dir).fact_purchases)


def restated_days(spark: SparkSession, tables_dir: str, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Event dates whose daily totals change once the loads after ``split`` arrive."""
    bronze = _bronze_table(spark, tables_dir)
    before, after = EventModels(bronze.where(F.col("loaded_at") < F.lit(split))), EventModels(bronze)
    return analytics.restated_days(before.daily_metrics_single_pass, after.daily_metrics_single_pass)


# ---------------------------------------------------------------- approximate


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(_models(spark, tables_dir).fact_events)


def approx_daily_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_sessions(_models(spark, tables_dir).fact_events)


def approx_purchase_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_purchase_quantiles(_models(spark, tables_dir).fact_purchases)


def approx_heavy_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_viewed_products(_models(spark, tables_dir).fact_events)


# ---------------------------------------------------------------- profiling


def profile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_totals(_bronze(spark, tables_dir))


def profile_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_value_counts(_bronze(spark, tables_dir))


def payload_key_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.payload_key_census(_raw(spark, tables_dir))


def hot_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.hot_users(_bronze(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.load_audit(_raw(spark, tables_dir))


def reloaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.reloaded_files(_raw(spark, tables_dir))


def source_freshness(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    as_of = as_of or DEFAULT_RUN_TS.replace(tzinfo=None)
    return quality.source_freshness(_raw(spark, tables_dir), as_of)


# ---------------------------------------------------------------- faults


def inject_faults(spark: SparkSession, tables_dir: str, rate: float = 0.02, seed: int = 42) -> DataFrame:
    """Clean events with a ``rate`` share turned into labelled bad events."""
    return faults.inject_faults(_models(spark, tables_dir).clean, rate, seed)


def fault_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return faults.fault_summary(inject_faults(spark, tables_dir))


# ---------------------------------------------------------------- data checks


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(_bronze(spark, tables_dir), quality.REQUIRED_CLEAN_COLUMNS)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_bronze(spark, tables_dir), "event_id")


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(_bronze(spark, tables_dir))


def check_purchase_has_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_purchase_has_price(_bronze(spark, tables_dir))


def check_purchase_price_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_purchase_price_positive(_bronze(spark, tables_dir))


def check_non_purchase_has_no_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_non_purchase_has_no_price(_bronze(spark, tables_dir))


def check_product_event_has_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_product_event_has_product(_bronze(spark, tables_dir))


def check_rejected_has_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_rejected_has_reason(_models(spark, tables_dir).rejected)


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _models(spark, tables_dir, with_catalog=True)
    m.use(clean=_publish(spark, "clean", m.clean, "silver", "silver_events_clean", ["event_date"]))
    return quality.check_relationships([
        ("fact_events", m.fact_events, "user_id", "dim_users", m.dim_users, "user_id"),
        ("fact_events", m.fact_events, "event_date", "dim_dates", m.dim_dates, "event_date"),
        ("fact_purchases", m.fact_purchases, "user_id", "dim_users", m.dim_users, "user_id"),
        ("fact_purchases", m.fact_purchases, "product_id", "dim_products", m.dim_products, "product_id"),
        ("fact_purchases", m.fact_purchases, "event_date", "dim_dates", m.dim_dates, "event_date"),
    ])


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish every model, then the declared check suite's result over the published tables."""
    raw = _raw(spark, tables_dir)
    wh = _warehouse(spark, "quality_report")
    result = jobs.run_incremental(
        spark, wh, raw, read_input(spark, tables_dir, "products"), DEFAULT_RUN_TS,
        as_of=DEFAULT_RUN_TS.replace(tzinfo=None), enforce_freshness=False,
    )
    return result.checks


# ---------------------------------------------------------------- end-to-end jobs


def erase_users(spark: SparkSession, tables_dir: str, user_ids: Sequence[str] = ("user_2", "user_3")) -> DataFrame:
    """Build every table, erase the given users from all of them, and return the row counts before and after."""
    wh = _warehouse(spark, "erase_users")
    wh.publish(_raw(spark, tables_dir), "raw", "raw_events")
    wh.publish(read_input(spark, tables_dir, "products"), "seeds", "products")
    jobs.publish_from_raw(wh, DEFAULT_RUN_TS)
    return jobs.erase_users(spark, wh, user_ids, DEFAULT_RUN_TS)


def run_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay of all raw rows into bronze, silver and the script-form reports."""
    raw = _raw(spark, tables_dir)
    wh = _warehouse(spark, "run_full_refresh")
    return jobs.run_full_refresh(spark, wh, raw, DEFAULT_RUN_TS)


def export_daily_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export clean events as gzip JSONL per event date, rewrite a subset of dates, read all back."""
    clean = _models(spark, tables_dir).clean
    folder = run_folder(spark, "export_daily_jsonl")
    export.write_jsonl_daily(clean, folder)
    first_day = clean.select(F.min("event_date")).scalar()
    export.write_jsonl_daily(clean.where(F.col("event_date") == first_day), folder)
    return export.read_jsonl_daily(spark, folder)


# ---------------------------------------------------------------- streaming


def _raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return stream_table(spark, tables_dir, "raw_events")


def _run_twice(start) -> None:
    """Run a stream to the end of its input, then restart it from its checkpoint (which finds nothing new)."""
    for _ in range(2):
        start().awaitTermination()


def stream_bronze_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_bronze_append")
    _run_twice(lambda: raw_stream.stream_bronze_append(
        _raw_stream(spark, tables_dir), f"{folder}/bronze", f"{folder}/checkpoint", DEFAULT_RUN_TS))
    return spark.read.parquet(f"{folder}/bronze")


def _partials_query(spark: SparkSession, tables_dir: str, label: str, partial, fold) -> DataFrame:
    folder = run_folder(spark, label)
    sample = partial(bronze_ops.bronze_events(_raw(spark, tables_dir).limit(0), DEFAULT_RUN_TS))

    def start():
        bronze = bronze_ops.bronze_events(_raw_stream(spark, tables_dir), DEFAULT_RUN_TS)
        return raw_stream.write_partials(bronze, partial, f"{folder}/partials", f"{folder}/checkpoint")

    _run_twice(start)
    return fold(raw_stream.read_partials(spark, f"{folder}/partials", sample.schema))


def stream_rule_counts_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _partials_query(spark, tables_dir, "stream_rule_counts_by_load",
                           raw_stream.rule_counts_partial, raw_stream.rule_counts_fold)


def stream_first_seen_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _partials_query(spark, tables_dir, "stream_first_seen_events",
                           raw_stream.first_seen_partial, raw_stream.first_seen_fold)


def stream_user_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _partials_query(spark, tables_dir, "stream_user_totals",
                           raw_stream.user_totals_partial, raw_stream.user_totals_fold)


def stream_event_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _warehouse(spark, "stream_event_counts_daily")
    _run_twice(lambda: raw_stream.stream_event_counts_daily(
        bronze_ops.bronze_events(_raw_stream(spark, tables_dir), DEFAULT_RUN_TS), wh, f"{wh.root}/checkpoint"))
    return wh.table("gold", "event_counts_daily")
