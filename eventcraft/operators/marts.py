"""Star schema: two fact tables and three dimensions built from clean events.

Per-key "latest" attributes are taken with a ``max(struct(...))`` aggregate
instead of a ranking window: the aggregate is combined map-side, so a user
that sends a large share of all events never lands in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcraft.functions import audit_stamp, case_flag, count_distinct_ids, date_parts, exact_mean, id_number

FACT_EVENT_COLUMNS = (
    "event_id", "user_id", "session_id", "product_id", "event_date", "event_timestamp", "event_type",
    "country", "device", "is_purchase", "is_product_view", "is_add_to_cart", "price", "source_filename",
    "loaded_at", "silver_created_at", "fact_created_at",
)
FACT_PURCHASE_COLUMNS = (
    "purchase_event_id", "user_id", "session_id", "product_id", "event_date", "purchase_timestamp",
    "country", "device", "purchase_amount", "source_filename", "loaded_at", "silver_created_at",
    "fact_created_at",
)
CATALOG_COLUMNS = (
    "product_id", "product_name", "category", "brand", "base_price", "is_active", "catalog_updated_at",
)


def with_fact_columns(clean: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Clean events with the columns that ``fact_events`` adds to them."""
    event_type = F.col("event_type")
    return clean.withColumns({
        "is_purchase": case_flag(event_type == "purchase"),
        "is_product_view": case_flag(event_type == "view_product"),
        "is_add_to_cart": case_flag(event_type == "add_to_cart"),
        "fact_created_at": audit_stamp(run_ts),
    })


def fact_events(clean: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per clean event with never-NULL purchase, product-view and add-to-cart flags."""
    return with_fact_columns(clean, run_ts).select(*FACT_EVENT_COLUMNS)


def fact_purchases(clean: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per clean purchase, with the id, time and amount named as purchase facts."""
    return clean.where(F.col("event_type") == "purchase").select(
        F.col("event_id").alias("purchase_event_id"),
        "user_id", "session_id", "product_id", "event_date",
        F.col("event_timestamp").alias("purchase_timestamp"),
        "country", "device",
        F.col("price").alias("purchase_amount"),
        "source_filename", "loaded_at", "silver_created_at",
        audit_stamp(run_ts).alias("fact_created_at"),
    )


def _latest_event():
    """Greatest (event_timestamp, event_id) with the attributes seen on that event."""
    return F.max(F.struct("event_timestamp", "event_id", "country", "device"))


def latest_user_event(clean: DataFrame) -> DataFrame:
    """Each user's newest clean event: greatest time, then greatest event id."""
    latest = (
        clean.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(_latest_event().alias("latest"))
    )
    return latest.select(
        "user_id",
        F.col("latest.event_id").alias("event_id"),
        F.col("latest.event_timestamp").alias("event_timestamp"),
        F.col("latest.country").alias("country"),
        F.col("latest.device").alias("device"),
    )


def dim_users(clean: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """User dimension: activity span, event/session counts, distinct countries and devices, latest attributes.

    The latest country and device come from an aggregate, so no ranked copy is
    needed.  Distinct values are counted apart from it: counting them together
    would shuffle the latest event once for each session.
    """
    known = clean.where(F.col("user_id").isNotNull())
    activity = known.groupBy("user_id").agg(
        _latest_event().alias("latest"),
        F.min("event_timestamp").alias("first_seen_at"),
        F.max("event_timestamp").alias("last_seen_at"),
        F.min("event_date").alias("first_seen_date"),
        F.max("event_date").alias("last_seen_date"),
        F.count(F.lit(1)).alias("total_events"),
    )
    distinct = known.groupBy("user_id").agg(
        count_distinct_ids(F.col("session_id")).alias("total_sessions"),
        F.countDistinct("country").alias("countries_count"),
        F.countDistinct("device").alias("devices_count"),
    )
    users = activity.join(distinct, "user_id")
    return users.select(
        "user_id",
        F.col("latest.country").alias("latest_country"),
        F.col("latest.device").alias("latest_device"),
        "first_seen_at", "last_seen_at", "first_seen_date", "last_seen_date",
        "total_events", "total_sessions", "countries_count", "devices_count",
        audit_stamp(run_ts).alias("dim_created_at"),
    )


def dim_dates(clean: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Date dimension over the distinct event dates (gaps are not filled)."""
    days = clean.where(F.col("event_date").isNotNull()).select("event_date").distinct()
    parts = date_parts(F.col("event_date"))
    return days.select(
        "event_date",
        *(expr.alias(name) for name, expr in parts.items()),
        audit_stamp(run_ts).alias("dim_created_at"),
    )


def current_catalog(products: DataFrame) -> DataFrame:
    """One catalog row per product id: the newest one.

    Rows of the same update time are ordered by their other attributes, so the
    choice never depends on how the catalog is stored.
    """
    order = [F.col("catalog_updated_at").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in CATALOG_COLUMNS[1:-1]]
    newest = F.row_number().over(Window.partitionBy("product_id").orderBy(*order))
    return products.select(*CATALOG_COLUMNS, newest.alias("_rank")).where("_rank = 1").drop("_rank")


def catalog_conflicts(products: DataFrame) -> DataFrame:
    """Product ids that have several different catalog rows, with the number of those rows."""
    rows = products.select(*CATALOG_COLUMNS).distinct().groupBy("product_id")
    return rows.agg(F.count(F.lit(1)).alias("catalog_rows")).where("catalog_rows > 1")


def product_activity(clean: DataFrame) -> DataFrame:
    """Per product id: activity span, event counts by type and purchase totals."""
    event_type = F.col("event_type")
    is_purchase = event_type == "purchase"
    return (
        clean.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min("event_timestamp").alias("first_seen_at"),
            F.max("event_timestamp").alias("last_seen_at"),
            F.min("event_date").alias("first_seen_date"),
            F.max("event_date").alias("last_seen_date"),
            F.count(F.lit(1)).alias("total_product_events"),
            F.count_if(event_type == "view_product").alias("view_events"),
            F.count_if(event_type == "add_to_cart").alias("add_to_cart_events"),
            F.count_if(is_purchase).alias("purchase_events"),
            F.sum(F.when(is_purchase, F.col("price"))).alias("_price_sum"),
            F.count(F.when(is_purchase, F.col("price"))).alias("_price_n"),
        )
    )


def dim_products(clean: DataFrame, products: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Product dimension: catalog attributes joined with clean activity.

    A full outer join covers products seen only in events and products only
    in the catalog; both sides are aggregated to one row per product first.
    """
    activity = product_activity(clean)
    catalog = current_catalog(products).withColumn("_in_catalog", F.lit(True))
    joined = activity.join(catalog, on="product_id", how="full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "product_id",
        id_number(F.col("product_id")).alias("product_number"),
        "product_name", "category", "brand", "base_price", "is_active",
        "first_seen_at", "last_seen_at", "first_seen_date", "last_seen_date",
        *(F.coalesce(F.col(c), zero).alias(c)
          for c in ("total_product_events", "view_events", "add_to_cart_events", "purchase_events")),
        exact_mean(F.col("_price_sum"), F.col("_price_n")).alias("avg_purchase_price"),
        "catalog_updated_at",
        F.col("_in_catalog").isNull().alias("missing_from_catalog"),
        audit_stamp(run_ts).alias("dim_created_at"),
    )
