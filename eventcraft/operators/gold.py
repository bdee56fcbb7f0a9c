"""Gold: daily reports over the star schema, and the script-form variants over clean rows.

All reports are grouped aggregates with partial (map-side) aggregation;
exact distinct counts are kept exact.  Ratios use exact decimal division
rounded half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcraft.functions import audit_stamp, count_distinct_ids, safe_ratio

_REVENUE = "decimal(20,2)"


def _zero_revenue():
    return F.lit(0).cast(_REVENUE)


def _type_counts(event_type="event_type"):
    t = F.col(event_type)
    return (
        F.count_if(t == "view_product").alias("product_views"),
        F.count_if(t == "add_to_cart").alias("add_to_cart_events"),
        F.count_if(t == "purchase").alias("purchase_events"),
    )


def gold_daily_metrics(fact_events: DataFrame, fact_purchases: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Per event date: activity counts from fact_events joined with purchase totals from fact_purchases.

    Both sides are reduced to one row per date before the join, so the join
    input is bounded by the number of dates.
    """
    daily = fact_events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("user_id").alias("daily_active_users"),
        count_distinct_ids(F.col("session_id")).alias("total_sessions"),
        *_type_counts(),
    )
    purchases = fact_purchases.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("purchase_transactions"),
        F.sum("purchase_amount").cast(_REVENUE).alias("total_revenue"),
    )
    joined = daily.join(purchases, on="event_date", how="left")
    transactions = F.coalesce(F.col("purchase_transactions"), F.lit(0).cast("bigint"))
    revenue = F.coalesce(F.col("total_revenue"), _zero_revenue())
    return joined.select(
        "event_date", "total_events", "daily_active_users", "total_sessions",
        "product_views", "add_to_cart_events", "purchase_events",
        transactions.alias("purchase_transactions"),
        revenue.alias("total_revenue"),
        safe_ratio(revenue, transactions, 2).alias("avg_order_value"),
        safe_ratio(transactions, F.col("total_sessions"), 4).alias("purchase_events_per_session"),
        audit_stamp(run_ts).alias("gold_created_at"),
    )


def gold_events_by_type_daily(fact_events: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Events and distinct users per event date and event type."""
    return fact_events.groupBy("event_date", "event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.countDistinct("user_id").alias("unique_users"),
    ).withColumn("gold_created_at", audit_stamp(run_ts))


def gold_revenue_by_country_daily(fact_purchases: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Purchases, revenue, buyers and revenue per buyer per event date and country (purchases only)."""
    grouped = fact_purchases.groupBy("event_date", "country").agg(
        F.count(F.lit(1)).alias("purchase_events"),
        F.sum("purchase_amount").cast(_REVENUE).alias("total_revenue"),
        F.countDistinct("user_id").alias("purchasing_users"),
    )
    return grouped.select(
        "event_date", "country", "purchase_events", "total_revenue", "purchasing_users",
        safe_ratio(F.col("total_revenue"), F.col("purchasing_users"), 2).alias("revenue_per_purchasing_user"),
        audit_stamp(run_ts).alias("gold_created_at"),
    )


def _step_flags():
    return (
        F.max(F.when(F.col("is_product_view"), 1).otherwise(0)).cast("int").alias("viewed_product"),
        F.max(F.when(F.col("is_add_to_cart"), 1).otherwise(0)).cast("int").alias("added_to_cart"),
        F.max(F.when(F.col("is_purchase"), 1).otherwise(0)).cast("int").alias("purchased"),
    )


def user_daily_flags(fact_events: DataFrame) -> DataFrame:
    """Per event date and user: 0/1 flags for viewed, added to cart and purchased (independent steps)."""
    return fact_events.groupBy("event_date", "user_id").agg(*_step_flags())


def _funnel_columns():
    views = F.col("users_viewed_product")
    carts = F.col("users_added_to_cart")
    buys = F.col("users_purchased")
    return (
        safe_ratio(carts, views, 4).alias("view_to_cart_rate"),
        safe_ratio(buys, carts, 4).alias("cart_to_purchase_rate"),
        safe_ratio(buys, views, 4).alias("view_to_purchase_rate"),
    )


def _funnel_counts():
    return (
        F.count(F.lit(1)).alias("active_users"),
        F.sum("viewed_product").cast("bigint").alias("users_viewed_product"),
        F.sum("added_to_cart").cast("bigint").alias("users_added_to_cart"),
        F.sum("purchased").cast("bigint").alias("users_purchased"),
    )


def gold_conversion_funnel_daily(flags: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Daily funnel from user_daily_flags: users at each step and the three step rates (not clamped)."""
    daily = flags.groupBy("event_date").agg(*_funnel_counts())
    return daily.select(
        "event_date", "active_users", "users_viewed_product", "users_added_to_cart", "users_purchased",
        *_funnel_columns(),
        audit_stamp(run_ts).alias("gold_created_at"),
    )


def daily_funnel_by(fact_events: DataFrame, attribute: str) -> DataFrame:
    """The daily funnel split by ``attribute``, such as country or device.

    Steps are flagged within one value, so a user active on two devices counts
    for both.  NULL is a value of its own.
    """
    flags = fact_events.groupBy("event_date", attribute, "user_id").agg(*_step_flags())
    daily = flags.groupBy("event_date", attribute).agg(*_funnel_counts())
    return daily.select(
        "event_date", attribute, "active_users", "users_viewed_product", "users_added_to_cart",
        "users_purchased", *_funnel_columns(),
    )


def daily_metrics_single_pass(clean: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Script form of the daily metrics: one pass over clean rows, revenue from purchase prices."""
    is_purchase = F.col("event_type") == "purchase"
    daily = clean.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("user_id").alias("daily_active_users"),
        count_distinct_ids(F.col("session_id")).alias("total_sessions"),
        *_type_counts(),
        F.sum(F.when(is_purchase, F.col("price"))).cast(_REVENUE).alias("_revenue"),
    )
    revenue = F.coalesce(F.col("_revenue"), _zero_revenue())
    return daily.select(
        "event_date", "total_events", "daily_active_users", "total_sessions",
        "product_views", "add_to_cart_events", "purchase_events",
        revenue.alias("total_revenue"),
        safe_ratio(revenue, F.col("purchase_events"), 2).alias("avg_order_value"),
        safe_ratio(F.col("purchase_events"), F.col("total_sessions"), 4).alias("purchase_events_per_session"),
        audit_stamp(run_ts).alias("gold_created_at"),
    )


def revenue_by_country_all_activity(clean: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Script form of country revenue: every active date and country, zero-filled without purchases."""
    is_purchase = F.col("event_type") == "purchase"
    grouped = clean.groupBy("event_date", "country").agg(
        F.count_if(is_purchase).alias("purchase_events"),
        F.sum(F.when(is_purchase, F.col("price"))).cast(_REVENUE).alias("_revenue"),
        F.countDistinct(F.when(is_purchase, F.col("user_id"))).alias("purchasing_users"),
    )
    revenue = F.coalesce(F.col("_revenue"), _zero_revenue())
    return grouped.select(
        "event_date", "country", "purchase_events",
        revenue.alias("total_revenue"),
        "purchasing_users",
        safe_ratio(revenue, F.col("purchasing_users"), 2).alias("revenue_per_purchasing_user"),
        audit_stamp(run_ts).alias("gold_created_at"),
    )


def layer_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row with the sizes of the given tables, keyed ``<name>`` -> column ``<name>_rows``.

    Each size is a scalar subquery, so all counts run in one query.
    """
    spark = next(iter(tables.values())).sparkSession
    one = spark.range(1)
    return one.select(
        *(df.select(F.count(F.lit(1))).scalar().alias(f"{name}_rows") for name, df in tables.items())
    )


def fact_flags(clean: DataFrame) -> DataFrame:
    """Clean rows with the three step flags, for reports computed straight from silver."""
    t = F.col("event_type")
    return clean.select(
        "*",
        (t == "purchase").alias("is_purchase"),
        (t == "view_product").alias("is_product_view"),
        (t == "add_to_cart").alias("is_add_to_cart"),
    )
