"""Approximate daily statistics for cheap dashboards at scale.

Sketch-based aggregates (HyperLogLog++ for distinct counts, a quantile
summary for percentiles) are mergeable, so partial sketches are combined
map-side and only one small sketch per date crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketches; 1% keeps a 5% bound at 5 sigma.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct(fact_events: DataFrame, column: str, alias: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ``column`` values per event date."""
    return fact_events.groupBy("event_date").agg(
        F.approx_count_distinct(column, rsd).cast("double").alias(alias)
    )


def approx_daily_active_users(fact_events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return approx_daily_distinct(fact_events, "user_id", "est_active_users", rsd)


def approx_daily_sessions(fact_events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return approx_daily_distinct(fact_events, "session_id", "est_sessions", rsd)


def approx_purchase_quantiles(fact_purchases: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile purchase amount per event date, with the exact purchase count."""
    daily = fact_purchases.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.percentile_approx("purchase_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return daily.select(
        "event_date", "purchases",
        *(F.col("_q")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
    )


def approx_heavy_viewed_products(fact_events: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of a date's product views, with their view counts.

    Views are counted per (date, product) with a map-side combined
    aggregate, which is already as small as a heavy-hitter sketch would
    be, and the counts are exact; the per-date total is a window over those
    per-product rows.
    """
    views = (
        fact_events.where((F.col("event_type") == "view_product") & F.col("product_id").isNotNull())
        .groupBy("event_date", "product_id")
        .agg(F.count(F.lit(1)).alias("est_views"))
    )
    day_total = F.sum("est_views").over(Window.partitionBy("event_date"))
    return views.withColumn("_day", day_total).where(F.col("est_views") >= F.col("_day") * share).drop("_day")
