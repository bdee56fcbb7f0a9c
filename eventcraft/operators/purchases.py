"""Reports that put each purchase next to other facts: past catalog versions, campaigns, other purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcraft.functions import json_field, parse_payload, try_event_timestamp

_VERSION_COLUMNS = ("product_name", "category", "brand", "base_price", "is_active", "valid_from", "valid_to")


def purchases_with_catalog_as_of(fact_purchases: DataFrame, history: DataFrame) -> DataFrame:
    """Each purchase with the catalog version that was valid when it was made.

    A version holds from ``valid_from`` up to, not including, ``valid_to``, so
    at most one matches.  Purchases older than the first version keep NULLs.
    """
    versions = history.select(F.col("product_id").alias("_id"), *_VERSION_COLUMNS)
    at = F.col("purchase_timestamp")
    valid = (
        (F.col("product_id") == F.col("_id"))
        & (F.col("valid_from") <= at)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    )
    return fact_purchases.join(versions, valid, "left").select(
        "purchase_event_id", "user_id", "product_id", "event_date", "purchase_timestamp", "purchase_amount",
        *_VERSION_COLUMNS,
    )


def campaign_touches(raw: DataFrame) -> DataFrame:
    """User, time and campaign of every raw event that names a campaign, one row per user and time.

    Campaign names are not part of bronze, so they are read from the payload.
    Of several campaigns at the same time the greatest name counts.
    """
    payload = F.col("_payload")
    campaign = F.try_variant_get(payload, "$.props.campaign", "variant")
    touches = raw.select(parse_payload("raw_event").alias("_payload")).where(
        F.schema_of_variant(campaign) == "STRING"
    )
    return (
        touches.select(
            json_field(payload, "user_id").alias("user_id"),
            try_event_timestamp(json_field(payload, "event_timestamp")).alias("at"),
            campaign.try_cast("string").alias("campaign"),
        )
        .where(F.col("user_id").isNotNull() & F.col("at").isNotNull())
        .groupBy("user_id", "at")
        .agg(F.max("campaign").alias("campaign"))
    )


def revenue_by_campaign(fact_purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue per campaign, each purchase credited to its buyer's last touch.

    Users are handled hour by hour, so a very active user is spread over many
    tasks.  A purchase without a touch earlier in its hour takes the user's
    last touch of the hours before, found among one row per user and hour.
    """
    hour = F.date_trunc("hour", "at").alias("hour")
    purchases = fact_purchases.select(
        "user_id", F.col("purchase_timestamp").alias("at"), F.lit(None).cast("string").alias("campaign"),
        "purchase_amount", F.lit(True).alias("is_purchase"),
    )
    steps = purchases.unionByName(touches.withColumn("is_purchase", F.lit(False)), allowMissingColumns=True)
    # The default frame ends with the last row of the same time, so a touch at the purchase time counts.
    so_far = Window.partitionBy("user_id", "hour").orderBy("at")
    in_hour = steps.select("*", hour).withColumn("campaign", F.last("campaign", ignorenulls=True).over(so_far))
    credited = in_hour.where("is_purchase").groupBy("user_id", "hour", "campaign").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("purchase_amount").alias("revenue"))

    last_touch = touches.select("user_id", hour, "at", "campaign").groupBy("user_id", "hour").agg(
        F.max_by("campaign", "at").alias("last_campaign"))
    active = credited.select("user_id", "hour").distinct().join(last_touch, ["user_id", "hour"], "full")
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = active.select(
        "user_id", "hour", F.last("last_campaign", ignorenulls=True).over(earlier).alias("earlier_campaign"))
    return (
        credited.join(carried, ["user_id", "hour"])
        .groupBy(F.coalesce("campaign", "earlier_campaign").alias("campaign"))
        .agg(
            F.sum("purchases").alias("purchases"),
            F.countDistinct("user_id").alias("buyers"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        )
    )


def products_bought_together(fact_purchases: DataFrame) -> DataFrame:
    """Pairs of products with common buyers, and the lift of each pair.

    Purchases are reduced to distinct buyers per product before they are
    paired, and pairs are counted before they are shuffled.
    """
    bought = fact_purchases.select("user_id", "product_id").distinct()
    first, second = bought.withColumnRenamed("product_id", "product_a"), bought.withColumnRenamed("product_id", "product_b")
    pairs = (
        first.join(second, "user_id").where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("buyers_both"))
    )
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    all_buyers = fact_purchases.select(F.countDistinct("user_id")).scalar()
    expected = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return (
        pairs.join(buyers.toDF("product_a", "buyers_a"), "product_a")
        .join(buyers.toDF("product_b", "buyers_b"), "product_b")
        .select("product_a", "product_b", "buyers_both", "buyers_a", "buyers_b",
                (F.col("buyers_both").cast("double") * all_buyers / expected).alias("lift"))
    )
