"""What users did before they bought, and what their searches led to."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcraft.functions import exact_json_field, json_field, parse_payload, try_event_timestamp


def purchase_journeys(fact_events: DataFrame) -> DataFrame:
    """Each purchase with the buyer's views and cart adds of that product since the purchase before.

    A view or cart add belongs to the next purchase at or after it, so each one
    is looked at once.  Purchases at the same time share a journey.  Products
    that a user never bought are left out before the rows are sorted.
    """
    own, at = ["user_id", "product_id"], F.col("event_timestamp")
    purchases = fact_events.where("is_purchase")
    steps = fact_events.where("is_product_view OR is_add_to_cart").join(purchases.select(*own).distinct(), own, "left_semi")
    # The purchase time of equal rows counts, so a view at the time of a purchase leads to it.
    ahead = Window.partitionBy(*own).orderBy("event_timestamp").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    rows = steps.select(*own, "event_timestamp", "is_add_to_cart", F.lit(None).cast("timestamp_ntz").alias("bought_at")).unionAll(
        purchases.select(*own, "event_timestamp", F.lit(None).cast("boolean"), "event_timestamp").distinct())
    journeys = (
        rows.withColumn("bought_at", F.min("bought_at").over(ahead))
        .where(F.col("is_add_to_cart").isNotNull() & F.col("bought_at").isNotNull())
        .groupBy(*own, F.col("bought_at").alias("event_timestamp")).agg(
            F.count_if(~F.col("is_add_to_cart")).alias("views"), F.count_if("is_add_to_cart").alias("cart_adds"),
            F.min(F.when(~F.col("is_add_to_cart"), at)).alias("first_viewed_at"),
            F.min(F.when(F.col("is_add_to_cart"), at)).alias("first_carted_at")))
    none = F.lit(0).cast("bigint")
    first = F.least("first_viewed_at", "first_carted_at")
    return purchases.select("event_id", *own, "event_timestamp").join(journeys, [*own, "event_timestamp"], "left").select(
        F.col("event_id").alias("purchase_event_id"), *own, at.alias("purchase_timestamp"),
        F.coalesce("views", none).alias("views"), F.coalesce("cart_adds", none).alias("cart_adds"),
        "first_viewed_at", "first_carted_at", F.timestamp_diff("SECOND", first, at).alias("decision_seconds"))


def searches(raw: DataFrame) -> DataFrame:
    """User, session, time and term of every search in the raw payloads, repeated ones once.

    A term is the query in lower case (A to Z), with single spaces inside.
    """
    payload, text = F.col("_payload"), F.col("raw_event")
    query = F.try_variant_get(payload, "$.query", "variant")
    words = F.trim(F.regexp_replace(query.try_cast("string"), " +", " "))
    found = raw.select("raw_event", parse_payload("raw_event").alias("_payload")).where(
        (F.schema_of_variant(query) == "STRING") & (json_field(payload, "event_type") == "search"))
    return found.select(
        exact_json_field(text, payload, "user_id").alias("user_id"), exact_json_field(text, payload, "session_id").alias("session_id"),
        try_event_timestamp(json_field(payload, "event_timestamp")).alias("at"),
        F.translate(words, string.ascii_uppercase, string.ascii_lowercase).alias("term"),
    ).where("user_id IS NOT NULL AND session_id IS NOT NULL AND at IS NOT NULL AND term != ''").distinct()


def search_conversion(found: DataFrame, fact_events: DataFrame) -> DataFrame:
    """Per term: searches, searchers, and how many searches had a view or purchase later in their session.

    Whether anything came later follows from the last view and the last purchase of a session.
    """
    last = fact_events.where("is_product_view OR is_purchase").groupBy("user_id", "session_id").agg(
        F.max(F.when(F.col("is_product_view"), F.col("event_timestamp"))).alias("last_view"),
        F.max(F.when(F.col("is_purchase"), F.col("event_timestamp"))).alias("last_purchase"))
    return found.join(last, ["user_id", "session_id"], "left").groupBy("term").agg(
        F.count("*").alias("searches"), F.countDistinct("user_id").alias("searchers"),
        F.count_if(F.col("last_view") >= F.col("at")).alias("searches_with_view"),
        F.count_if(F.col("last_purchase") >= F.col("at")).alias("searches_with_purchase"))
