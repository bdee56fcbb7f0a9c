"""Products to recommend to each user, learned from what all users viewed, put in the cart and bought."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcraft.session import written

LENGTH = 10
# Users that a product's own conversion rate is weighed against.
PRIOR_USERS = 20


def user_products(fact_events: DataFrame) -> DataFrame:
    """One row per user and product: whether it was ever bought, and the user's strongest ``interest``.

    Interest is 2 for a product put in the cart, 1 for one viewed and 0 for one only bought.
    """
    interest = F.when(F.col("is_add_to_cart"), 2).when(F.col("is_product_view"), 1).otherwise(0)
    return (
        fact_events.where("is_purchase OR is_product_view OR is_add_to_cart").groupBy("user_id", "product_id")
        .agg(F.max("is_purchase").alias("bought"), F.max(interest).alias("interest")))


def _most_bought(known: DataFrame) -> DataFrame:
    """Products with buyers, numbered by how many they have; one row per product, so one task sorts them."""
    order = Window.orderBy(F.desc("buyers"), "product_id")
    return known.where("bought").groupBy("product_id").agg(F.count("*").alias("buyers")).withColumn("place", F.row_number().over(order))


def _from_the_top(known: DataFrame, products: DataFrame) -> DataFrame:
    """Each user with the most bought products, as many more than ``LENGTH`` as the user has bought."""
    places = known.groupBy("user_id").agg(F.count_if("bought").alias("n")).select(
        "user_id", F.explode(F.sequence(F.lit(1), (F.col("n") + LENGTH).cast("int"))).alias("place"))
    return places.join(products, "place").select("user_id", "product_id", "buyers")


def _best(candidates: DataFrame, known: DataFrame, score: str) -> DataFrame:
    """The ``LENGTH`` candidates with the highest score that a user has not bought."""
    own = ["user_id", "product_id"]
    new = candidates.join(known.where("bought").select(*own), own, "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc(score), "product_id"))
    return new.withColumn("rank", rank).where(F.col("rank") <= LENGTH).select("user_id", "rank", "product_id")


def recommend_products(known: DataFrame) -> DataFrame:
    """Up to ten products for each user of ``known`` (see :func:`user_products`), best first.

    A product is scored with its chance to be bought: among users with the same
    interest in it, or among all users where there was none.  Rare products
    lean on the rate of all products.  Candidates are what the user showed
    interest in and the most bought products.
    """
    products = _most_bought(known)
    users = known.select(F.countDistinct("user_id")).scalar()
    rate = known.where("interest > 0").groupBy("interest").agg(F.avg(F.col("bought").cast("int")).alias("usual"))
    chance = (F.col("bought_after") + PRIOR_USERS * F.col("usual")) / (F.col("interested") + PRIOR_USERS)
    chances = (
        known.where("interest > 0").groupBy("product_id", "interest")
        .agg(F.count_if("bought").alias("bought_after"), F.count("*").alias("interested"))
        .join(F.broadcast(rate), "interest").join(products.select("product_id"), "product_id", "left_semi")
        .select("product_id", "interest", chance.alias("score")))
    interests = known.where("interest > 0 AND NOT bought").join(chances, ["product_id", "interest"]).select("user_id", "product_id", "score")
    top = _from_the_top(known, products).select("user_id", "product_id", (F.col("buyers") / users).alias("score"))
    return _best(interests.unionAll(top).groupBy("user_id", "product_id").agg(F.max("score").alias("score")), known, "score")


def hit_rates(lists: DataFrame, known: DataFrame, later: DataFrame) -> DataFrame:
    """How often a list held a product that its user bought for the first time afterwards, for ``lists`` and the most bought.

    ``later`` has the ``user_id`` and ``product_id`` of the purchases since.
    """
    own = ["user_id", "product_id"]
    new = written(later.select(*own).distinct().join(known.where("bought").select(*own), own, "left_anti")
                  .join(lists.select("user_id").distinct(), "user_id", "left_semi"), "first-purchases")
    buyers = new.select(F.countDistinct("user_id")).scalar()

    def rate(name: str, found: DataFrame) -> DataFrame:
        return found.join(new, own).agg(F.countDistinct("user_id").alias("users_hit")).select(
            F.lit(name).alias("list"), buyers.alias("users"), "users_hit", F.try_divide("users_hit", buyers).alias("hit_rate"))

    popular = _best(_from_the_top(known, _most_bought(known)), known, "buyers")
    return rate("recommended", lists).unionAll(rate("most bought", popular))


def before(fact_events: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return fact_events.where(F.col("event_timestamp") < F.lit(cutoff).cast("timestamp_ntz"))
