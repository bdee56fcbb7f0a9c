"""User ids that belong to one person, found through the sessions they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventcraft.session import written


def _toward_lowest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to its lowest neighbour; ``links`` lead from ``node`` to a lower ``other``."""
    seen = links
    if both_ways:
        seen = links.unionAll(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    low = seen.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
    moved = seen.join(low, "node")
    if both_ways:
        return moved.where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
    return (
        moved.where("other > low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        .unionAll(low.select("node", F.col("low").alias("other"))).distinct())


def connected(links: DataFrame) -> DataFrame:
    """``node`` and the lowest node it is connected with (``other``); the lowest nodes themselves have no row.

    ``links`` has the columns ``node`` and ``other`` of one type.  They are
    redirected toward lower neighbours until every group is a star, which takes
    a number of rounds that grows with the logarithm of the longest chain.
    """
    links = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    links, state = written(links.where("node > other").distinct(), "links"), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == state or not now[0]:
            return links
        state = now
        links = written(_toward_lowest(_toward_lowest(links, True), False), "links")


def link_user_identities(clean: DataFrame) -> DataFrame:
    """Each user id with the smallest id of its identity and the number of ids in it.

    Ids that occur in one session belong together, directly or through a chain
    of others.  Blank user ids are left out; blank sessions link nobody.
    """
    seen = written(clean.where("trim(user_id) != ''").select("user_id", "session_id").distinct(), "users-by-session")
    sessions = seen.where("trim(session_id) != ''")
    first = sessions.groupBy("session_id").agg(F.min("user_id").alias("other"), F.count("*").alias("n")).where("n > 1")
    found = connected(sessions.join(first, "session_id").select(F.col("user_id").alias("node"), "other"))
    named = seen.select("user_id").distinct().join(found.withColumnRenamed("node", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("other", "user_id").alias("identity_id"))
    sizes = named.groupBy("identity_id").agg(F.count("*").alias("identity_size"))
    return named.join(sizes, "identity_id").select("user_id", "identity_id", "identity_size")
