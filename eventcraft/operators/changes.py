"""What a load changes among the clean events.

The newest load that holds an event id decides about it: the first-ranked copy
of that load is the clean row, or the id has none if that copy breaks a rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcraft.operators.bronze import added_by
from eventcraft.operators.validation import duplicate_order, first_failing_rule, row_rules

# Columns that a change is about; a resend that alters nothing but file and load is no change.
PAYLOAD = ("user_id", "session_id", "event_type", "event_timestamp", "country", "device", "product_id", "price")


def clean_changes(bronze: DataFrame, loads: DataFrame) -> DataFrame:
    """Event ids that the given loads insert, update or delete among the clean events.

    ``loads`` has a column ``loaded_at``.  Only ids that occur in these loads
    are followed back through ``bronze``.  ``load`` numbers the load, see
    :func:`added_by`.  Deletes have no payload.
    """
    keyed = bronze.where("event_id IS NOT NULL")
    ids = keyed.join(F.broadcast(loads), "loaded_at", "left_semi").select("event_id").distinct()
    copies = keyed.join(ids, "event_id", "left_semi")
    first = F.row_number().over(Window.partitionBy("event_id", "loaded_at").orderBy(*duplicate_order()))
    price = F.when(F.col("event_type") == "purchase", F.col("price"))
    payload = F.struct(*[(price if c == "price" else F.col(c)).alias(c) for c in PAYLOAD])
    states = copies.withColumn("_copy", first).where("_copy = 1").select(
        "event_id", "loaded_at", F.when(first_failing_rule(row_rules()).isNull(), payload).alias("now"))
    before = F.lag("now").over(Window.partitionBy("event_id").orderBy("loaded_at"))
    now, earlier = F.col("now"), F.col("earlier")
    change = F.when(earlier.isNull(), "insert").when(now.isNull(), "delete").otherwise("update")
    return (
        states.withColumn("earlier", before).where(~now.eqNullSafe(earlier)).join(F.broadcast(loads), "loaded_at", "left_semi")
        .select("loaded_at", "event_id", change.alias("change_type"), *[now[c].alias(c) for c in PAYLOAD],
                added_by(F.col("loaded_at")).alias("load")))
