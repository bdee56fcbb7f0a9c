"""Fault injection: turn a share of valid events into labelled bad events.

Used to exercise validation at scale.  Whether a row is faulted, and with
which defect, is a seeded hash of its key, so the choice is deterministic and
independent of partitioning.  Only duplicates need another row, whose id they
take; a small sample of untouched rows lends these ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcraft.operators.validation import PRODUCT_EVENT_TYPES

# The nine defect types, each chosen with equal probability.
FAULT_TYPES = (
    "missing_event_id",
    "missing_user_id",
    "invalid_event_type",
    "invalid_device",
    "invalid_country",
    "purchase_missing_price",
    "purchase_invalid_price",
    "product_event_missing_product_id",
    "duplicate_event_id",
)
# Values written by the defects.
INVALID_EVENT_TYPE = "product_clicked"
INVALID_DEVICE = "smart_tv"
INVALID_COUNTRY = "XX"
INVALID_PRICE = -10.00
# Price of a purchase made from an event that had none.
VALID_PRICE = 10.00

_HASH_RANGE = 1 << 30
# Lending rows per duplicate, so that nearly every duplicate finds one in its bucket.
_LENDERS = 8


def _unit_hash(seed: int, salt: str, *cols) -> F.Column:
    """A pseudo-random number in [0, 1) from a seeded hash of ``cols``."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return F.pmod(h, F.lit(_HASH_RANGE)).cast("double") / _HASH_RANGE


def _with_lenders(tagged: DataFrame, row_key: list, rate: float, seed: int, key: str) -> DataFrame:
    """Add ``_lender`` to duplicates: id and times of an untouched row.

    There are as many buckets as duplicates, and each has one lender at most.
    Only the duplicates and the sampled lenders are shuffled.
    """
    is_duplicate = F.col("fault_type").eqNullSafe("duplicate_event_id")
    duplicates = tagged.where(is_duplicate)
    buckets = duplicates.select(F.greatest(F.count(F.lit(1)), F.lit(1))).scalar()
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), *row_key), buckets)
    lends = _unit_hash(seed, "lend", *row_key) < _LENDERS * rate / len(FAULT_TYPES)
    lenders = (
        tagged.where(F.col("fault_type").isNull() & lends).withColumn("_bucket", bucket)
        .groupBy("_bucket").agg(F.max(F.struct(key, "loaded_at", "event_timestamp")).alias("_lender"))
    )
    lent = duplicates.withColumn("_bucket", bucket).join(lenders, "_bucket", "left").drop("_bucket")
    return tagged.where(~is_duplicate).unionByName(lent, allowMissingColumns=True)


def inject_faults(events: DataFrame, rate: float = 0.02, seed: int = 42, key: str = "event_id") -> DataFrame:
    """Give a ``rate`` share of valid rows one of nine defects, labelled in ``fault_type`` (NULL when untouched).

    Validation rejects each labelled row for the reason in its label.  A
    duplicate becomes an earlier copy of an untouched event: same id and load,
    one second older.  Without an event to copy it loses its id instead.
    """
    row_key = [F.col(key), F.col("event_timestamp"), F.col("user_id")]
    picked = _unit_hash(seed, "pick", *row_key) < rate
    choice = F.floor(_unit_hash(seed, "type", *row_key) * len(FAULT_TYPES)).cast("int")
    fault = F.when(picked, F.element_at(F.array(*map(F.lit, FAULT_TYPES)), choice + 1))
    tagged = _with_lenders(events.withColumn("fault_type", fault), row_key, rate, seed, key)
    alone = (F.col("fault_type") == "duplicate_event_id") & F.col("_lender").isNull()
    tagged = tagged.withColumn("fault_type", F.when(alone, "missing_event_id").otherwise(F.col("fault_type")))

    ft = F.col("fault_type")
    product_type = F.element_at(
        F.array(*map(F.lit, PRODUCT_EVENT_TYPES)),
        (F.floor(_unit_hash(seed, "ptype", *row_key) * len(PRODUCT_EVENT_TYPES)) + 1).cast("int"),
    )
    price_is_decimal = events.schema["price"].dataType.simpleString()
    event_type = (
        F.when(ft == "invalid_event_type", F.lit(INVALID_EVENT_TYPE))
        .when(ft.isin("purchase_missing_price", "purchase_invalid_price"), F.lit("purchase"))
        .when(ft == "product_event_missing_product_id", product_type)
        .otherwise(F.col("event_type"))
    )
    is_copy = ft == "duplicate_event_id"
    event_timestamp = F.when(is_copy, F.col("_lender.event_timestamp") - F.expr("INTERVAL 1 SECOND")).otherwise(
        F.col("event_timestamp"))
    changed = {
        "event_timestamp": event_timestamp,
        "event_date": F.to_date(event_timestamp),
        "loaded_at": F.when(is_copy, F.col("_lender.loaded_at")).otherwise(F.col("loaded_at")),
        "event_id": F.when(ft == "missing_event_id", F.lit(None).cast("string"))
        .when(ft == "duplicate_event_id", F.col(f"_lender.{key}"))
        .otherwise(F.col("event_id")),
        "user_id": F.when(ft == "missing_user_id", F.lit(None).cast("string")).otherwise(F.col("user_id")),
        "event_type": event_type,
        "device": F.when(ft == "invalid_device", F.lit(INVALID_DEVICE)).otherwise(F.col("device")),
        "country": F.when(ft == "invalid_country", F.lit(INVALID_COUNTRY)).otherwise(F.col("country")),
        "product_id": F.when(ft == "product_event_missing_product_id", F.lit(None).cast("string"))
        .when(ft.isin("purchase_missing_price", "purchase_invalid_price") & F.col("product_id").isNull(), F.lit("product_1"))
        .otherwise(F.col("product_id")),
        "price": F.when(ft == "purchase_missing_price", F.lit(None))
        .when(ft == "purchase_invalid_price", F.lit(INVALID_PRICE))
        .when(ft == "product_event_missing_product_id",
              F.when(event_type == "purchase", F.coalesce("price", F.lit(VALID_PRICE))))
        .otherwise(F.col("price"))
        .cast(price_is_decimal),
    }
    out = [changed.get(c, F.col(c)).alias(c) for c in events.columns]
    return tagged.select(*out, "fault_type")


def fault_summary(faulted: DataFrame) -> DataFrame:
    """Injected rows per defect type, sorted by name."""
    return (
        faulted.where(F.col("fault_type").isNotNull())
        .groupBy("fault_type")
        .agg(F.count(F.lit(1)).alias("faulted_rows"))
        .orderBy("fault_type")
    )
