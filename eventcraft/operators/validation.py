"""Silver: rank copies of each event, apply the validation rules, split clean from rejected.

Ranking comes before validation on purpose: when the newest copy of an
event is invalid, older valid copies are still duplicates, so neither
survives.  Every bronze row ends up in exactly one of the two outputs.
"""

from __future__ import annotations

import datetime as dt
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventcraft.functions import audit_stamp
from eventcraft.operators.bronze import BRONZE_COLUMNS
from eventcraft.operators.ranking import number_within_groups

# Accepted values, matched exactly (case and spaces count).
ACCEPTED_EVENT_TYPES = ("view_product", "add_to_cart", "purchase", "login", "logout", "search")
ACCEPTED_DEVICES = ("ios", "android", "web")
ACCEPTED_COUNTRIES = ("IL", "US", "GB", "DE", "FR", "ES")
# Event types that must name a product.
PRODUCT_EVENT_TYPES = ("view_product", "add_to_cart", "purchase")

# The rejection reasons in rule order; the first rule that holds wins.
REJECTION_REASONS = (
    "missing_event_id",
    "missing_user_id",
    "missing_session_id",
    "missing_event_type",
    "missing_event_timestamp",
    "invalid_event_type",
    "invalid_device",
    "invalid_country",
    "purchase_missing_price",
    "purchase_invalid_price",
    "product_event_missing_product_id",
    "duplicate_event_id",
)

# Copy order inside one event id: newest load first, then newest event time,
# then the payload columns ascending; NULLs last at every step.
DUPLICATE_ORDER_DESC = ("loaded_at", "event_timestamp")
DUPLICATE_ORDER_ASC = (
    "source_filename", "user_id", "session_id", "event_type", "country", "device", "product_id", "price",
)


def duplicate_order() -> list[Column]:
    """Sort order of the copies of one event id, first-ranked copy first."""
    return [F.col(c).desc_nulls_last() for c in DUPLICATE_ORDER_DESC] + [
        F.col(c).asc_nulls_last() for c in DUPLICATE_ORDER_ASC
    ]

RANKED_COLUMNS = BRONZE_COLUMNS + ("row_num",)
VALIDATED_COLUMNS = RANKED_COLUMNS + ("rejection_reason",)
CLEAN_COLUMNS = BRONZE_COLUMNS + ("silver_created_at",)
REJECTED_COLUMNS = RANKED_COLUMNS + ("rejection_reason", "rejected_at")


def row_rules(
    event_types: Sequence[str] = ACCEPTED_EVENT_TYPES,
    devices: Sequence[str] = ACCEPTED_DEVICES,
    countries: Sequence[str] = ACCEPTED_COUNTRIES,
) -> list[tuple[str, Column]]:
    """Rules 1-11: conditions on a single row, in order.

    A condition that evaluates to NULL does not fire, so a NULL device or
    country passes the accepted-value rules.
    """
    event_type = F.col("event_type")
    price = F.col("price")
    is_purchase = event_type == "purchase"
    return [
        ("missing_event_id", F.col("event_id").isNull()),
        ("missing_user_id", F.col("user_id").isNull()),
        ("missing_session_id", F.col("session_id").isNull()),
        ("missing_event_type", event_type.isNull()),
        ("missing_event_timestamp", F.col("event_timestamp").isNull()),
        ("invalid_event_type", ~event_type.isin(*event_types)),
        ("invalid_device", ~F.col("device").isin(*devices)),
        ("invalid_country", ~F.col("country").isin(*countries)),
        ("purchase_missing_price", is_purchase & price.isNull()),
        ("purchase_invalid_price", is_purchase & (price <= 0)),
        ("product_event_missing_product_id", event_type.isin(*PRODUCT_EVENT_TYPES) & F.col("product_id").isNull()),
    ]


def duplicate_rule() -> tuple[str, Column]:
    """Rule 12: any copy after the first-ranked one."""
    return ("duplicate_event_id", F.col("row_num") > 1)


def first_failing_rule(rules: Sequence[tuple[str, Column]], passed: Column | None = None) -> Column:
    """The reason of the first rule that holds, else ``passed`` (NULL by default)."""
    expr = None
    for reason, cond in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    if passed is not None:
        expr = expr.otherwise(passed)
    return expr


def rank_duplicates(bronze: DataFrame, hot_rows: int = 1_000_000, sample_fraction: float = 0.01) -> DataFrame:
    """Number the copies of each event id (``row_num``), newest load first, keeping every row."""
    ranked = number_within_groups(
        bronze.select(*BRONZE_COLUMNS),
        "event_id",
        duplicate_order(),
        name="row_num",
        hot_rows=hot_rows,
        sample_fraction=sample_fraction,
    )
    return ranked.select(*RANKED_COLUMNS)


def newest_copies(bronze: DataFrame) -> DataFrame:
    """The first-ranked copy of each event id; rows without an id, which are never clean, are left out.

    Only one row per id is kept, so Spark drops the others before the shuffle
    and an id with many copies costs no more than any other.
    """
    order = Window.partitionBy("event_id").orderBy(*duplicate_order())
    ranked = bronze.where(F.col("event_id").isNotNull()).select(*BRONZE_COLUMNS)
    return ranked.withColumn("row_num", F.row_number().over(order)).where("row_num = 1").select(
        *BRONZE_COLUMNS, F.col("row_num").cast("bigint").alias("row_num"))


def validate_events(ranked: DataFrame, rules: Sequence[tuple[str, Column]] | None = None) -> DataFrame:
    """Add ``rejection_reason``: the first rule a ranked row breaks, NULL when it passes all."""
    all_rules = list(rules if rules is not None else row_rules()) + [duplicate_rule()]
    return ranked.withColumn("rejection_reason", first_failing_rule(all_rules))


def silver_events_clean(validated: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Rows that broke no rule, one per event id, with price kept only on purchases."""
    clean = validated.where(F.col("rejection_reason").isNull())
    price = F.when(F.col("event_type") == "purchase", F.col("price")).cast("decimal(10,2)")
    return clean.select(
        *(price.alias("price") if c == "price" else F.col(c) for c in BRONZE_COLUMNS),
        audit_stamp(run_ts).alias("silver_created_at"),
    )


def silver_events_rejected(validated: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Every row that broke a rule, unchanged, with its copy number, reason and quarantine time."""
    return validated.where(F.col("rejection_reason").isNotNull()).select(
        *RANKED_COLUMNS, "rejection_reason", audit_stamp(run_ts).alias("rejected_at")
    )


def silver_rows(validated: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """The rows of both silver tables with the columns of both; ``rejected`` tells them apart."""
    is_rejected = F.col("rejection_reason").isNotNull()
    price = F.when(is_rejected | (F.col("event_type") == "purchase"), F.col("price"))
    stamp = audit_stamp(run_ts)
    return validated.withColumns({
        "price": price, "rejected": is_rejected, "silver_created_at": stamp, "rejected_at": stamp})


_UPPER, _LOWER = string.ascii_uppercase, string.ascii_lowercase


def recover_rejected_events(rejected: DataFrame, clean: DataFrame) -> DataFrame:
    """Rejected events that are valid once case and padding of their type, device and country are repaired.

    One row per event id without a clean row: its newest copy that is valid
    after the repair.  That includes valid older copies behind an invalid
    newest one.  ``rejection_reason`` tells why the row had been rejected.
    """
    repaired = rejected.withColumns({
        "event_type": F.translate(F.trim("event_type"), _UPPER, _LOWER),
        "device": F.translate(F.trim("device"), _UPPER, _LOWER),
        "country": F.translate(F.trim("country"), _LOWER, _UPPER),
    })
    sound = repaired.where(first_failing_rule(row_rules()).isNull()).join(clean.select("event_id"), "event_id", "left_anti")
    newest = F.row_number().over(Window.partitionBy("event_id").orderBy("row_num"))
    price = F.when(F.col("event_type") == "purchase", F.col("price"))
    kept = [c for c in BRONZE_COLUMNS if c != "bronze_created_at"]
    return sound.withColumn("_copy", newest).where("_copy = 1").withColumn("price", price).select(*kept, "rejection_reason")
